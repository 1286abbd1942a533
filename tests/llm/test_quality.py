"""Rule counts against plain Python, limits that follow their group, and held-out accuracy of the classifier."""

import random
import re

from pyspark.sql import functions as F

from driftwatch.llm.quality_classifier import held_out, keep_good_documents, score_quality, train_quality_model
from driftwatch.llm.quality_rules import count_text, judge_quality


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), len(lines))


def test_counts_match_plain_python():
    rng = random.Random(5)
    texts = ["", " \n\t", "é ü x", "a b c d e a b c d e", "x\n\nx\n x\nx", "a a a a a a a"]
    texts += ["".join(rng.choice("ab |#é\n \r ") for _ in range(rng.randrange(200))) for _ in range(300)]
    for text in texts:
        assert count_text(text.encode(), len(text)) == _plain_counts(text)


def test_limits_follow_language_and_source(spark):
    rng = random.Random(7)
    prose = lambda: " ".join(rng.choice(["stone", "river", "cloud", "the"]) + rng.choice("abcdefgh") for _ in range(60))
    # Source "code" uses symbols throughout; in source "news" the same share of symbols stands out.
    marked = lambda: prose().replace(" ", " |")
    rows = [(i, prose(), "en", "news", "x") for i in range(200)] + [(i, marked(), "en", "code", "x") for i in range(200, 400)]
    rows += [(400, marked(), "en", "news", "x"), (401, None, None, None, None), (402, "too short", "en", "news", "x"), (403, prose(), None, "news", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, limits string")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if not r.kept} == {400, 401, 402}
    assert found[400].too_high == ["symbols"] and found[401].base_failed and found[402].base_failed
    assert judge_quality(docs.limit(0)).count() == 0


def _too_high(spark, groups):
    """What is too high in groups of (source, number of texts, symbols and repeated lines in each), text by text."""
    rows = []
    for source, n, symbols, repeated in groups:
        # Made-up text: 100 lines of one word with ten letters, some lines repeated and some letters replaced by symbols.
        numbers = [0] * repeated + list(range(100 - repeated))
        text = "\n".join("word" + "".join(chr(97 + int(d)) for d in f"{i:06d}") for i in numbers).replace("w", "#", symbols)
        rows += [(len(rows) + i, text, "en", source) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return [r.too_high for r in judge_quality(docs).orderBy("doc_id").collect()]


def test_a_group_with_little_spread_has_tight_limits(spark):
    found = _too_high(spark, [("news", 300, 0, 0), ("news", 1, 19, 0), ("news", 1, 0, 15), ("news", 1, 1, 0)])
    assert found[:300] == [[]] * 300 and found[300] == ["symbols"] and "dup_lines" in found[301] and found[302] == []


def test_many_poor_texts_do_not_raise_their_limit(spark):
    found = _too_high(spark, [("news", 900, 0, 0), ("forum", 200, 0, 0), ("forum", 100, 60, 0)])
    assert found == [[]] * 1100 + [["symbols"]] * 100


def test_small_groups_are_judged_like_large_ones(spark):
    # "code" uses symbols throughout, in a language that otherwise has none; a single such text has no group to speak for it.
    sizes = [99, 100, 50]
    found = _too_high(spark, [("news", 3000, 0, 0), *[(f"code{n}", n, 80, 0) for n in sizes], ("alone", 1, 80, 0)])
    assert found == [[]] * (3000 + sum(sizes)) + [["symbols"]]


def test_classifier_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    left_out = held_out(F.col("doc_id"), 3, 1)
    model = train_quality_model(docs, labels.where(~left_out))
    scores = score_quality(docs, model)
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    judged = scores.where(left_out).join(labels, "doc_id")
    right, share = judged.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("double")), F.avg("quality")).first()
    assert right > share + 0.03
    kept = keep_good_documents(docs, model)
    assert kept.columns == docs.columns and kept.count() == scores.where("score >= 0.5").count()


def test_classifier_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text", 3), (2, None, 4), (None, "", 5)], "doc_id long, text string, quality int")
    for labels in ([], [(1, 1), (None, 0), (2, None)]):
        model = train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert len({r.score for r in score_quality(docs, model).collect()}) == 1
