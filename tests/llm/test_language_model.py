"""The language model's baseline against plain Python, its probabilities, and its held-out scores."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from driftwatch.llm.pitman_yor import RESEATINGS, Scorer, _Bucket, _predictions, _swept, _totals, count_pairs, score_documents, seat


def _words(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


def test_baseline_matches_plain_python(spark):
    texts = ["The cat sat", "the  CAT\nran", None, "", "É é the", "unseen words only", "the " * 500, "the cat sat"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    training = docs.where("doc_id is null or doc_id <> 5")
    counts = Counter(w for i, t, _ in rows if i != 5 for w in _words(t))
    total = sum(counts.values())
    found = score_documents(docs, training).collect()
    assert sorted((r.doc_id or 0) for r in found) == sorted((i or 0) for i, _, _ in rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, _ in rows:
        row, words = by_id[i], _words(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    assert score_documents(docs.limit(0), training).count() == 0
    unlearned = score_documents(docs, docs.limit(0)).collect()
    assert len(unlearned) == len(rows) and all(r.n_known == 0 and math.isfinite(r.score) for r in unlearned)


def test_probabilities_of_a_context_add_up_to_one(spark, tmp_path):
    text = "a b a c a b d\n" * 5 + "a b " * 30 + "c a b"
    pairs, samples = count_pairs(spark.createDataFrame([(text,), ("d d a",)], "text string"), 1), []
    totals = _totals(pairs, 0.5, 1.0)
    for sweep in range(3):
        _swept(pairs, totals, sweep, 7).write.parquet(f"{tmp_path}/{sweep}")
        pairs = spark.read.parquet(f"{tmp_path}/{sweep}")
        totals = _totals(pairs, 0.5, 1.0)
        samples.append(totals)
    assert len({t.parent_customers for t in samples}) > 1
    scorer = Scorer(_predictions(pairs, samples).first().asDict(), samples)
    # All known words and one that stands for the unknown ones, after seen contexts and after an unseen one.
    words = np.append(scorer.words, scorer.words.max() - 1)
    for context in {*scorer.contexts.tolist(), int(np.argmin(totals.customers))}:
        log_chance, counts = scorer.score(words, np.full(len(words), context, np.int16))
        assert counts[-1] == 0 and math.isclose((10**log_chance).sum(), 1, rel_tol=1e-5)


def test_tables_follow_the_restaurant():
    # Seating one dish over and over gives the mean number of tables that the rule implies.
    new, discount, customers = 2.0, 0.5, 12
    chances = {1: 1.0}
    for seated in range(1, customers):
        after = {}
        for tables, chance in chances.items():
            opens = new / (new + seated - discount * tables)
            after[tables + 1] = after.get(tables + 1, 0) + chance * opens
            after[tables] = after.get(tables, 0) + chance * (1 - opens)
        chances = after
    mean = sum(tables * chance for tables, chance in chances.items())
    rng = np.random.default_rng(3)
    found = seat(np.full(50_000, customers), np.full(50_000, new), discount, rng)
    assert abs(found.mean() - mean) < 0.05
    alone = seat(np.array([1, 5, 100_000]), np.full(3, 1e12), 0.5, rng)
    assert np.allclose(alone, [1, 5, 100_000])
    assert np.array_equal(seat(np.array([3, 1, 9]), np.zeros(3), 0.5, rng), np.ones(3))


def test_a_sweep_goes_on_from_the_last_seating(spark, tmp_path):
    texts = spark.createDataFrame([("a b a c a b d " * 40,), ("c a b " * 30,)], "text string")
    pairs = count_pairs(texts, 2)
    first = _totals(pairs, 0.5, 1.0)
    _swept(pairs, first, 1, 7).write.parquet(f"{tmp_path}/swept")
    swept = spark.read.parquet(f"{tmp_path}/swept")
    rows = {r.bucket: r.asDict() for r in swept.collect()}
    after = _totals(swept, 0.5, 1.0)
    assert after.tokens == first.tokens and after.parent_customers > first.parent_customers
    assert after.parent_customers == sum(_Bucket(row, after).tables.sum() for row in rows.values())
    # The second sweep of a bucket goes on from the tables that the first one left.
    for row in _swept(swept, after, 2, 7).collect():
        bucket, rng = _Bucket(rows[row.bucket], after), np.random.default_rng([7, row.bucket, 2])
        assert bucket.seating() == {n: rows[row.bucket][n][-1] for n in ("tables", "parent_tables")}
        for _ in range(RESEATINGS):
            bucket.sweep(rng)
        assert [*rows[row.bucket]["tables"], bucket.seating()["tables"]] == row.tables
        assert bucket.seating()["parent_tables"] == row.parent_tables[-1]


def test_held_out_text_is_more_likely_than_under_the_baseline(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    left_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(docs.where(left_out), docs.where(~left_out))
    score, base, n = scores.agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert n == docs.where(left_out).count() and score > 0.98 * base
