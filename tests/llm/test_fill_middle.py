"""Fill-in-the-middle outputs against plain Python, and the way back to the texts."""

import hashlib
import re

from pyspark.sql import functions as F

from driftwatch.llm.fill_middle import fill_in_middle, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain(doc_id, text, rate, suffix_first_rate, seed):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    start, end = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return len(units), "plain", text, None, None
    if draws[3] % 100 < suffix_first_rate:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_outputs_match_plain_python_and_can_be_undone(spark):
    texts = [
        "one", " two  words ", "\n\n", "a b c", "𝒳 emoji 😀 here\r\n", "price $1 and \\2 {3}", "has <M> inside", "ends with <", "P> starts so",
        "x " * 60_000, "y" * 300_000, "", None, "line\x0bfeed\x85 next line",
    ]
    # Two more columns whose names the operator uses itself.
    rows = [(i, texts[i % len(texts)], "x", 7) for i in range(140)] + [(None, "no id at all", "x", 7), (3, texts[3], "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = fill_in_middle(docs, rate=80, suffix_first_rate=50, seed=3)
    found = made.withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    got = sorted((str(r.doc_id), r.restored, r.n, r.form, r.output, str(r.prefix_chars), str(r.middle_chars)) for r in found)
    expected = []
    for doc_id, text, *_ in rows:
        n, form, output, *lengths = _plain(doc_id, text or "", 80, 50, 3)
        expected.append((str(doc_id), text or "", n, form, output, *map(str, lengths)))
    assert got == sorted(expected)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
