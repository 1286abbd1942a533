"""Shared lines against plain counting over small tables."""

import random
from collections import Counter

from driftwatch.llm.line_dedup import SeenTwice, _merged_filter, _places, _read_filter, drop_shared_lines, line_keys

SCHEMA = "doc_id long, text string, row string, digest int"


def _docs(spark, rows):
    # Two more columns whose names the operator uses itself.
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA).repartition(6)


def _key(line):
    return line.strip(" \t\n\r\x0b\x0c").encode().lower().decode()


def _rows():
    rng = random.Random(4)
    common = ["Terms apply", " terms APPLY\t", "Ärger", "ärger", "x", " x", "", "  ", "Read more"]
    rows = [(i, "\n".join(rng.choice(common) if rng.random() < 0.4 else f"line {rng.randrange(400)}" for _ in range(rng.randrange(1, 12)))) for i in range(150)]
    rows += [(i, "hot line\nhot line\nown " + str(i)) for i in range(200, 300)]
    return rows + [(500, None), (501, ""), (502, "\n"), (503, "read more\n" * 30_000), (None, "terms apply"), (7, rows[7][1])]


def _plain(rows, least, min_chars, keep_first):
    counts = Counter(k for _, t in rows for k in {_key(line) for line in (t or "").split("\n")} if len(k) >= min_chars)
    first = {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        for number, line in enumerate((text or "").split("\n")):
            first.setdefault(_key(line), (i, number))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for n, line in enumerate(lines) if counts[_key(line)] < least or (keep_first and first[_key(line)] == (i, n))]
        out.append((-1 if i is None else i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_shared_lines_match_plain_counting(spark):
    rows = _rows()
    for rules in ({"min_documents": 10, "min_chars": 1, "keep_first": False}, {"min_documents": 2, "min_chars": 2, "keep_first": True}):
        # A small filter takes many lines for repeated that are not; the result is the same.
        for bits in (1 << 12, 1 << 22):
            found = drop_shared_lines(_docs(spark, rows), **rules, filter_bits=bits).collect()
            got = sorted(((-1 if r.row.doc_id is None else r.row.doc_id, r.row.text, r.n_lines, r.n_dropped) for r in found), key=str)
            assert got == _plain(rows, *rules.values())
            assert {(r.row.row, r.row.digest) for r in found} == {("x", 7)}


def test_no_documents(spark):
    assert drop_shared_lines(_docs(spark, []), filter_bits=1 << 12).count() == 0


def test_filter_holds_repeated_lines_and_few_others(spark, tmp_path):
    docs = _docs(spark, [(i, f"only here {i}\npair {i // 2}") for i in range(2000)])
    twice = _read_filter(_merged_filter(docs, "text", 1, 1 << 20, f"file://{tmp_path}"))

    def share(lines):
        places = _places([next(iter(line_keys(line, 1))) for line in lines], 1 << 20)
        return ((twice[places >> 3] >> (places & 7)) & 1).all(axis=0).mean()

    assert share([f"pair {i}" for i in range(1000)]) == 1
    assert share([f"only here {i}" for i in range(2000)]) < 0.01


def test_a_hash_counts_again_within_and_between_calls():
    seen = SeenTwice(1 << 16)
    a, b, c = (next(iter(line_keys(line, 1))) for line in "abc")
    seen.add(Counter({a: 1, b: 2}))
    seen.add(Counter({a: 1, c: 1}))
    places = _places([a, b, c], seen.bits)
    assert ((seen.twice[places >> 3] >> (places & 7)) & 1).all(axis=0).tolist() == [True, True, False]
