"""Exact and near-duplicate groups against plain Python over small tables."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from driftwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, shrink
from driftwatch.llm.simhash import _shingle_blocks, drop_near_duplicates, simhash_groups

SCHEMA = "doc_id long, text string, digest string, kept int"


def _docs(spark, rows):
    # Two more columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA).repartition(5)


def _normal(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


def test_exact_groups_match_plain_python(spark):
    texts = ["a b", "a  b", "a\n b", " a b", "", None, " ", "a b", "c", "x " * 50_000]
    rows = [(i, texts[i % len(texts)]) for i in range(40)] + [(100 + i, "hot text") for i in range(60)]
    found = {r.doc_id: r for r in exact_duplicates(_docs(spark, rows), slots=3).collect()}
    groups = {}
    for i, text in rows:
        groups.setdefault(_normal(text), []).append(i)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (min(ids), len(ids), i == min(ids))
            assert bytes(row.digest).hex() == hashlib.sha256(text.encode()).hexdigest()


def test_exact_filter_keeps_one_of_repeated_rows(spark):
    kept = drop_exact_duplicates(_docs(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (2, "b ")]))
    assert sorted((r.doc_id or 0, r.text, r.digest, r.kept) for r in kept.collect()) == [
        (0, "c", "x", 7), (1, "a", "x", 7), (1, "b", "x", 7), (2, "b ", "x", 7)
    ]
    assert drop_exact_duplicates(_docs(spark, [])).count() == 0


def test_summary_keeps_every_frequent_item():
    items = ["hot"] * 300 + [f"rare{i}" for i in range(650)]
    random.Random(1).shuffle(items)
    counts = Counter()
    for start in range(0, len(items), 50):
        counts.update(items[start : start + 50])
        counts = shrink(counts, 4)
    assert "hot" in counts and len(counts) <= 4


def _plain_simhash(text, length):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    ones = [0] * 64
    for shingle in shingles:
        value = xxhash.xxh64_intdigest(shingle, 42)
        for bit in range(64):
            ones[bit] += value >> bit & 1
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def _near_copies():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(6):
        text = [rng.choice(words) for _ in range(400)]
        for copy in range(12):
            changed = list(text)
            for _ in range(rng.choice([0, 1, 2, 5])):
                changed[rng.randrange(len(text))] = "Changed"
            rows.append((base * 100 + copy, " ".join(changed)))
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one TWO"), (1005, "É a b c d")]


@pytest.mark.parametrize("distance", [2, 4])
def test_near_groups_match_all_pairs(spark, distance):
    rows = _near_copies()
    prints = {i: _plain_simhash(text, 4) for i, text in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[b] > root[a]:
                    root[b], changed = root[a], True
    found = {r.doc_id: r for r in simhash_groups(_docs(spark, rows), 4, distance).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == root
    assert len(set(root.values())) < len(rows) - 10


def test_near_filter_keeps_columns_and_one_row_per_group(spark):
    rows = [(5, "a b c d e"), (3, "A b c d e"), (3, "a b c d e"), (9, "something else that differs here")]
    kept = drop_near_duplicates(_docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.kept) for r in kept) == [(3, 7), (9, 7)]
    assert drop_near_duplicates(_docs(spark, [])).count() == 0


def test_near_filter_keeps_groups_whose_ids_are_missing_or_repeated(spark):
    texts = ["red fox runs over hills", "nine boats sail at dawn today"]
    rows = [(4, t) for t in texts] + [(None, t + " again and again") for t in texts] + [(None, None), (8, texts[0])]
    kept = drop_near_duplicates(_docs(spark, rows)).collect()
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept) == sorted(((i or 0), t or "") for i, t in rows[:5])


def test_shingles_do_not_depend_on_the_block_size(monkeypatch):
    text = b"  a b c d e f g h i j k  "
    whole = [s for block in _shingle_blocks(text, 4) for s in block]
    monkeypatch.setattr("driftwatch.llm.simhash._BLOCK_WORDS", 3)
    assert [s for block in _shingle_blocks(text, 4) for s in block] == whole
    assert len(whole) == 8
