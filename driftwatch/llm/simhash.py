"""Near-duplicate groups from SimHash fingerprints by meeting in the middle.

Two fingerprints that differ in at most ``max_distance`` bits have a value
between them that is at most half of that away from both.  Every fingerprint
therefore emits all its variants within half the distance, and variants that
meet give the linked pairs.  The shuffle goes by the leading bits of a
variant: a fingerprint is sent once for each leading part its variants have,
and the receiving task spells out the remaining bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.components import connected_components
from driftwatch.llm.workspace import Workspace, pick_rows, text_key

BITS = 64
SEED = 42
# Variants that one group spells out at a time, which bounds a task's memory.
GROUP_VARIANTS = 1 << 21
_BLOCK_WORDS = 1 << 18


def _shingle_blocks(data: bytes, length: int) -> Iterator[list[bytes]]:
    """Shingles of ``length`` words, space-joined, a block of words at a time."""
    carried: list[bytes] = []
    first = True
    while data:
        words = data.split(None, _BLOCK_WORDS)
        data = words.pop() if len(words) > _BLOCK_WORDS else b""
        words = carried + words
        if len(words) < length:
            if first and not data and words:
                yield [b" ".join(words)]
            carried = words
            continue
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
        spans = zip(starts[: len(words) - length + 1].tolist(), (ends[length - 1 :] - 1).tolist())
        yield [line[a:b] for a, b in spans]
        carried = words[len(words) - length + 1 :] if length > 1 else []
        first = False


def simhash(data: bytes, length: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words."""
    total, ones = 0, np.zeros(BITS, np.int64)
    for shingles in _shingle_blocks(data.lower(), length):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    bits = (2 * ones > total).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` of every row; a null text counts as empty."""
    rows = docs.select(F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("row_key"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            values = pa.array([simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], ["doc_id", "row_key", "fingerprint"])

    return rows.mapInArrow(run, rows.select("doc_id", "row_key", F.lit(0).cast("long").alias("fingerprint")).schema)


def _masks(bits: int, flips: int, shift: int = 0) -> list[int]:
    return [sum(1 << (b + shift) for b in chosen) for chosen in combinations(range(bits), flips)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _meet(values: np.ndarray, used: np.ndarray, low_bits: int, radius: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions of ``values`` whose variants meet, each to one member of the meeting."""
    low = values & np.uint64((1 << low_bits) - 1)
    variants, owners = [], []
    for flips in range(radius + 1):
        able = np.flatnonzero(used + flips <= radius)
        masks = np.array(_masks(low_bits, flips), np.uint64)
        variants.append((low[able][:, None] ^ masks).ravel())
        owners.append(np.repeat(able, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variant)
    met = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(met):
        return owner[:0], owner[:0]
    # A small table of hashes rules out most variants before the exact comparison.
    slot = lambda v: ((v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
    table = np.zeros(1 << 20, bool)
    table[slot(met)] = True
    able = np.flatnonzero(table[slot(variant)])
    able = able[np.isin(variant[able], met)]
    variant, owner = variant[able], owner[able]
    order = np.lexsort((owner, variant))
    variant, owner = variant[order], owner[order]
    starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
    centre = np.repeat(owner[starts], np.diff(np.r_[starts, len(owner)]))
    pairs = np.unique(np.stack([centre, owner], axis=1)[centre != owner], axis=0)
    near = np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) <= max_distance
    return pairs[near, 0], pairs[near, 1]


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position is connected to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_links(distinct: DataFrame, max_distance: int, count: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits of each other.

    Members of one meeting are all within the distance of each other, so each
    group returns one link per fingerprint instead of all pairs.
    """
    if max_distance % 2:
        raise ValueError("the largest distance must be even, so that two equal radii cover it")
    radius = max_distance // 2
    variants = sum(math.comb(BITS, flips) for flips in range(radius + 1))
    lead = min(BITS // 2, max(4, math.ceil(math.log2(max(1, count * variants / GROUP_VARIANTS)))))
    low_bits = BITS - lead
    masks = [
        F.struct(F.lit(_signed(mask)).cast("long").alias("mask"), F.lit(flips).alias("used"))
        for flips in range(radius + 1)
        for mask in _masks(lead, flips, low_bits)
    ]
    sent = distinct.select("fingerprint", F.explode(F.array(*masks)).alias("part")).select(
        F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("part.mask")), low_bits).alias("lead"),
        "fingerprint",
        F.col("part.used").alias("used"),
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("fingerprint")
        signed = group["fingerprint"].to_numpy()
        a, b = _meet(signed.view(np.uint64), group["used"].to_numpy(), low_bits, radius, max_distance)
        root = _roots(len(signed), a, b)
        moved = np.flatnonzero(root != np.arange(len(signed)))
        return pd.DataFrame({"a": signed[moved], "b": signed[root[moved]]})

    return sent.groupBy("lead").applyInPandas(link, "a long, b long")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``, ``row_key``, ``root``.

    ``component_id`` is the smallest id among the documents reachable through
    links of at most ``max_distance`` differing bits, the document itself
    included.  Texts without words have fingerprint 0 and are linked like any
    other.  Null ids are ignored as group names unless a group has no other.
    ``root``, a fingerprint of the group, tells groups apart whose ids repeat.
    """
    work = Workspace(docs.sparkSession)
    rows = work.store(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = work.store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = near_links(distinct, max_distance, distinct.count())
    roots = connected_components(links, work).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    placed = work.store(placed, "placed")
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select("fingerprint", "component_id", "root")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "row_key", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with the document of the smallest id of each group, all columns unchanged.

    Every group keeps one row, also when its ids are null or occur in other groups.
    """
    groups = simhash_groups(docs, shingle_words, max_distance, id_column, text_column)
    stays = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # Rows that repeat the id with another text of the same group count once.
    one = stays.groupBy("root", "doc_id").agg(F.min("row_key").alias("row_key")).select("doc_id", "row_key")
    return pick_rows(docs, one, id_column, text_column)
