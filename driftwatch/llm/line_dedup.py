"""Removal of lines that many documents share.

Most lines occur once, and those never leave their task.  Every task enters the
hashes of its lines in two Bloom filters, one for hashes seen and one for those
seen again; merged, the second holds every line that two documents share, and
few others.  Only lines found in it are shuffled, to count their documents
exactly and to find where they occur first.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from driftwatch.llm import storage
from driftwatch.llm.workspace import Workspace, text_key

# Bits of each filter.  A task holds both while they are built, 64 MB each, and one afterwards.
# Beyond some 10^9 different lines more of those that occur once are shuffled too.
FILTER_BITS = 1 << 29

# Bounds the broadcast: at most this many digests of 16 bytes with their first document.
FREQUENT_LINES = 1 << 14

# Filters are merged in sections of this many bytes.
_SECTION = 1 << 16
_SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def line_keys(text: str | None, min_chars: int) -> dict[bytes, list[int]]:
    """The digest of each line's key with the numbers of its lines.

    Keys are lines without white space at their ends, A-Z in lower case; those
    of fewer than ``min_chars`` characters are left out.
    """
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate((text or "").encode().lower().split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars):
            found.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
    return found


def _places(digests: list[bytes], bits: int) -> np.ndarray:
    """The bits that stand for each digest, one row for each hash function."""
    hashes = np.frombuffer(b"".join(digests), "<u8")[::2]
    shift = np.uint64(64 - (bits.bit_length() - 1))
    return np.stack([(hashes * np.uint64(factor)) >> shift for factor in _SPREAD]).astype(np.int64)


def _holds(filter_bytes: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((filter_bytes[places >> 3] >> (places & 7)) & 1).all(axis=0)


def _enter(filter_bytes: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(filter_bytes, places >> 3, (1 << (places & 7)).astype(np.uint8))


class SeenTwice:
    """Two Bloom filters: hashes ``once`` seen, and hashes seen ``twice`` or more."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def add(self, counts: Counter[bytes]) -> None:
        """Enter digests with the number of documents that have them."""
        if counts:
            places = _places(list(counts), self.bits)
            again = np.fromiter(counts.values(), np.int64) > 1
            _enter(self.twice, places[:, again | _holds(self.once, places)])
            _enter(self.once, places)

    def sections(self) -> Iterator[tuple[int, bytes, bytes]]:
        """The sections that are not empty, packed."""
        size = min(_SECTION, len(self.once))
        for number in np.flatnonzero(self.once.reshape(-1, size).any(axis=1)):
            part = slice(number * size, (number + 1) * size)
            yield int(number), _pack(self.once[part]), _pack(self.twice[part])


def _pack(section: np.ndarray) -> bytes:
    """The places and values of the bytes that are not zero."""
    at = np.flatnonzero(section)
    return at.astype("<u2").tobytes() + section[at].tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    section, n = np.zeros(size, np.uint8), len(packed) // 3
    section[np.frombuffer(packed, "<u2", n)] = np.frombuffer(packed, np.uint8, n, 2 * n)
    return section


def _merged_filter(docs: DataFrame, text_column: str, min_chars: int, bits: int, folder: str) -> str:
    """Write the filter of lines that more than one document may have; returns its address."""
    size = min(_SECTION, bits // 8)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            seen = seen or SeenTwice(bits)
            seen.add(Counter(digest for text in batch.column(0) for digest in line_keys(text.as_py(), min_chars)))
        for section in seen.sections() if seen else ():
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in section], ["section", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None
        for batch in batches:
            for section, first, second in zip(*(column.to_pylist() for column in batch.columns)):
                if section != current:
                    if current is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([_pack(twice)])], ["section", "twice"])
                    current, once, twice = section, np.zeros(size, np.uint8), np.zeros(size, np.uint8)
                first = _unpack(first, size)
                twice |= _unpack(second, size) | (once & first)
                once |= first
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([_pack(twice)])], ["section", "twice"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for section, twice in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                whole[section * size : (section + 1) * size] = _unpack(twice, size)
        uri, out = storage.create(folder, ".filter")
        with out:
            out.write(whole)
        yield pa.RecordBatch.from_arrays([pa.array([uri])], ["file"])

    parts = docs.select(text_column).mapInArrow(build, "section long, once binary, twice binary")
    merged = parts.repartition("section").sortWithinPartitions("section").mapInArrow(merge, "section long, twice binary")
    # The filter has a fixed size, so one task can put its sections together.
    return merged.repartition(1).mapInArrow(write, "file string").first()["file"]


@functools.lru_cache(maxsize=1)
def _read_filter(uri: str) -> np.ndarray:
    with storage.open_stream(uri) as stream:
        return np.frombuffer(stream.read(), np.uint8)


def shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
    id_column: str = "doc_id", text_column: str = "text", filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Where lines occur whose key at least ``min_documents`` documents have.

    ``doc_id``, ``row_key`` and ``lines``, the numbers of the document's shared
    lines from 0, for every document with any.  With ``keep_first`` a key's
    first line, in the document with the smallest id (a null id comes last),
    is not listed.  Every row counts as a document; rows that repeat an id and
    a text are listed once.
    """
    work = Workspace(docs.sparkSession)
    uri = _merged_filter(docs, text_column, min_chars, filter_bits, f"{work.path}/filters")

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = _read_filter(uri)
        for batch in batches:
            rows, digests, lines = [], [], []
            for row, text in enumerate(batch.column(2)):
                keys = line_keys(text.as_py(), min_chars)
                if keys:
                    known = list(keys)
                    for at in np.flatnonzero(_holds(twice, _places(known, filter_bits))):
                        rows.append(row)
                        digests.append(known[at])
                        lines.append(keys[known[at]])
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(digests, pa.binary()), pa.array(lines, pa.list_(pa.int32()))],
                ["doc_id", "row_key", "digest", "lines"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("row_key"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = work.store(rows.mapInArrow(suspects, f"doc_id {kind}, row_key long, digest binary, lines array<int>"), "suspects")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    shared = work.store(found.groupBy("digest").agg(F.count("*").alias("n"), first).where(F.col("n") >= min_documents), "shared")
    # The most frequent lines are matched where they are, so that none fills a task with its documents.
    frequent = F.broadcast(work.store(shared.orderBy(F.desc("n"), "digest").limit(FREQUENT_LINES), "frequent"))
    rest = found.join(frequent, "digest", "left_anti").join(shared, "digest")
    listed = found.join(frequent, "digest").unionByName(rest)
    if keep_first:
        is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("row_key") == F.col("first.row_key"))
        listed = listed.withColumn("lines", F.when(is_first, F.slice("lines", F.lit(2), F.size("lines"))).otherwise(F.col("lines")))
    # Rows that repeat an id and a text have the same lines.
    return listed.groupBy("doc_id", "row_key").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(text: str, numbers: np.ndarray) -> str:
        gone = set(numbers.tolist())
        return "\n".join([line for number, line in enumerate(text.split("\n")) if number not in gone])

    return pd.Series([text if numbers is None else cut(text, numbers) for text, numbers in zip(texts, dropped)], dtype=object)


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules) -> DataFrame:
    """``docs`` without the lines that ``shared_lines`` finds by ``rules``.

    ``row`` holds all columns of a document, its text shortened, ``n_lines`` the
    lines it had and ``n_dropped`` those it lost.  A null text stays null and
    counts as one empty line.  No document is dropped, even if no line is left.
    """
    shared = shared_lines(docs, id_column=id_column, text_column=text_column, **rules).toDF("shared_id", "shared_key", "shared_lines")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"), F.col(text_column).alias("row_text"))
    same = F.col("row_id").eqNullSafe(F.col("shared_id")) & (text_key(F.col("row_text")) == F.col("shared_key"))
    joined = rows.join(shared, same, "left")
    breaks = F.length("row_text") - F.length(F.replace("row_text", F.lit("\n"), F.lit("")))
    return joined.select(
        F.col("row").withField(text_column, _without_lines("row_text", "shared_lines")).alias("row"),
        F.coalesce(breaks + 1, F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("shared_lines"), F.lit(0)).cast("long").alias("n_dropped"),
    )
