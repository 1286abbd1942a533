"""Exact duplicate removal that keeps very frequent texts out of the shuffle.

Texts are equal when they are identical after every run of white space is
replaced by one space.  A Misra-Gries summary finds the digests that could
hold more than one row in ``slots``; their exact counts and winners are
broadcast, so those rows are resolved where they are read.  All other groups
are small and are resolved by an ordinary shuffle on the digest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import SPACE, Workspace, pick_rows, text_key

# Bounds the broadcast: at most this many digests of 32 bytes with their winner.
SLOTS = 1024


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` (SHA-256) and ``row_key``."""
    text = F.col(text_column)
    normal = F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " ")
    return docs.select(
        F.col(id_column).alias("doc_id"), F.unhex(F.sha2(normal, 256)).alias("digest"), text_key(text).alias("row_key")
    )


def shrink(counts: Counter, slots: int) -> Counter:
    """Keep at most ``slots`` counters, each lowered by the largest one dropped."""
    if len(counts) <= slots:
        return counts
    floor = counts.most_common(slots + 1)[-1][1]
    return Counter({digest: n - floor for digest, n in counts.items() if n > floor})


def frequent_digests(digests: DataFrame, slots: int = SLOTS) -> DataFrame:
    """At most ``slots`` digests, among them each that more than one row in ``slots`` + 1 has."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = shrink(counts, slots)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "weight"]
        )

    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, weight long")
    return (
        summaries.groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(F.desc("weight"), "digest")
        .limit(slots)
        .select("digest")
    )


def _groups(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
    return rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``row_key``.

    Of equal texts the row with the smallest id is kept; a null id comes last.
    Rows that repeat an id and a text count as copies, and one of them is
    kept.  A null text equals an empty one.  An empty table gives no rows.
    """
    work = Workspace(docs.sparkSession)
    rows = work.store(
        text_digests(docs, id_column, text_column).withColumn("row_no", F.monotonically_increasing_id()), "digests"
    )
    frequent = F.broadcast(work.store(frequent_digests(rows, slots), "frequent"))
    winners = F.broadcast(work.store(_groups(rows.join(frequent, "digest")), "winners"))
    rest = rows.join(winners, "digest", "left_anti")
    members = rows.join(winners, "digest").unionByName(rest.join(_groups(rest), "digest"))
    return members.select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("first.row_no")).alias("kept"),
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept").select("doc_id", "row_key")
    return pick_rows(docs, kept, id_column, text_column)
