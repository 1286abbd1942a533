"""k-means over integer vectors, assigned by a tournament between centroids.

For two centroids a < b, the sign of ``normal . x - threshold`` tells which of
them is nearer to x: normal = 2 (b - a), threshold = |b|^2 - |a|^2.  All
normals and thresholds are integers computed once a round, so each vector finds
its nearest centroid by k - 1 exact sign tests, and only the winner's distance
is computed.  Sums are added up within each task; a round moves k rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.llm.workspace import Workspace

# Vectors up to this squared length have distances and tests that fit 64 bits.
_MAX_SQUARE = 2.0**60

# Rows tested at a time, so that the normals gathered for them stay in the processor's cache.
_BLOCK = 1024


def integer_vectors(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors in ``column`` and their components as floor(scale * x)."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(lengths == dims)
    flat = column.take(pa.array(at)).flatten()
    values = np.floor(scale * flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(len(at), dims))
    with np.errstate(invalid="ignore", over="ignore"):
        usable = (values * values).sum(axis=1) <= _MAX_SQUARE
    return at[usable], values[usable].astype(np.int64)


class Tournament:
    """Finds the nearest of ``centroids`` (k x dims, integers); of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        # normals[b, a] and thresholds[b, a] compare challenger b with a centroid a before it.
        self.normals = 2 * (centroids[:, None, :] - centroids[None, :, :])
        self.thresholds = squares[:, None] - squares[None, :]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each vector and its squared distance."""
        best = np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), _BLOCK):
            block, leader = vectors[start : start + _BLOCK], best[start : start + _BLOCK]
            for challenger in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", self.normals[challenger][leader], block)
                leader[side > self.thresholds[challenger][leader]] = challenger
        gap = vectors - self.centroids[best]
        return best, np.einsum("ij,ij->i", gap, gap)


def _first_centroids(rows: DataFrame, k: int, dims: int, scale: int) -> np.ndarray:
    """The usable vectors with the ``k`` smallest order keys."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list = []
        for batch in batches:
            at, values = integer_vectors(batch.column(1), dims, scale)
            keys = batch.column(0).take(pa.array(at)).to_pylist()
            kept = heapq.nsmallest(k, [*kept, *zip(keys, values.tolist())])
        yield pa.RecordBatch.from_arrays(
            [pa.array([key for key, _ in kept], pa.string()), pa.array([v for _, v in kept], pa.list_(pa.int64()))],
            ["order_key", "components"],
        )

    found = rows.select("order_key", "vector").mapInArrow(smallest, "order_key string, components array<long>")
    chosen = found.orderBy("order_key", "components").limit(k).collect()
    return np.array([row.components for row in chosen], np.int64).reshape(len(chosen), dims)


def _moved(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid replaced by the rounded-down mean of its vectors; those without vectors stay."""
    dims = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            _, values = integer_vectors(batch.column(0), dims, scale)
            best, _ = tournament.assign(values)
            counts += np.bincount(best, minlength=len(centroids))
            np.add.at(sums, best, values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids))), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    parts = rows.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(dims)])
    moved = centroids.copy()
    for cluster, n, *sums in totals.where("n > 0").collect():
        moved[cluster] = [total // n for total in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Assign every usable vector to one of ``k`` clusters; returns the assignments and the centroids.

    Components become floor(scale * x).  Vectors with another number of
    components, with a null or non-finite one, or so long that their squared
    distances exceed 64 bits are left out.  The first centroids are the vectors
    whose ids, hashed with ``seed``, come first (a null id hashes as an empty
    one, ties go by components); fewer than ``k`` vectors make fewer
    centroids, none make no rows.  Of equally near centroids the smaller number
    wins.  Rows that repeat an id are clustered each on their own.

    The centroids and their k * k normals are held in memory by every task.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all, null
    beyond 64 bits).
    """
    work = Workspace(vectors.sparkSession)
    id_text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    order_key = F.sha2(F.concat(F.lit(f"{seed}:"), id_text), 256)
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"), order_key.alias("order_key"))
    centroids = _first_centroids(rows, k, dims, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            at, values = integer_vectors(batch.column(1), dims, scale)
            best, distance = tournament.assign(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    assigned = work.store(rows.select("vec_id", "vector").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "assigned")
    totals = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20, 0)")).alias("total"))
    # At most k rows, so one task can add them up and every task can hold them.
    inertia = totals.select(
        "cluster", F.col("total").try_cast("long").alias("cluster_inertia"),
        F.sum("total").over(Window.partitionBy()).try_cast("long").alias("inertia"),
    )
    return assigned.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia"), centroids


def centroid_table(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster`` and ``components`` (array of integers), one row for each centroid."""
    table = pd.DataFrame({"cluster": np.arange(len(centroids), dtype=np.int32), "components": centroids.tolist()})
    return vectors.sparkSession.createDataFrame(table, "cluster int, components array<long>")
