"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import Workspace


def _nearest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (``a``, ``b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Links stay in
    tables; each step is one aggregation and one join on a stored table, whose
    partitions adaptive execution can split when one node has many links.
    """
    links = work.store(links.where("a <> b").select("a", "b").distinct(), "links-0")
    state, turn = None, 0
    while True:
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = work.store(_nearest(both), f"large-{turn}")
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = work.store(up.where("a <> b").distinct(), f"links-{turn}-large")
        low = work.store(_nearest(large), f"small-{turn}")
        down = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = down.unionByName(low.select("a", F.col("low").alias("b")))
        links = work.store(down.where("a <> b").distinct(), f"links-{turn}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
