"""Mixing sources to target weights, in DataFrame and SQL functions only.

Every source is dealt into blocks by a hash of its documents, which permutes
them.  Its target, in words, says how many whole passes over the source and
which further blocks the mix takes.  A binary tree then splits these block
quotas among the output shards: at each node one half receives half of the
blocks, and how many of them come from each source is a multivariate
hypergeometric draw.  The quotas of all shards add up exactly, the blocks they
receive are disjoint, and rows are shuffled within their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.llm.workspace import SPACE, WORD, Workspace, text_key

# Blocks that a source is dealt into; a source's block table has as many rows.
BLOCKS = 4096
SEED = 20
# A larger shard is written by several tasks.
PARTITION_WORDS = 50_000_000


def _let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _walk(first: str, last: str, step: int, ratio: str, stop: str) -> str:
    """SQL that sums relative probabilities from the mode on; ``at`` is the outcome where ``stop`` falls."""
    return (
        f"aggregate(sequence({first}, {last}, {step}L), named_struct('p', 1D, 'sum', 0D, 'at', {first}),"
        f" (a, k) -> named_struct('p', a.p * {ratio}, 'sum', a.sum + a.p, 'at', if(a.sum <= {stop}, k, a.at)))"
    )


def hypergeometric_sql(uniform: str, pool: str, good: str, drawn: str) -> str:
    """SQL for how many of ``drawn`` blocks out of ``pool`` are among its ``good`` ones.

    Inverts the distribution function outward from its mode.  Outcomes more
    than twelve deviations away lie below the precision of a double.
    """
    up = "((h.good - k) * 1D * (h.drawn - k)) / ((k + 1) * 1D * (h.pool - h.good - h.drawn + k + 1))"
    down = "(k * 1D * (h.pool - h.good - h.drawn + k)) / ((h.good - k + 1) * 1D * (h.drawn - k + 1))"
    low = f"greatest(0L, {drawn} - ({pool} - {good}))"
    high = f"least({good}, {drawn})"
    mode = f"cast(floor(({drawn} + 1D) * ({good} + 1D) / ({pool} + 2D)) as bigint)"
    reach = f"cast(20 + 12 * ceil(sqrt({drawn} * 1D * {good} / greatest({pool}, 1L))) as bigint)"
    known = (
        f"named_struct('u', {uniform}, 'pool', {pool}, 'good', {good}, 'drawn', {drawn}, 'reach', {reach},"
        f" 'low', {low}, 'high', {high}, 'mode', least({high}, greatest({low}, {mode})))"
    )
    first, top, bottom = "h.mode", "least(h.high, h.mode + h.reach)", "greatest(h.low, h.mode - h.reach)"
    above, below = _walk(first, top, 1, up, "t.stop"), _walk(first, bottom, -1, down, "t.stop - t.above + 1")
    masses = (
        f"named_struct('above', {_walk(first, top, 1, up, '0D')}.sum, 'below', {_walk(first, bottom, -1, down, '0D')}.sum)"
    )
    stop = "named_struct('above', m.above, 'stop', h.u * (m.above + m.below - 1))"
    picked = _let("t", stop, f"if(t.stop < t.above, {above}.at, {below}.at)")
    return _let("h", known, _let("m", masses, picked))


def split_quotas(quotas: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """Split one row's array ``quota`` among 2 ** ``levels`` rows ``shard``, ``quota``."""
    uniform = f"shiftrightunsigned(xxhash64({seed}, node, i), 11) / 9007199254740992D"
    draw = hypergeometric_sql(uniform, "s.pool", "quota[i]", "s.need")
    total = "aggregate(quota, 0L, (a, x) -> a + x)"
    left = (
        f"aggregate(sequence(0, size(quota) - 1), named_struct('left', cast(array() as array<bigint>),"
        f" 'pool', {total}, 'need', {total} div 2), (s, i) -> "
        + _let("x", draw, "named_struct('left', concat(s.left, array(x)), 'pool', s.pool - quota[i], 'need', s.need - x)")
        + ").left"
    )
    halves = _let("half", left, "array(half, zip_with(quota, half, (a, b) -> a - b))")
    nodes = quotas.select(F.lit(1).cast("long").alias("node"), "quota")
    for _ in range(levels):
        nodes = nodes.selectExpr("node", f"posexplode({halves}) as (side, quota)").selectExpr(
            "2 * node + side as node", "quota"
        )
    return nodes.selectExpr(f"cast(node - {2 ** levels} as int) as shard", "quota")


# How far, as a share of it, a source may miss its target so that its last document stays whole.
TOLERANCE = 0.01


def source_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target`` to ``source_size`` and ``weight``: shares of all words, none above its cap.

    A source stops at ``max_repeats`` times its size; what is left over is
    shared by weight among the others.  Sorted by how soon they reach their
    cap, the sources before some position are capped and the rest share one
    level per unit of weight.  Sources without a positive weight get nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sources.withColumn("weight", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)))
    ranked = ranked.withColumn("full_at", F.when(F.col("weight") > 0, cap / F.col("weight")))
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), "source_no")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = ranked.withColumn(
        "level",
        F.when(
            F.col("weight") > 0,
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
            / F.sum("weight").over(onward),
        ),
    )
    open_level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    share = F.least(cap, F.coalesce(open_level * F.col("weight"), cap))
    target = F.when(F.col("weight") > 0, share).otherwise(0.0)
    return ranked.withColumn("target", target).drop("full_at", "level")


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """``source``, ``weight``: the given weights dealt in turn to the sources by code point, null last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_repeats: float = 3.0,
    levels: int = 6,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Which words of which documents go to which of 2 ** ``levels`` shards.

    One row per document: ``doc_id``, ``row_key``, ``size``, ``source_size``,
    ``target``, ``taken`` and ``copies`` (``shard``, ``words`` for each time the
    document is taken).  All sizes are in words.  Documents are taken whole.
    Only where that would miss a source's target by over ``TOLERANCE`` of it,
    as in a source of very few documents, one document of the source is cut.  A null
    text has no words; a null source is a source; repeated rows are documents
    of their own.  The same input gives the same mix.
    """
    work = Workspace(docs.sparkSession)
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    sizes = work.store(
        docs.select(
            F.col(id_column).alias("doc_id"),
            text_key(F.col(text_column)).alias("row_key"),
            F.col(source_column).alias("source"),
            F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
            order.alias("place"),
            F.pmod(order, F.lit(BLOCKS)).cast("int").alias("block"),
            F.monotonically_increasing_id().alias("row_no"),
        ),
        "sizes",
    )
    blocks = work.store(sizes.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")

    totals = blocks.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("*").alias("n_blocks"))
    weighted = totals.join(
        weights.toDF("weighted_source", "weight"), F.col("source").eqNullSafe(F.col("weighted_source")), "left"
    )
    numbered = weighted.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = source_targets(numbered, max_repeats).withColumn("quota", F.round("target").cast("long"))
    some = F.greatest("source_size", F.lit(1).cast("long"))
    sources = sources.select(
        F.col("source").alias("named_source"), "source_no", "source_size", "n_blocks", "target",
        F.floor(F.col("quota") / some).alias("passes"), (F.col("quota") % some).alias("rest"),
    )

    in_source = Window.partitionBy("source").orderBy("block")
    placed = blocks.join(sources, F.col("source").eqNullSafe(F.col("named_source"))).select(
        "source", "block", "source_no", "source_size", "n_blocks", "target", "passes", "rest",
        (F.row_number().over(in_source) - 1).alias("position"),
        (F.sum("words").over(in_source) - F.col("words")).alias("start"),
    )
    draws = F.col("passes") + F.when(F.col("start") < F.col("rest"), 1).otherwise(0)
    placed = work.store(placed.withColumn("draws", draws), "placed")

    drawn = placed.groupBy("source_no").agg(F.sum("draws").alias("drawn"))
    root = drawn.agg(F.sort_array(F.collect_list(F.struct("source_no", "drawn"))).alias("all")).select(
        F.col("all.drawn").alias("quota")
    )
    shards = split_quotas(root.where(F.size("quota") > 0), levels, seed)
    ends = shards.select("shard", F.posexplode("quota").alias("at", "blocks")).select(
        "shard",
        (F.col("at") + 1).alias("quota_source"),
        F.sum("blocks").over(Window.partitionBy("at").orderBy("shard")).alias("end"),
    )
    ends = ends.groupBy("quota_source").agg(F.sort_array(F.collect_list("end")).alias("ends"))
    shard_of = "transform(sequence(1L, draws), c -> size(filter(ends, e -> e <= (c - 1) * n_blocks + position)))"
    dealt = placed.join(ends, F.col("source_no") == F.col("quota_source")).select(
        F.col("source").alias("block_source"), F.col("block").alias("block_no"), "source_size", "target", "passes",
        "rest", "start", F.when(F.col("draws") > 0, F.expr(shard_of)).otherwise(F.expr("cast(array() as array<int>)")).alias("shards"),
    )
    dealt = work.store(dealt, "dealt")

    in_block = Window.partitionBy("source", "block").orderBy("place", "doc_id", "row_no")
    rows = sizes.withColumn("ahead", F.sum("size").over(in_block) - F.col("size"))
    rows = rows.join(dealt, F.col("source").eqNullSafe(F.col("block_source")) & (F.col("block") == F.col("block_no")))
    left = F.col("rest") - F.col("start") - F.col("ahead")
    exact = F.greatest(F.lit(0).cast("long"), F.least("size", left))
    nearest = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0)
    fits = F.abs(nearest - exact) <= TOLERANCE * F.col("target")
    rows = rows.withColumn("part", F.when(fits, nearest).otherwise(exact))
    copies = F.transform(
        "shards", lambda shard, i: F.struct(shard.alias("shard"), F.when(i < F.col("passes"), F.col("size")).otherwise(F.col("part")).alias("words"))
    )
    # A pass over the rest that ends before this document leaves out its last copy.
    whole = F.slice(copies, F.lit(1), F.col("passes").cast("int"))
    drawn = F.when((left > 0) & ((F.col("part") > 0) | (F.col("size") == 0)), copies).otherwise(whole)
    # A document counts for what the shards draw of it.
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return rows.withColumn("copies", drawn).select(
        "doc_id", "row_key", "size", "source_size", "target", taken.alias("taken"), "copies"
    )


def mixed_documents(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """The rows of ``docs`` as the plan takes them, repeats included, each shard shuffled.

    A shard has one part for every ``partition_words`` words of an average
    shard.  Its rows are dealt to the parts by hash, so each part is as mixed
    as the whole shard, and a part is never divided among partitions.
    """
    pieces = plan.select(F.explode("copies").alias("piece"))
    words, shards = pieces.agg(F.sum("piece.words"), F.count_distinct("piece.shard")).first()
    parts = max(1, math.ceil((words or 0) / max(1, shards) / partition_words))
    copies = plan.select(
        F.col("doc_id").alias("taken_id"), F.col("row_key").alias("taken_key"), "size", F.posexplode("copies").alias("copy", "part")
    )
    # Rows that repeat an id and a text have one plan row each; one of them stands for all.
    once = Window.partitionBy("taken_id", "taken_key", "copy").orderBy("part")
    copies = copies.withColumn("same", F.row_number().over(once)).where("same = 1")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"), text_key(F.col(text_column)).alias("row_key"))
    rows = rows.join(copies, F.col("row_id").eqNullSafe(F.col("taken_id")) & (F.col("row_key") == F.col("taken_key")))
    pieces = F.split(F.col(f"row.{text_column}"), f"(?<={SPACE})(?!{SPACE})")
    blank = F.col(f"row.{text_column}").rlike(f"^{SPACE}").cast("int")
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("part.words").cast("int") + blank), "")
    text = F.when(F.col("part.words") < F.col("size"), cut).otherwise(F.col(f"row.{text_column}"))
    shuffled = rows.withColumn("row", F.col("row").withField(text_column, text)).withColumn("shard", F.col("part.shard"))
    shuffled = shuffled.withColumn("place", F.xxhash64(F.lit(seed), "shard", "row_id", "row_key", "copy"))
    shuffled = shuffled.withColumn("shard_part", F.pmod("place", F.lit(parts)))
    return shuffled.repartition("shard", "shard_part").sortWithinPartitions("shard", "shard_part", "place").select("row.*")
