"""Logger files that were sent in more than once: whole, cut short or read out again later.

A file's lines are numbered from 1, so one file holds all lines of another
exactly when it starts with them.  Every line therefore gets a 128-bit digest
of the header and all lines up to it.  Two files agree up to a line when their
digests there are equal, and only digests at which some file ends are compared.
No pairs of files are formed, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.readings import LINE_BLOCK

FILE = ("path", "is_upload")
SEEDS = (1, 2)


def _hashes(prefix: str, *values: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *values).alias(f"{prefix}{seed}") for seed in SEEDS]


def _xor(prefix: str, window=None) -> list[Column]:
    """Combined line hashes; lines carry their number, so the order of combining does not matter."""
    found = [F.bit_xor(f"{prefix}{seed}") for seed in SEEDS]
    return [f.over(window) for f in found] if window is not None else found


def repeated_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file with its ``status`` and the file it repeats, ``match_path``.

    ``files``: campaign, path, is_upload, header, arrived_at; ``lines``: path,
    is_upload, line_no, cells.  Each file is compared with those that arrived
    earlier (at the same instant: with a smaller path) under an equal header:
    ``copy`` has exactly an earlier file's lines, ``part`` only some of them,
    ``longer`` more than them, ``new`` none of these and ``empty`` no lines.
    """
    hashed = lines.select(
        *FILE, "line_no", F.floor((F.col("line_no") - 1) / LINE_BLOCK).alias("block"),
        *_hashes("line", F.col("line_no"), F.to_json("cells")),
    )
    listed = files.select(
        *FILE, F.struct("arrived_at", "path", "is_upload").alias("file"), *_hashes("header", F.to_json("header"))
    )
    sums = [c.alias(f"block{s}") for s, c in zip(SEEDS, _xor("line"))]
    blocks = hashed.groupBy(*FILE, "block").agg(F.count(F.lit(1)).alias("n"), *sums).join(listed, list(FILE))
    whole, earlier = Window.partitionBy(*FILE), Window.partitionBy(*FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    header = [F.col(f"header{s}") for s in SEEDS]
    blocks = blocks.select(
        *FILE, "block", "file", F.sum("n").over(whole).alias("n_lines"),
        *[h.bitwiseXOR(F.coalesce(x, F.lit(0))).alias(f"before{s}") for s, h, x in zip(SEEDS, header, _xor("block", earlier))],
        *[h.bitwiseXOR(x).alias(f"digest{s}") for s, h, x in zip(SEEDS, header, _xor("block", whole))],
    )

    at = ["line_no", *[f"digest{s}" for s in SEEDS]]
    ends = blocks.select(F.col("n_lines").alias("line_no"), *at[1:]).distinct()
    so_far = Window.partitionBy(*FILE, "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    running = hashed.select(*FILE, "block", "line_no", *[x.alias(f"run{s}") for s, x in zip(SEEDS, _xor("line", so_far))])
    points = running.join(blocks.drop(*at[1:]), [*FILE, "block"]).select(
        "file", "line_no", (F.col("line_no") == F.col("n_lines")).alias("is_end"),
        *[F.col(f"run{s}").bitwiseXOR(F.col(f"before{s}")).alias(f"digest{s}") for s in SEEDS],
    )
    reached = points.join(ends, at, "left_semi")

    first = reached.groupBy(*at).agg(
        F.min(F.when(F.col("is_end"), F.col("file"))).alias("ending"),
        F.min(F.when(~F.col("is_end"), F.col("file"))).alias("going_on"),
    )

    def match(is_end: Column, other: str) -> Column:
        return F.min(F.when(is_end & (F.col(other) < F.col("file")), F.col(other)))["path"]

    matches = reached.join(first, at).groupBy("file").agg(
        match(F.col("is_end"), "ending").alias("copy"),
        match(F.col("is_end"), "going_on").alias("part"),
        match(~F.col("is_end"), "ending").alias("longer"),
        F.max(F.when(F.col("is_end"), F.col("line_no"))).cast("long").alias("n_lines"),
    ).select("file.path", "file.is_upload", "copy", "part", "longer", "n_lines")
    status = F.when(F.col("n_lines").isNull(), "empty")
    for name in ("copy", "part", "longer"):
        status = status.when(F.col(name).isNotNull(), name)
    return files.select("campaign", *FILE).join(matches, list(FILE), "left").select(
        "campaign", *FILE, F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        status.otherwise("new").alias("status"), F.coalesce("copy", "part", "longer").alias("match_path"),
    )
