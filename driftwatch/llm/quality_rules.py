"""Quality rules whose cutoffs follow the documents of the same language and source.

Each measure is summarised by a mergeable quantile sketch per language and
source.  How far a group's limit lies above its median follows from its
quantiles and those of its language, so a group with little spread gets a tight
limit and one with many poor texts does not get a loose one.  The fewer documents
a group has, the more its language counts, and likewise for small languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import Workspace, text_key, word_blocks

WIDTH = 5
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Measure: numerator, denominator, and what a single occurrence adds to the numerator at least.
MEASURES = {
    "symbols": ("n_symbols", "word_chars", 1),
    "dup_lines": ("n_dup_lines", "n_lines", 1),
    "repeats": ("n_repeat_words", "n_words", 2 * WIDTH),
    "word_length": ("word_chars", "n_words", 1),
}
LEVELS = (0.1, 0.5, 0.9)
# In a bell curve one value in a thousand lies more than this many times as far above the median as the 0.9 quantile.
REACH = 2.4
# A group of this many documents has a weight of 63 % beside its language, one of five times as many has 99 %.
FEW_DOCUMENTS = 10


def repeated_words(hashes: np.ndarray, width: int = WIDTH) -> int:
    """Words lying in a run of ``width`` words that the text holds twice or more."""
    n = len(hashes) - width + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x100000001B3) + hashes[i : i + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again, inside = np.isin(runs, twice), np.zeros(len(hashes), bool)
    for i in range(width):
        inside[i : i + n] |= again
    return int(inside.sum())


def count_text(data: bytes, n_chars: int) -> tuple[int, ...]:
    """``COUNTS`` of a UTF-8 text with ``n_chars`` code points."""
    parts = [np.fromiter(map(hash, words), np.int64, len(words)) for words in word_blocks(data)]
    hashes = np.concatenate(parts).view(np.uint64) if parts else np.zeros(0, np.uint64)
    blanks = len(data) - len(data.translate(None, _SPACES))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(hashes), n_chars - blanks, symbols, len(lines) - len(set(lines)), repeated_words(hashes), len(lines)


def text_counts(docs: DataFrame, id_column: str, text_column: str, lang_column: str, source_column: str) -> DataFrame:
    """``COUNTS`` of every whole text, with its id, row key, language and source."""
    rows = docs.select(
        F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("row_key"), F.col(lang_column).alias("lang"),
        F.col(source_column).alias("source"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(4)
            lengths = pc.utf8_length(texts).to_pylist()
            found = [count_text(t.as_py(), n) for t, n in zip(texts.cast(pa.binary()), lengths)]
            columns = np.array(found, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *[pa.array(c) for c in columns]], ["doc_id", "row_key", "lang", "source", *COUNTS]
            )

    counted = rows.drop("text").select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    return rows.mapInArrow(run, counted.schema)


def _ratio(name: str) -> Column:
    top, bottom, _ = MEASURES[name]
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def _quantiles(name: str) -> Column:
    """Square roots of a measure's quantiles: rates of rare things spread evenly on that scale."""
    found = [F.sqrt(F.kll_sketch_get_quantile_double(F.col(name), F.lit(level))) for level in LEVELS]
    return F.array(*found).alias(name)


def _packed(name: str) -> Column:
    return F.struct("n", *map(_quantiles, MEASURES)).alias(name)


def adaptive_limits(counts: DataFrame) -> DataFrame:
    """``limit_lang``, ``limit_source`` and a struct ``limits`` with the highest usual value of each measure."""
    sketches = counts.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(_ratio(m)).alias(m) for m in MEASURES]
    )
    merged = lambda df: df.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    by_lang = merged(sketches.groupBy("lang")).select(F.col("lang").alias("of_lang"), _packed("language"))
    overall = merged(sketches.groupBy()).where("n > 0").select(_packed("everything"))
    groups = sketches.select("lang", "source", _packed("own"))
    groups = groups.join(by_lang.crossJoin(F.broadcast(overall)), F.col("lang").eqNullSafe(F.col("of_lang")))
    weight = lambda group: 1 - F.exp(-F.col(f"{group}.n") / FEW_DOCUMENTS)

    def limit(name: str) -> Column:
        def at(i: int, group: str, wider: Column) -> Column:
            return weight(group) * F.col(f"{group}.{name}")[i] + (1 - weight(group)) * wider

        language = [at(i, "language", F.col(f"everything.{name}")[i]) for i in range(len(LEVELS))]
        low, middle, high = (at(i, "own", language[i]) for i in range(len(LEVELS)))
        # Poor texts lie above the median, so they may widen the upper side only as far as in the whole language.
        room = F.greatest(middle - low, F.least(high - middle, language[2] - language[1]))
        return F.pow(middle + REACH * room, F.lit(2.0)).alias(name)

    return groups.select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), F.struct(*map(limit, MEASURES)).alias("limits")
    )


def _too_high(name: str) -> Column:
    """Whether a text has more than its limit and chance explain: one occurrence and two standard deviations."""
    top, bottom, unit = MEASURES[name]
    usual = F.col(f"limits.{name}") * F.col(bottom)
    return F.col(top) > usual + unit + 2 * F.sqrt(unit * usual)


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", source_column: str = "source"
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``too_high`` (measures above their limit) and ``kept``.

    A text fails outright with fewer than ten words or with more than a fifth
    of its words in repeated runs.  A null text has no words.  A null language
    or source is a group of its own; repeated rows are judged alike.
    """
    work = Workspace(docs.sparkSession)
    counts = work.store(text_counts(docs, id_column, text_column, lang_column, source_column), "counts")
    limits = work.store(adaptive_limits(counts), "limits")
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    above = [F.when(_too_high(m), F.lit(m)) for m in MEASURES]
    judged = counts.join(limits, same).withColumn("base_failed", failed).withColumn("too_high", F.array_compact(F.array(*above)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("too_high") == 0)).drop("limit_lang", "limit_source", "limits")
