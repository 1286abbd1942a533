"""A quality score from how well a text compresses with good and with bad examples.

One Zstandard dictionary is trained on pieces of well-written labelled texts,
one on pieces of poor ones.  A text is compressed piece by piece with both;
the difference of the compressed sizes over their sum is turned into a
probability by a logistic curve fitted on other labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.workspace import prepared, text_key

# Short pieces keep the dictionary in charge; a long piece would be compressed from its own beginning.
PIECE_BYTES = 512
DICTIONARY_BYTES = 256_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve; without dictionaries every text gets ``offset``'s probability."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


class Scorer:
    """Compresses texts with a model's dictionaries; one per task."""

    def __init__(self, good: bytes, bad: bytes):
        self._compressors = [self._compressor(d) for d in (good, bad)] if good and bad else []

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
        )

    def difference(self, data: bytes) -> float:
        """From -1 to 1, higher when the good dictionary compresses the whole text better; 0 for an empty one."""
        if not data or not self._compressors:
            return 0.0
        view = memoryview(data)
        pieces = [view[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in self._compressors)
        return (bad - good) / (bad + good)


def _sample(labels: DataFrame, part: int, documents: int) -> DataFrame:
    """Up to ``documents`` ids per label from one half of the labelled rows, chosen by hash."""
    half = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == part)
    chosen = [half.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(documents) for q in (0, 1)]
    return F.broadcast(chosen[0].unionByName(chosen[1]))


def _dictionary(pieces: list[bytes]) -> bytes:
    if not pieces:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: use them as they are
        return b"".join(pieces)[-DICTIONARY_BYTES:].rjust(8)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, lightly regularised."""
    if not len(y):
        return 0.0, 0.0
    inputs = np.stack([x, np.ones_like(x)], axis=1)
    weights, ridge = np.zeros(2), np.diag([1e-4, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (y - p) - ridge @ weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 4000,
    pieces_per_label: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit on a bounded sample of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``documents_per_label`` labelled documents of each kind give the
    dictionaries (from ``pieces_per_label`` pieces of each kind), as many
    others the curve.  Rows with a null id or label are not used.  If one kind
    is missing, every text gets the share of good labels.
    """
    prepared(docs.sparkSession)
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").distinct()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                data = text.as_py()
                pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([quality] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())], ["quality", "piece"]
                )

    examples = texts.join(_sample(labels, 0, documents_per_label), "doc_id").select("text", F.col("quality").cast("int"))
    pieces = examples.mapInArrow(cut, "quality int, piece binary")
    dictionaries = []
    for quality in (1, 0):
        some = pieces.where(F.col("quality") == quality).orderBy(F.xxhash64("piece"), "piece").limit(pieces_per_label)
        dictionaries.append(_dictionary([bytes(row.piece) for row in some.select("piece").collect()]))
    good, bad = dictionaries if all(dictionaries) else (b"", b"")

    others = texts.join(_sample(labels, 1, documents_per_label), "doc_id")
    marked = _differences(others.select("doc_id", "text", F.col("quality").cast("double")), good, bad).select("quality", "difference").collect()
    slope, offset = _fit_curve(np.array([r.difference for r in marked], float), np.array([r.quality for r in marked], float))
    return QualityModel(good, bad, slope, offset)


def _differences(rows: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """Replace ``text``, the second column, by ``difference`` at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(good, bad)
        for batch in batches:
            values = [scorer.difference(text.as_py() or b"") for text in batch.column(1).cast(pa.binary())]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(values, pa.float64())], [*names, "difference"])

    return rows.mapInArrow(run, rows.drop("text").withColumn("difference", F.lit(0.0)).schema)


def _probability(model: QualityModel, difference: Column) -> Column:
    return 1 / (1 + F.exp(-(F.lit(model.slope) * difference + F.lit(model.offset))))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``row_key``, ``score`` of every whole text; a null text scores as an empty one."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), text_key(F.col(text_column)).alias("row_key"))
    scored = _differences(rows, model.good, model.bad)
    return scored.select("doc_id", "row_key", _probability(model, F.col("difference")).alias("score"))


def keep_good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, all columns unchanged and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.good, model.bad)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column)).cast(pa.binary())
            x = np.array([scorer.difference(text.as_py() or b"") for text in texts], float)
            yield batch.filter(pa.array(1 / (1 + np.exp(-(model.slope * x + model.offset))) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the ids that the given checksum fold keeps out of training; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
