"""From raw documents to training ids: filter, remove copies, mix the sources and encode.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet and hands it to the next stage.  All stages but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.exact_dedup import drop_exact_duplicates
from driftwatch.llm.jobs import encoded_documents
from driftwatch.llm.mixing import cyclic_weights, mix_sources, mixed_documents
from driftwatch.llm.quality_classifier import keep_good_documents, train_quality_model
from driftwatch.llm.simhash import drop_near_duplicates
from driftwatch.llm.workspace import Workspace
from driftwatch.sources.tables import read_table


def keep_well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the folder's labels, scores below one half."""
    return keep_good_documents(docs, train_quality_model(docs, read_table(spark, folder, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that their sources weigh 5, 2 and 1 in turn."""
    mixed = mixed_documents(docs, mix_sources(docs, cyclic_weights(docs, (5, 2, 1))))
    if "n_chars" not in docs.columns:
        return mixed
    # A document of a very small source may have been cut.
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encoded_documents(docs)


STAGES = [
    ("quality_classifier", keep_well_written),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    work, docs = Workspace(spark), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, folder), name)
    return docs
