"""Working tables and row selection shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.session import checkpoint_dir, configure

# The characters that separate words, as a Java/RE2 character class.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Texts vary from a word to megabytes, so batches sent to Python are small.
_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
}


def word_blocks(data: bytes, size: int = 1 << 18) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, at most ``size`` at a time, so that a huge text needs no huge list."""
    while data:
        words = data.split(None, size)
        data = words.pop() if len(words) > size else b""
        if words:
            yield words


def prepared(spark: SparkSession) -> SparkSession:
    """The session with small batches for Python, unless it sets their size itself."""
    for key, value in _BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


class Workspace:
    """A new folder for one job's working tables in the cluster's shared storage.

    The folder lies under ``spark.checkpoint.dir``.  Only a local session may
    leave that unset; it then gets a temporary folder.  Results read from the
    working tables lazily, so the folder stays until its owner clears the
    shared storage.
    """

    def __init__(self, spark: SparkSession):
        self.spark = prepared(spark)
        base = checkpoint_dir(spark)
        if base is None:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            base = "file://" + tempfile.mkdtemp(prefix="driftwatch-")
        if "://" not in base and base.startswith("file:"):
            base = "file://" + base[len("file:"):]
        self.path = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back, which also cuts its lineage."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.xxhash64(text)


def pick_rows(docs: DataFrame, chosen: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` named in ``chosen`` (id, text key), one row for each.

    All columns are kept whatever their names.  Null ids match null ids.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_column).alias("row_id"), text_key(F.col(text_column)).alias("row_key")
    )
    wanted = chosen.toDF("wanted_id", "wanted_key")
    matched = rows.join(
        wanted, F.col("row_id").eqNullSafe(F.col("wanted_id")) & (F.col("row_key") == F.col("wanted_key")), "left_semi"
    )
    once = Window.partitionBy("row_id", "row_key").orderBy("row_id", "row_key")
    return matched.withColumn("copy", F.row_number().over(once)).where("copy = 1").select("row.*")
