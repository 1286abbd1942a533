"""Session helpers: sensible defaults that are only applied when unset."""

from __future__ import annotations

import os
import shutil
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

# Runtime SQL settings the jobs rely on.  They are applied only when the
# session does not already define them, so cluster settings always win.
DEFAULT_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A single logger file may hold a large share of all lines; let AQE split
    # such partitions even when that adds a shuffle before the aggregation.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SQL_CONF`` entries that the session leaves unset.

    In local mode the package is also shipped to the Python workers, whose
    import path need not include this checkout; on a cluster the code is
    shipped by the submitting tool.
    """
    for key, value in DEFAULT_SQL_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _ship_package_to_local_workers(spark)
    return spark


def _ship_package_to_local_workers(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="driftwatch-")
    archive = shutil.make_archive(
        os.path.join(staging, "driftwatch"), "zip", root_dir=os.path.dirname(package_dir), base_dir="driftwatch"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def local_session(app: str = "driftwatch", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder of its own in the shared checkpoint folder (or the warehouse folder)."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
