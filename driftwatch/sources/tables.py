"""Loading the logger and survey tables.

A logger folder listing (``logger_files``), the data lines of every file
(``logger_lines``), each campaign's survey sheet (``survey_rows``) and the
hand-entered depths of the auxiliary loggers (``reference_depths``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("logger_files", "logger_lines", "survey_rows", "reference_depths")


@dataclass(frozen=True)
class SensorTables:
    files: DataFrame
    lines: DataFrame
    survey: DataFrame
    reference: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, folder: str) -> SensorTables:
    """Read the four tables stored as ``<folder>/<name>.parquet``."""
    return SensorTables(
        files=read_table(spark, folder, "logger_files"),
        lines=read_table(spark, folder, "logger_lines"),
        survey=read_table(spark, folder, "survey_rows"),
        reference=read_table(spark, folder, "reference_depths"),
    )
