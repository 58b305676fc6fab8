"""Named table scans over a folder of Parquet tables (one ``NAME.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("rides", "trip_archives", "weather_sites", "hourly_payloads", "current_polls")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_path(data_dir: str, name: str) -> str:
    """The table as a stream's source: a pattern, as streams take a single file only by one; it matches a folder of files too."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table; filters and projections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))
