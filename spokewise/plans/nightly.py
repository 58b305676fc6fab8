"""The nightly load: trips and hourly weather of a month range, each replacing its table when it succeeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans.hourly import hourly_payload_rows, hourly_weather
from spokewise.plans.trips import clean_trips
from spokewise.schemas import CLEAN_TRIP_SCHEMA, HOURLY_WEATHER_SCHEMA
from spokewise.session import scratch_path
from spokewise.sources.archives import ingest_trip_archives
from spokewise.sources.sinks import coerce
from spokewise.sources.runs import open_runs


def _loaded(name: str, read: DataFrame, table: DataFrame, time: str) -> DataFrame:
    """One row on a loaded table; ``read`` holds one number, the rows read."""
    return table.agg(F.count(F.lit(1)).alias("rows_loaded"), F.min(time).alias("first_time"), F.max(time).alias("last_time")).select(
        F.lit(name).alias("table_name"), read.scalar().alias("rows_read"), "rows_loaded", "first_time", "last_time")


def _load(spark: SparkSession, state_dir: str, table: str, df: DataFrame) -> DataFrame:
    run = open_runs(spark, state_dir).start()
    loaded = run.write(table, df)
    run.finish()
    return loaded


def nightly_history_load(archives: DataFrame, payloads: DataFrame, state_dir: str, first_month: str, last_month: str) -> DataFrame:
    """Load the clean trips, then the hourly weather, of the inclusive 'yyyyMM' range; one row per table.

    Each load is a run of its own below ``state_dir`` (tables ``trips`` and
    ``hourly_weather``): a load that fails is never listed as complete, so the
    table of the night before stays.  Skipped exports are listed, with the reason, in
    the run's own folder below ``state_dir/skipped_exports``.
    """
    spark = archives.sparkSession
    run = scratch_path(spark, "nightly_history_load")
    skipped = f"{state_dir}/skipped_exports/{run.rsplit('-', 1)[-1]}"
    extracted = ingest_trip_archives(archives, f"{run}/rows", skipped, first_month, last_month)
    trips = _load(spark, state_dir, "trips", coerce(clean_trips(extracted), CLEAN_TRIP_SCHEMA))
    in_range = F.date_format("date", "yyyyMM").between(first_month, last_month)
    weather = _load(spark, state_dir, "hourly_weather", coerce(hourly_weather(payloads).where(in_range), HOURLY_WEATHER_SCHEMA))
    hours = hourly_payload_rows(payloads).select("location_id", "date").where(in_range).distinct()
    return (_loaded("trips", extracted.select(F.count(F.lit(1))), trips, "started_at")
            .union(_loaded("hourly_weather", hours.select(F.count(F.lit(1))), weather, "date")))
