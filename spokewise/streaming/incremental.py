"""Incremental load of the clean trip table, one export month at a time.

Each export month's complete rows (parsed, not yet de-duplicated) are
written as that month's increment and committed atomically: the data folder
is written first and the commit row, holding the month and its row counts,
is appended after it.  A restart skips committed months and redoes an
uncommitted one from scratch, in a new folder; only committed folders are read.

The table after month m is clean_trips over all rows exported up to m:
the complete rows of committed increments up to m, minus every ride_id
occurring more than once among them.  So a ride that was unique leaves the
table when it repeats in a later export, and late rows join the trips of
their start month.  ``table_as_of`` reads it for any committed month.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.operators.keys import keep_unique_keys
from spokewise.plans.trips import clean_projection, flag_trips
from spokewise.session import path_exists
from spokewise.schemas import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, TRIP_COLUMNS, TRIP_COORD_COLUMNS

COUNTS_SCHEMA = T.StructType([
    T.StructField("source_month", T.StringType()),
    T.StructField("read", T.LongType()),
    T.StructField("complete", T.LongType()),
    T.StructField("load", T.StringType()),
])


# A month's increment as stored: complete rows with parsed times, partitioned by source_month and load.
INCREMENT_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in TRIP_COORD_COLUMNS else T.StringType())
     for c in TRIP_COLUMNS if c not in ("started_at", "ended_at")]
    + [T.StructField("started_ts", T.TimestampNTZType()), T.StructField("ended_ts", T.TimestampNTZType()),
       T.StructField("source_month", T.StringType()), T.StructField("load", T.StringType())])


def _commits(spark: SparkSession, state_dir: str) -> DataFrame | None:
    if not path_exists(spark, f"{state_dir}/_commits"):
        return None
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{state_dir}/_commits")


def committed_months(spark: SparkSession, state_dir: str) -> list[str]:
    commits = _commits(spark, state_dir)
    return [] if commits is None else sorted(r["source_month"] for r in commits.select("source_month").collect())


def load_month(rides: DataFrame, month: str, state_dir: str) -> dict[str, int]:
    """Write and commit one export month's increment; returns its row counts."""
    spark = rides.sparkSession
    seen = Observation(f"month-{month}")
    flagged = flag_trips(rides.where(F.col("source_month") == month)).observe(
        seen, F.count(F.lit(1)).alias("read"), F.count_if(F.col("complete")).alias("complete"))
    increment = flagged.where(F.col("complete")).select(
        *[c for c in TRIP_COLUMNS if c not in ("started_at", "ended_at")], "started_ts", "ended_ts")
    load = uuid.uuid4().hex
    increment.write.parquet(f"{state_dir}/increments/source_month={month}/load={load}")
    counts = seen.get
    row = (month, int(counts["read"]), int(counts["complete"]), load)
    spark.createDataFrame([row], COUNTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state_dir}/_commits")
    return {"source_month": month, "read": row[1], "complete": row[2]}


def table_as_of(spark: SparkSession, state_dir: str, month: str | None = None) -> DataFrame:
    """The clean trip table after the committed month ``month`` (default: the last)."""
    commits = _commits(spark, state_dir)
    done = [] if commits is None else [r["load"] for r in commits.collect() if month is None or r["source_month"] <= month]
    if not done:
        return spark.createDataFrame([], CLEAN_TRIP_SCHEMA)
    increments = (spark.read.schema(INCREMENT_SCHEMA).parquet(f"{state_dir}/increments")
                  .where(F.col("load").isin(done)))
    unique = keep_unique_keys(increments.drop("source_month", "load"), ["ride_id"])
    return clean_projection(unique).select(*CLEAN_TRIP_COLUMNS)


def incremental_trip_load(rides: DataFrame, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Load every uncommitted export month in ascending order; return the table after the last.

    ``stop_after`` stops after that many months were loaded in this call,
    as a job interrupted part-way would.
    """
    spark = rides.sparkSession
    months = [r["source_month"] for r in rides.select("source_month").distinct().orderBy("source_month").collect()]
    done = set(committed_months(spark, state_dir))
    loaded = 0
    for month in months:
        if month in done:
            continue
        if stop_after is not None and loaded >= stop_after:
            break
        load_month(rides, month, state_dir)
        loaded += 1
    return table_as_of(spark, state_dir)


def month_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Row counts recorded per committed export month."""
    commits = _commits(spark, state_dir)
    return commits if commits is not None else spark.createDataFrame([], COUNTS_SCHEMA)

