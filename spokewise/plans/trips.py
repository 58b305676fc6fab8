"""Trip cleaning: from extracted trip rows to the clean trip table, and its reports.

Cleaning rules, in order:

1. A row is *incomplete* if any of the 13 trip columns is missing (NULL,
   NaN, or a missing token) or a trip time is malformed (not
   'yyyy-MM-dd HH:mm:ss[.f{1,6}]' or not a real calendar time).  Incomplete
   rows are removed first.
2. Every remaining row whose ride_id occurs more than once is removed, exact
   copies included: a repeated ID is ambiguous, so no copy is trusted.
3. Times become wall-clock timestamps; start_year/month/day come from the
   start; duration is end minus start in minutes, rounded to 2 places on
   its exact binary value.  Zero and negative durations stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokewise.functions import (
    calendar_parts, duration_minutes, is_missing, months_between_yyyymm, parse_trip_ts,
    round2_half_even_exact, trip_ts_status,
)
from spokewise.operators.keys import keep_unique_keys
from spokewise.schemas import CLEAN_TRIP_COLUMNS, TRIP_COLUMNS, TRIP_COORD_COLUMNS

DEFAULT_MAX_MINUTES = 1500.0


def _any_missing() -> F.Column:
    cond = F.lit(False)
    for c in TRIP_COLUMNS:
        cond = cond | is_missing(c, numeric=c in TRIP_COORD_COLUMNS)
    return cond


def flag_trips(rides: DataFrame) -> DataFrame:
    """Add parsed times, their status and the row's completeness to extracted trip rows.

    Adds started_ts, ended_ts, started_status, ended_status, has_missing,
    has_malformed and complete.
    """
    # Parsing inside a generator keeps filters on the parsed values above it: each time text
    # is parsed once, instead of once more in every predicate the optimizer pushes down.
    # Predicates on the raw columns (the missing tokens) still reach the scan.
    parsed = rides.select("*", F.inline(F.array(F.struct(
        parse_trip_ts("started_at").alias("started_ts"), parse_trip_ts("ended_at").alias("ended_ts")))))
    flagged = parsed.withColumns({
        "started_status": trip_ts_status("started_at", F.col("started_ts")),
        "ended_status": trip_ts_status("ended_at", F.col("ended_ts")),
        "has_missing": _any_missing(),
    })
    malformed = (F.col("started_status") == "malformed") | (F.col("ended_status") == "malformed")
    return flagged.withColumns({
        "has_malformed": malformed,
        "complete": ~F.col("has_missing") & ~malformed,
    })


def clean_projection(df: DataFrame) -> DataFrame:
    """Complete rows (with started_ts, ended_ts) to the 17 clean columns."""
    derived = calendar_parts("started_ts", prefix="start_")
    return df.select(
        "ride_id", "rideable_type",
        F.col("started_ts").alias("started_at"), F.col("ended_ts").alias("ended_at"),
        "start_station_name", "start_station_id", "end_station_name", "end_station_id",
        "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
        *[col.alias(name) for name, col in derived.items()],
        round2_half_even_exact(duration_minutes("started_ts", "ended_ts")).alias("duration"),
    )


def complete_trips(rides: DataFrame) -> DataFrame:
    """Rows with no missing or malformed value, with parsed times (before the unique-ID rule)."""
    return flag_trips(rides).where(F.col("complete"))


def clean_trips(rides: DataFrame) -> DataFrame:
    """The clean trip table: complete rows whose ride_id occurs once, 17 columns."""
    complete = complete_trips(rides).select(
        *[c for c in TRIP_COLUMNS if c not in ("started_at", "ended_at")], "started_ts", "ended_ts")
    unique = keep_unique_keys(complete, ["ride_id"])
    return clean_projection(unique).select(*CLEAN_TRIP_COLUMNS)


def malformed_time_values(rides: DataFrame) -> DataFrame:
    """Quarantine: one row per malformed trip time, with its column and text."""
    flagged = flag_trips(rides)
    cells = F.explode(F.array(
        F.struct(F.lit("started_at").alias("column"), F.col("started_at").alias("value"),
                 F.col("started_status").alias("status")),
        F.struct(F.lit("ended_at").alias("column"), F.col("ended_at").alias("value"),
                 F.col("ended_status").alias("status")),
    )).alias("cell")
    rows = flagged.select("ride_id", "source_month", cells) if "source_month" in rides.columns \
        else flagged.select("ride_id", cells)
    return (rows.where(F.col("cell.status") == "malformed")
            .select(*[c for c in rows.columns if c != "cell"],
                    F.col("cell.column").alias("column"), F.col("cell.value").alias("value")))


def load_clean_trips(rides: DataFrame, target: str, quarantine: str | None = None) -> dict[str, int]:
    """Full refresh of the clean trip table at ``target``, partitioned by start year and month.

    Malformed time values go to ``quarantine`` with their column and text.
    Returns the row counts read, complete and unique, measured while writing.
    """
    read_obs, complete_obs, unique_obs = Observation("read"), Observation("complete"), Observation("unique")
    observed = rides.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    flagged = flag_trips(observed).where(F.col("complete")).observe(complete_obs, F.count(F.lit(1)).alias("rows"))
    complete = flagged.select(*[c for c in TRIP_COLUMNS if c not in ("started_at", "ended_at")],
                              "started_ts", "ended_ts")
    clean = clean_projection(keep_unique_keys(complete, ["ride_id"])).select(*CLEAN_TRIP_COLUMNS)
    clean = clean.observe(unique_obs, F.count(F.lit(1)).alias("rows"))
    # Few files per month, yet no task takes a large month whole.
    (clean.hint("rebalance", "start_year", "start_month")
     .write.partitionBy("start_year", "start_month").parquet(target))
    if quarantine:
        malformed_time_values(rides).write.parquet(quarantine)
    return {
        "read": int(read_obs.get["rows"]),
        "complete": int(complete_obs.get["rows"]),
        "unique": int(unique_obs.get["rows"]),
    }


def transform_trip_csv(spark, source: str, target: str) -> dict[str, int]:
    """Extracted trips as CSV in, the clean trip table as CSV out (header, no index column).

    Columns bind by header name; text that does not parse as its type counts
    as missing.  Returns the row counts read and unique, measured while the
    output is written.
    """
    from spokewise.schemas import RAW_TRIP_SCHEMA
    from spokewise.sources.csv_files import read_csv, write_csv

    read_obs, unique_obs = Observation("csv-read"), Observation("csv-unique")
    raw = read_csv(spark, source, RAW_TRIP_SCHEMA, strict=False).observe(read_obs, F.count(F.lit(1)).alias("rows"))
    write_csv(clean_trips(raw).observe(unique_obs, F.count(F.lit(1)).alias("rows")), target)
    return {"read": int(read_obs.get["rows"]), "unique": int(unique_obs.get["rows"])}


def parse_trip_times(rides: DataFrame) -> DataFrame:
    """Every extracted row's start and end parsed, each classified ok, missing or malformed."""
    flagged = flag_trips(rides)
    return flagged.select("ride_id", "started_ts", "ended_ts", "started_status", "ended_status")


def trip_cleaning_funnel(rides: DataFrame) -> DataFrame:
    """Rows at each cleaning stage: read, malformed, complete, unique.

    One aggregation per ride_id (combined map-side), then a global sum; the
    stage rows come from ``stack``, with no join.
    """
    flagged = flag_trips(rides)
    per_key = flagged.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("has_missing") & F.col("has_malformed")).alias("n_malformed"),
        F.count_if(F.col("complete")).alias("n_complete"),
    )
    totals = per_key.agg(
        F.sum("n").alias("read"),
        F.sum("n_malformed").alias("malformed"),
        F.sum("n_complete").alias("complete"),
        F.count_if(F.col("n_complete") == 1).alias("unique"),
    )
    return totals.select(F.expr(
        "stack(4, 'read', cast(read as bigint), 'malformed', cast(malformed as bigint), "
        "'complete', cast(complete as bigint), 'unique', cast(unique as bigint)) as (stage, rows)"))


def repeated_ride_ids(rides: DataFrame) -> DataFrame:
    """ride_ids occurring more than once, with rows, distinct rows and complete rows."""
    flagged = flag_trips(rides)
    row_cols = TRIP_COLUMNS + ["source_month"]
    distinct_rows = flagged.groupBy(*row_cols).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("complete")).alias("n_complete"))
    return (distinct_rows.groupBy("ride_id")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum("n_complete").alias("complete_rows"))
            .where(F.col("rows") > 1)
            .select("ride_id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
                    F.col("complete_rows").cast("long")))


def late_ride_report(rides: DataFrame) -> DataFrame:
    """Rows per (source_month, lag): months from the start month to the export month."""
    flagged = flag_trips(rides).where(F.col("started_status") == "ok")
    lag = months_between_yyyymm(F.year("started_ts"), F.month("started_ts"), "source_month")
    return (flagged.groupBy("source_month", lag.alias("lag"))
            .agg(F.count(F.lit(1)).alias("rows")))


def trips_within_duration_limit(clean: DataFrame, max_minutes: float = DEFAULT_MAX_MINUTES) -> DataFrame:
    """Clean trips with duration at most ``max_minutes``; no lower bound."""
    return clean.where(F.col("duration") <= F.lit(float(max_minutes)))


def trips_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """The n clean trips with the smallest ride_id (a top-n, not a full sort)."""
    return clean.orderBy("ride_id").limit(n)


def trip_duration_anomalies(clean: DataFrame, max_minutes: float = DEFAULT_MAX_MINUTES) -> DataFrame:
    """Per start month: rides, non-positive durations, durations above the limit, longest."""
    return (clean.groupBy(F.col("start_year").alias("year"), F.col("start_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(F.col("duration") <= 0).alias("non_positive"),
                 F.count_if(F.col("duration") > F.lit(float(max_minutes))).alias("over_limit"),
                 F.max("duration").alias("longest")))
