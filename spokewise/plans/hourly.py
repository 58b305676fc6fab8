"""Hourly weather: archive replies to the hourly weather table and its reports.

A reply holds a regular time axis (``time``, exclusive ``time_end``,
``step_seconds``) and four parallel value arrays.  It is valid when the axis
is non-empty and every array has exactly ceil((time_end - time) / step)
elements; element i belongs to the UTC instant time + i * step.

For each (location_id, instant) only the element of the newest valid reply
counts (latest fetched_at, then largest payload_id); rows with any NULL or
NaN value are then dropped, and an older reply never fills the gap.  Each
remaining row carries its UTC day's temperature range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from spokewise.functions import calendar_parts, epoch_micros, epoch_seconds_to_ntz, micros_between, nan_to_null
from spokewise.functions.rounding import floor_div
from spokewise.operators.keys import newest_per_key
from spokewise.operators.sequences import next_in_order
from spokewise.schemas import HOURLY_WEATHER_COLUMNS, READING_VALUE_COLUMNS

# Output value column -> array of the archive reply it comes from.
VALUE_ARRAYS = {
    "temp": "temperature_2m",
    "temp_feel": "apparent_temperature",
    "humidity": "relative_humidity_2m",
    "rain": "rain",
}


def _axis():
    h = F.col("hourly")
    span = h["time_end"] - h["time"]
    step = h["step_seconds"].cast("long")
    axis_ok = F.coalesce((step > 0) & (h["time"] < h["time_end"]), F.lit(False))
    expected = F.when(axis_ok, floor_div(span + step - F.lit(1), step))
    lengths = [F.coalesce(F.size(h[a]), F.lit(0)).cast("long") for a in VALUE_ARRAYS.values()]
    return axis_ok, expected, lengths


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Add expected (element count), shortest, longest, reason (NULL when valid) and valid."""
    axis_ok, expected, lengths = _axis()
    lengths_ok = F.lit(True)
    for n in lengths:
        lengths_ok = lengths_ok & (n == expected)
    reason = (F.when(~axis_ok, F.lit("bad_axis"))
              .when(~F.coalesce(lengths_ok, F.lit(False)), F.lit("length_mismatch")))
    return payloads.withColumns({
        "expected": expected,
        "shortest": F.least(*lengths),
        "longest": F.greatest(*lengths),
        "reason": reason,
    }).withColumn("valid", F.col("reason").isNull())


def invalid_hourly_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantine: replies whose axis is empty or whose arrays disagree with it."""
    return (check_payloads(payloads).where(~F.col("valid"))
            .select("payload_id", "location_id", "reason", "expected", "shortest", "longest"))


def hourly_payload_rows(payloads: DataFrame) -> DataFrame:
    """One row per element of every valid reply, NaN and NULL as NULL, overlaps kept.

    The elements are built per reply with ``transform`` over the positions
    and emitted with ``inline``, so the value arrays are not repeated on
    every output row.
    """
    checked = check_payloads(payloads).where(F.col("valid"))
    h = F.col("hourly")
    elements = F.transform(
        F.sequence(F.lit(0), (F.col("expected") - 1).cast("int")),
        lambda i: F.struct(
            i.alias("pos"),
            *[F.get(h[arr], i).alias(name) for name, arr in VALUE_ARRAYS.items()],
        ),
    )
    exploded = checked.select(
        "payload_id", "location_id", "fetched_at",
        h["time"].alias("_t0"), h["step_seconds"].cast("long").alias("_step"),
        F.inline(elements))
    return exploded.select(
        "payload_id", "location_id", "fetched_at",
        epoch_seconds_to_ntz(F.col("_t0") + F.col("pos") * F.col("_step")).alias("date"),
        *[nan_to_null(name).alias(name) for name in VALUE_ARRAYS],
    )


def newest_rows(payloads: DataFrame) -> DataFrame:
    """Newest element per (location_id, date), clustered by (location_id, UTC day).

    Repartitioning by (location_id, day) first lets the newest-reply
    aggregate and the daily-extremes window share one shuffle.
    """
    rows = hourly_payload_rows(payloads).withColumn("_day", F.to_date("date"))
    rows = rows.repartition("location_id", "_day")
    return newest_per_key(rows, ["location_id", "_day", "date"], ["fetched_at", "payload_id"],
                          list(VALUE_ARRAYS))


def _complete() -> F.Column:
    cond = F.lit(True)
    for c in READING_VALUE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def _finish(newest: DataFrame) -> DataFrame:
    complete = newest.where(_complete())
    day = Window.partitionBy("location_id", "_day")
    return complete.select(
        "location_id", "date", *READING_VALUE_COLUMNS,
        *[c.alias(n) for n, c in calendar_parts("date", hour=True).items()],
        F.max("temp").over(day).alias("day_temp_max"),
        F.min("temp").over(day).alias("day_temp_min"),
    ).select(*HOURLY_WEATHER_COLUMNS)


def hourly_weather(payloads: DataFrame) -> DataFrame:
    """The hourly weather table: one row per (location_id, date) with calendar parts and day range."""
    return _finish(newest_rows(payloads))


def load_hourly_weather(payloads: DataFrame, target: str, quarantine: str | None = None) -> dict[str, int]:
    """Full refresh of the hourly weather table; invalid replies go to ``quarantine``.

    Returns the row counts expanded, kept by the newest-reply rule and complete.
    """
    expanded, newest_obs, complete_obs = Observation("expanded"), Observation("newest"), Observation("complete")
    rows = hourly_payload_rows(payloads).observe(expanded, F.count(F.lit(1)).alias("rows"))
    rows = rows.withColumn("_day", F.to_date("date")).repartition("location_id", "_day")
    newest = newest_per_key(rows, ["location_id", "_day", "date"], ["fetched_at", "payload_id"],
                            list(VALUE_ARRAYS)).observe(newest_obs, F.count(F.lit(1)).alias("rows"))
    table = _finish(newest).observe(complete_obs, F.count(F.lit(1)).alias("rows"))
    table.write.partitionBy("year", "month").parquet(target)
    if quarantine:
        invalid_hourly_payloads(payloads).write.parquet(quarantine)
    return {"expanded": int(expanded.get["rows"]), "newest": int(newest_obs.get["rows"]),
            "complete": int(complete_obs.get["rows"])}


def hourly_weather_funnel(payloads: DataFrame) -> DataFrame:
    """Rows at each stage: payloads, invalid, expanded, newest, complete."""
    checked = check_payloads(payloads)
    reply_counts = checked.agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("expected"))), F.lit(0)).cast("long").alias("expanded"),
    ).select(F.expr("stack(3, 'payloads', payloads, 'invalid', invalid, 'expanded', expanded) as (stage, rows)"))
    newest = newest_rows(payloads)
    key_counts = newest.agg(
        F.count(F.lit(1)).alias("newest"),
        F.count_if(_complete()).alias("complete"),
    ).select(F.expr("stack(2, 'newest', newest, 'complete', complete) as (stage, rows)"))
    return reply_counts.unionByName(key_counts).select("stage", F.col("rows").cast("long"))


def daily_weather_summary(hourly: DataFrame) -> DataFrame:
    """One row per location and UTC day: hours, temperature range and mean, rain total, humidity mean."""
    return (hourly.groupBy("location_id", F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("hours"), F.max("temp").alias("temp_max"),
                 F.min("temp").alias("temp_min"), F.avg("temp").alias("temp_mean"),
                 F.sum("rain").alias("rain_total"), F.avg("humidity").alias("humidity_mean")))


def _epoch_seconds(ts: str) -> F.Column:
    return (epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def temperature_rolling_24h(hourly: DataFrame) -> DataFrame:
    """Trailing 24-hour mean temperature, rain total and row count per location.

    The window (date - 23 h to date) never reaches back more than one UTC
    day, so each row is also placed in the next day's bucket, windows run
    per (location, day bucket) and each row keeps the value of its own day's
    bucket: a long series is split by day at twice the rows.
    """
    day = F.to_date("date")
    placed = hourly.select("location_id", "date", "temp", "rain", day.alias("_own"),
                           F.explode(F.array(day, F.date_add(day, 1))).alias("_bucket"))
    w = (Window.partitionBy("location_id", "_bucket").orderBy(_epoch_seconds("date"))
         .rangeBetween(-23 * 3600, 0))
    rolled = placed.select(
        "location_id", "date", "_own", "_bucket",
        F.avg("temp").over(w).alias("temp_mean_24h"),
        F.sum("rain").over(w).alias("rain_24h"),
        F.count(F.lit(1)).over(w).alias("hours_24h"),
    )
    return rolled.where(F.col("_own") == F.col("_bucket")).select(
        "location_id", "date", "temp_mean_24h", "rain_24h", "hours_24h")


def hourly_gap_report(hourly: DataFrame) -> DataFrame:
    """Maximal runs of missing hours between each location's earliest and latest date.

    Each row's next hour is found per location and day, with day boundaries
    carried over, so a long series is not one task.
    """
    nxt = next_in_order(hourly.select("location_id", "date"), ["location_id"], ["date"], F.to_date("date"),
                        "date", "_next")
    gap = (micros_between("date", "_next") / F.lit(3_600_000_000)).cast("long")
    return (nxt.where(gap > 1)
            .select("location_id",
                    F.timestamp_add("HOUR", F.lit(1), F.col("date")).alias("gap_start"),
                    F.timestamp_add("HOUR", F.lit(-1), F.col("_next")).alias("gap_end"),
                    (gap - 1).cast("long").alias("missing_hours")))


def monthly_weather_summary(hourly: DataFrame) -> DataFrame:
    """Per location and UTC month of the hourly weather: hours, temperature range and mean, rain."""
    return (hourly.groupBy("location_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("hours"), F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
                 F.avg("temp").alias("temp_mean"), F.sum("rain").alias("rain_total"),
                 F.count_if(F.col("rain") > 0).alias("rainy_hours")))
