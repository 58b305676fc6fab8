"""Current conditions: replies of the polled feed to readings, upserts and feed reports.

A reply is valid when its body is a JSON object whose ``current.last_updated``
is 'yyyy-MM-dd HH:mm' naming a real time; that local wall-clock time is the
reading's ``date``.  Replies apply in arrival order (received_at, then
poll_id), so for any key the last-arriving reply wins, even if an earlier
arrival carries a newer reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.functions import calendar_parts, micros_between, parse_reading_ts
from spokewise.operators.keys import newest_per_key
from spokewise.operators.sequences import prior_max
from spokewise.schemas import CURRENT_REPLY_SCHEMA, CURRENT_WEATHER_COLUMNS

ARRIVAL_ORDER = ["received_at", "poll_id"]
_WHOLE_REPLY = StructType().add("reply", CURRENT_REPLY_SCHEMA).add("end", "integer")
READING_VALUES = ["temp", "temp_feel", "humidity", "rain", "year", "month", "day", "hour"]


def parse_current_replies(polls: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every reply parsed into the reading layout, with ``valid``; invalid replies carry NULLs.

    ``extra_columns`` of the polls are carried after the reading columns.
    """
    # Wrapped in an object with a last field, a body followed by other text is a syntax error.
    whole = F.from_json(F.concat(F.lit('{"reply":'), F.col("body"), F.lit(',"end":1}')), _WHOLE_REPLY)
    # The parse runs inside a generator, so filters on its fields stay above it and each
    # body is parsed once, instead of being inlined into every pushed-down predicate.
    parsed = polls.select("poll_id", "location_id", "received_at", *extra_columns,
                          F.inline(F.array(F.struct(whole.alias("_whole")))))
    parsed = parsed.withColumn("_c", F.when(F.col("_whole.end") == 1, F.col("_whole.reply.current")))
    parsed = parsed.withColumn("_date", parse_reading_ts(F.col("_c.last_updated")))
    valid = F.col("_date").isNotNull()

    def when_valid(c):
        return F.when(valid, c)

    parts = calendar_parts("_date", hour=True)
    return parsed.select(
        "poll_id", "location_id", "received_at",
        valid.alias("valid"),
        F.col("_date").alias("date"),
        when_valid(F.col("_c.temp_f")).alias("temp"),
        when_valid(F.col("_c.feelslike_f")).alias("temp_feel"),
        when_valid(F.col("_c.humidity")).alias("humidity"),
        when_valid(F.col("_c.precip_mm")).alias("rain"),
        *[c.alias(n) for n, c in parts.items()],
        *extra_columns,
    )


def valid_readings(polls: DataFrame) -> DataFrame:
    return parse_current_replies(polls).where(F.col("valid"))


def upsert_readings(readings: DataFrame) -> DataFrame:
    """Keyed upsert on (location_id, date) in arrival order: the last-arriving reply's row.

    Equivalent to applying the replies one by one as MERGE statements, but
    set-based: one map-side combined aggregate of max(arrival, values).
    """
    newest = newest_per_key(readings, ["location_id", "date"], ARRIVAL_ORDER, READING_VALUES)
    return newest.select(*CURRENT_WEATHER_COLUMNS)


def current_weather_upsert(polls: DataFrame) -> DataFrame:
    """One row per (location_id, date) among valid replies, from its last-arriving reply."""
    return upsert_readings(valid_readings(polls))


def current_weather_latest(polls: DataFrame) -> DataFrame:
    """One row per location: its last-arriving valid reply (the table recreated on every poll)."""
    newest = newest_per_key(valid_readings(polls), ["location_id"], ARRIVAL_ORDER, ["date"] + READING_VALUES)
    return newest.select(*CURRENT_WEATHER_COLUMNS)


def invalid_replies(polls: DataFrame) -> DataFrame:
    """Quarantine: unreadable replies with their body."""
    parsed = parse_current_replies(polls).where(~F.col("valid")).select("poll_id")
    return polls.join(parsed, "poll_id", "left_semi").select("poll_id", "location_id", "received_at", "body")


def current_feed_quality(polls: DataFrame) -> DataFrame:
    """Per location: polls, invalid, distinct readings, repeated and late replies, delay, missed polls."""
    parsed = parse_current_replies(polls, ("polled_at",))
    per_poll = parsed.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("valid")).alias("_valid"),
        F.count_distinct("date").alias("readings"),
        F.max(F.floor(micros_between("polled_at", "received_at") / F.lit(1_000_000))).cast("long")
        .alias("max_delay_seconds"),
        F.min("polled_at").alias("_first"), F.max("polled_at").alias("_last"),
        F.count_distinct("polled_at").alias("_distinct_polled"),
    ).where(F.col("location_id").isNotNull())
    valid = parsed.where(F.col("valid"))
    late = (prior_max(valid, ["location_id"], ARRIVAL_ORDER, F.to_date("received_at"), "date", "_prior_max")
            .groupBy("location_id").agg(F.count_if(F.col("date") < F.col("_prior_max")).alias("late")))
    out = per_poll.join(late, "location_id", "left")
    span = micros_between("_first", "_last") / F.lit(1_000_000)
    return out.select(
        "location_id", "polls", (F.col("polls") - F.col("_valid")).alias("invalid"), "readings",
        (F.col("_valid") - F.col("readings")).alias("repeated"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        "max_delay_seconds",
        (F.floor(span / F.lit(1800)) + 1 - F.col("_distinct_polled")).cast("long").alias("missed_polls"),
    )


def comfort_class_daily_counts(comfort: DataFrame) -> DataFrame:
    """Readings per location, local calendar day and comfort class."""
    return (comfort.groupBy("location_id", F.to_date("date").alias("day"), "comfort_index")
            .agg(F.count(F.lit(1)).alias("readings")))


def current_daily_extremes(current: DataFrame) -> DataFrame:
    """Per location and local day: readings, temperature range and largest rain."""
    return (current.groupBy("location_id", F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("temp").alias("temp_max"),
                 F.min("temp").alias("temp_min"), F.max("rain").alias("rain_max")))


def load_current_weather(polls: DataFrame, target: str, quarantine: str | None = None) -> None:
    """Write the current-weather table (the upsert of all replies) and quarantine unreadable replies."""
    current_weather_upsert(polls).write.partitionBy("year", "month").parquet(target)
    if quarantine:
        invalid_replies(polls).write.parquet(quarantine)
