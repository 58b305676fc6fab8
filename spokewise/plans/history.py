"""Type-2 histories of the trip, current-weather and hourly-weather tables.

Each history is defined by a sequence of snapshot runs over images of its
table.  Rather than replaying the runs one after another (each re-reading
everything before it), the states every key takes at the runs that can
change it are derived from the data in one pass, and the versions follow
from those states (``versions_from_states``).  A scheduled refresh instead adds
one run's changes to a stored history (``operators.change_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import calendar_parts, duration_minutes, round2_half_even_exact
from spokewise.operators.keys import newest_per_key, null_safe_differs
from spokewise.operators.sequences import next_in_order, previous_in_order
from spokewise.operators.scd2 import versions_from_states
from spokewise.plans.current import ARRIVAL_ORDER, valid_readings
from spokewise.plans.hourly import VALUE_ARRAYS, hourly_payload_rows
from spokewise.plans.trips import complete_trips
from spokewise.schemas import (
    CLEAN_TRIP_COLUMNS, CURRENT_WEATHER_COLUMNS, HOURLY_WEATHER_COLUMNS, READING_VALUE_COLUMNS, TRIP_COLUMNS,
)

CURRENT_TRACKED_COLUMNS = READING_VALUE_COLUMNS
HOURLY_TRACKED_COLUMNS = READING_VALUE_COLUMNS


def month_after(yyyymm: F.Column) -> F.Column:
    """Midnight on the first day of the month after a 'yyyyMM' month, as TIMESTAMP_NTZ."""
    first = F.make_date(F.substring(yyyymm, 1, 4).try_cast("int"), F.substring(yyyymm, 5, 2).try_cast("int"), F.lit(1))
    return F.add_months(first, 1).cast("timestamp_ntz")


def history_trips(rides: DataFrame) -> DataFrame:
    """Trip history with one run per export month m, imaging clean_trips over months <= m.

    A ride enters the image at the first month holding a complete row of it
    and leaves it for good at the month its second complete row arrives (a
    repeated ID is ambiguous from then on); while in the image its row is
    that single complete row, so its tracked columns cannot change.  Each
    ride therefore has at most one version, found from its complete rows
    per export month: a map-side combined aggregate per (ride, month) and a
    window over each ride's few months.
    """
    complete = complete_trips(rides)
    row = F.struct(*[F.col(c) for c in TRIP_COLUMNS if c not in ("started_at", "ended_at")],
                   F.col("started_ts"), F.col("ended_ts"))
    per_month = complete.groupBy("ride_id", "source_month").agg(
        F.count(F.lit(1)).alias("_n"), F.min(row).alias("_row"))
    w = Window.partitionBy("ride_id").orderBy("source_month")
    ranked = per_month.select(
        "ride_id", "source_month", "_n", "_row",
        F.row_number().over(w).alias("_rank"), F.lead("source_month").over(w).alias("_next_month"))
    first = ranked.where((F.col("_rank") == 1) & (F.col("_n") == 1))
    r = F.col("_row")
    parts = calendar_parts(r["started_ts"], prefix="start_")
    return first.select(
        "ride_id", r["rideable_type"].alias("rideable_type"),
        r["started_ts"].alias("started_at"), r["ended_ts"].alias("ended_at"),
        *[r[c].alias(c) for c in ("start_station_name", "start_station_id", "end_station_name",
                                  "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
                                  "member_casual")],
        *[c.alias(n) for n, c in parts.items()],
        round2_half_even_exact(duration_minutes(r["started_ts"], r["ended_ts"])).alias("duration"),
        month_after(F.col("source_month")).alias("valid_from"),
        F.when(F.col("_next_month").isNotNull(), month_after(F.col("_next_month"))).alias("valid_to"),
    ).select(*CLEAN_TRIP_COLUMNS, "valid_from", "valid_to")


def history_current_weather(polls: DataFrame) -> DataFrame:
    """Current-weather history with one run per valid reply, in arrival order.

    Each run's image is the location's table after the reply: that reply's
    row alone.  So per location a version opens whenever the (date, tracked
    values) of a reply differ from the previous reply's, and it lasts until
    the next such change; repeated replies change nothing.  The previous
    and next replies are found per location and arrival day, with the day
    boundaries carried over (see ``operators.sequences``).
    """
    return reply_versions(valid_readings(polls))


def reply_versions(readings: DataFrame) -> DataFrame:
    """The versions that readings open and close, in arrival order (see ``history_current_weather``)."""
    day = F.to_date("received_at")
    tracked = ["date"] + CURRENT_TRACKED_COLUMNS
    with_prev = previous_in_order(readings, ["location_id"], ARRIVAL_ORDER, day, tracked)
    differs = null_safe_differs([F.col(c) for c in tracked], [F.col(f"_prev_{c}") for c in tracked])
    changes = with_prev.where(~F.col("_has_prev") | differs).select(*CURRENT_WEATHER_COLUMNS, *ARRIVAL_ORDER)
    ended = next_in_order(changes, ["location_id"], ARRIVAL_ORDER, day, "received_at", "_valid_to")
    return ended.select(*CURRENT_WEATHER_COLUMNS, F.col("received_at").alias("valid_from"), F.col("_valid_to").alias("valid_to"))


def hourly_states(payloads: DataFrame) -> DataFrame:
    """Each hourly key's state at every run (fetch day) that can change it.

    Run D images hourly_weather over replies fetched before the midnight
    ending D.  A key can only change at the fetch days of replies covering
    its UTC day, so the runs of a (location, day) are those fetch days.
    Elements are paired with the runs of their day at or after their own
    fetch day (an equi-join on (location, day)), the newest element per key
    and run wins, and the day's temperature range is taken over the run's
    complete rows.
    """
    rows = (hourly_payload_rows(payloads)
            .withColumns({"_day": F.to_date("date"), "_fetch_day": F.to_date("fetched_at")}))
    runs = rows.select("location_id", "_day", F.col("_fetch_day").alias("_run_day")).distinct()
    paired = rows.join(runs, ["location_id", "_day"]).where(F.col("_fetch_day") <= F.col("_run_day"))
    newest = newest_per_key(paired, ["location_id", "_day", "date", "_run_day"], ["fetched_at", "payload_id"],
                            list(VALUE_ARRAYS))
    present = F.lit(True)
    for c in READING_VALUE_COLUMNS:
        present = present & F.col(c).isNotNull()
    day_run = Window.partitionBy("location_id", "_day", "_run_day")
    states = newest.withColumn("_present", present)
    return states.select(
        "location_id", "date", "_run_day", "_present", *READING_VALUE_COLUMNS,
        *[c.alias(n) for n, c in calendar_parts("date", hour=True).items()],
        F.max(F.when(F.col("_present"), F.col("temp"))).over(day_run).alias("day_temp_max"),
        F.min(F.when(F.col("_present"), F.col("temp"))).over(day_run).alias("day_temp_min"),
        F.date_add("_run_day", 1).cast("timestamp_ntz").alias("_as_of"),
    )


def history_hourly_weather(payloads: DataFrame) -> DataFrame:
    """Hourly-weather history with one run per calendar day of fetched_at."""
    states = hourly_states(payloads)
    return versions_from_states(states, ["location_id", "date"], "_run_day", "_as_of", "_present",
                                HOURLY_TRACKED_COLUMNS, HOURLY_WEATHER_COLUMNS)


def as_of_image(history: DataFrame, instant: F.Column, columns: list[str]) -> DataFrame:
    """The table as it stood at ``instant``: versions valid at that instant."""
    valid = (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))
    return history.where(valid).select(*columns)


def default_instant(payloads: DataFrame) -> F.Column:
    """Midnight starting the last fetch day: the table before that day's re-fetches."""
    return payloads.select(F.to_date(F.max("fetched_at")).cast("timestamp_ntz")).scalar()


def hourly_weather_as_of(payloads: DataFrame, instant: F.Column | None = None) -> DataFrame:
    """The hourly weather table reconstructed at ``instant`` from its history."""
    t = default_instant(payloads) if instant is None else instant
    return as_of_image(history_hourly_weather(payloads), t, HOURLY_WEATHER_COLUMNS)


def hourly_weather_changes(payloads: DataFrame, cutoff: F.Column | None = None) -> DataFrame:
    """Each hourly key classified insert, update, delete or unchanged between two images.

    Old image: replies fetched before ``cutoff``; new image: all replies.
    """
    from spokewise.plans.hourly import hourly_weather

    t = default_instant(payloads) if cutoff is None else cutoff
    old = hourly_weather(payloads.where(F.col("fetched_at") < t))
    new = hourly_weather(payloads)
    o = old.select("location_id", "date", *[F.col(c).alias(f"_o_{c}") for c in READING_VALUE_COLUMNS],
                   F.lit(True).alias("_in_old"))
    n = new.select("location_id", "date", *[F.col(c).alias(f"_n_{c}") for c in READING_VALUE_COLUMNS],
                   F.lit(True).alias("_in_new"))
    joined = o.join(n, ["location_id", "date"], "full_outer")
    differs = F.lit(False)
    for c in READING_VALUE_COLUMNS:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
              .when(F.col("_in_new").isNull(), F.lit("delete"))
              .when(differs, F.lit("update"))
              .otherwise(F.lit("unchanged")))
    return joined.select("location_id", "date", change.alias("change"),
                         F.col("_o_temp").alias("old_temp"), F.col("_n_temp").alias("new_temp"))
