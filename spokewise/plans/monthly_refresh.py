"""The analytics refreshed once per export month, with a log of what each run changed.

First the changes of all waiting runs are worked out in one pass over the trips
and one over the hourly weather, so that the histories are not shuffled again
for every month.  Then each run takes its changes, rebuilds both marts from the
resulting images and checks them.  If all checks pass, its changes join the
three histories.  A run that is stopped,
or whose checks fail, leaves no trace in them, and the next call goes on
with it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import calendar_parts, duration_minutes, epoch_seconds_to_ntz, round2_half_even_exact
from spokewise.operators.change_log import count_changes, key_changes, log_schema, open_rows, versions
from spokewise.operators.keys import newest_per_key
from spokewise.operators.quality import QualityCheckFailed, with_passed
from spokewise.plans.analytics import HISTORIES, mart_not_null_checks
from spokewise.plans.current import ARRIVAL_ORDER, READING_VALUES, valid_readings
from spokewise.plans.hourly import hourly_payload_rows, hourly_weather
from spokewise.plans.marts import comfort_summary, monthly_ride_summary
from spokewise.plans.trips import complete_trips
from spokewise.schemas import (
    CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, CURRENT_WEATHER_COLUMNS, CURRENT_WEATHER_SCHEMA, HOURLY_WEATHER_SCHEMA, TRIP_COLUMNS,
)
from spokewise.sources.runs import RunFolder, open_runs, small_table

_SCHEMAS = {"trips": CLEAN_TRIP_SCHEMA, "hourly_weather": HOURLY_WEATHER_SCHEMA, "current_weather": CURRENT_WEATHER_SCHEMA}
# The columns that the monthly summary reads.
SUMMARY_COLUMNS = ["start_year", "start_month", "duration", "member_casual", "rideable_type"]
LOG_SCHEMA = ("as_of timestamp_ntz, history string, inserted long, updated long, deleted long, "
              "open_versions long, all_versions long")


def _month_end(month: str) -> dt.datetime:
    """Midnight on the first day after a 'yyyyMM' month."""
    year, number = int(month[:4]), int(month[4:])
    return dt.datetime(year + number // 12, number % 12 + 1, 1)


def trip_states(rides: DataFrame, months: list[str]) -> DataFrame:
    """The IDs that each month's export may add to the clean trips, or spoil by repeating them."""
    # Rows are placed by ID alone, which also serves the later step that follows an ID through the months.
    complete = complete_trips(rides.where(F.col("source_month").isin(months)))
    kept = [c for c in TRIP_COLUMNS if c not in ("ride_id", "started_at", "ended_at")]
    placed = complete.select("ride_id", "source_month", *kept, "started_ts", "ended_ts").repartition("ride_id")
    one = placed.groupBy("ride_id", "source_month").agg(F.count("*").alias("_n"), F.min(F.struct(*kept, "started_ts", "ended_ts")).alias("_r"))
    rows = one.select("ride_id", "source_month", (F.col("_n") == 1).alias("present"), "_r.*")
    month_end = F.add_months(F.to_date(F.concat("source_month", F.lit("01")), "yyyyMMdd"), 1).cast("timestamp_ntz")
    return (rows.withColumns({"started_at": F.col("started_ts"), "ended_at": F.col("ended_ts"),
                              "duration": round2_half_even_exact(duration_minutes("started_ts", "ended_ts")),
                              **calendar_parts("started_ts", prefix="start_")})
            .select(*CLEAN_TRIP_COLUMNS, "present", month_end.alias("as_of")))


def hourly_states(payloads: DataFrame, since: F.Column, until: F.Column) -> DataFrame:
    """The hours of replies fetched from ``since`` to ``until``, as the replies so far leave them."""
    so_far = payloads.where(F.col("fetched_at") < until)
    fetched = hourly_payload_rows(so_far.where(F.col("fetched_at") >= since)).select("location_id", "date")
    days = fetched.select("location_id", F.to_date("date").alias("_day")).distinct()
    # Only replies that cover one of these days are expanded again.
    spans = days.groupBy(F.col("location_id").alias("_location")).agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    covers = ((F.col("location_id") == F.col("_location")) & (F.to_date(epoch_seconds_to_ntz(F.col("hourly.time"))) <= F.col("_last"))
              & (F.to_date(epoch_seconds_to_ntz(F.col("hourly.time_end"))) >= F.col("_first")))
    image = hourly_weather(so_far.join(spans, covers, "left_semi"))
    return fetched.distinct().join(image.withColumn("_in", F.lit(True)), ["location_id", "date"], "left").select(
        *HOURLY_WEATHER_SCHEMA.names, F.col("_in").isNotNull().alias("present"))


def current_states(log: DataFrame, polls: DataFrame, since: F.Column, until: F.Column) -> DataFrame:
    """The last reading of every location that reported from ``since`` to ``until``, and the one it replaces."""
    arrived = valid_readings(polls.where((F.col("received_at") >= since) & (F.col("received_at") < until)))
    last = newest_per_key(arrived, ["location_id"], ARRIVAL_ORDER, ["date", *READING_VALUES]).select(*CURRENT_WEATHER_COLUMNS)
    before = open_rows(log, ["location_id", "date"], ["location_id", "date"])
    replaced = (before.join(last.select("location_id"), "location_id", "left_semi")
                .join(last.select("location_id", "date"), ["location_id", "date"], "left_anti"))
    return last.withColumn("present", F.lit(True)).unionByName(replaced.withColumn("present", F.lit(False)), allowMissingColumns=True)


def _arrival_months(df: DataFrame, column: str) -> list[dt.datetime]:
    """Midnight ending each month in which rows arrived."""
    return [_month_end(r[0]) for r in df.select(F.date_format(column, "yyyyMM")).distinct().collect() if r[0]]


@dataclass(frozen=True)
class _Prepared:
    """What the waiting runs will change in the trips and the hourly weather, worked out in one pass over each.

    ``trips`` has the columns of the monthly summary for every version of a
    trip, with the runs between which it is open.
    """

    changes: dict[str, DataFrame]
    trips: DataFrame

    def changes_of(self, name: str, as_of: dt.datetime) -> DataFrame:
        return self.changes[name].where(F.col("_run") == str(as_of)).drop("_run")

    def trips_after(self, as_of: F.Column) -> DataFrame:
        return self.trips.where((F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of)))


def _instant(t: dt.datetime) -> F.Column:
    return F.lit(str(t)).cast("timestamp_ntz")


def _prepare(state: RunFolder, waiting: dict[str, dt.datetime], fetching: list[str], rides: DataFrame, payloads: DataFrame) -> _Prepared:
    """Work out the changes of the ``waiting`` months (each with the instant of the run before it).

    Only the months in ``fetching`` have new hourly replies.  The tables are
    written as a run that is never listed as complete, so no history has them.
    """
    work = state.start()

    def hours(month: str) -> DataFrame:
        until = _instant(_month_end(month))
        return stored(f"hourly_states/{month}", hourly_states(payloads, _instant(waiting[month]), until).withColumn("as_of", until))

    def stored(table: str, df: DataFrame, *by: str) -> DataFrame:
        return work.write(f"prepared/{table}", df, *by)

    def changes(name: str, states: DataFrame) -> DataFrame:
        log = state.all_rows(name, log_schema(_SCHEMAS[name])) if state.newest(name) is not None else None
        found = key_changes(log, states, *HISTORIES[name], F.col("as_of"), returning=name != "trips")
        return stored(name, found.withColumn("_run", F.date_format("as_of", "yyyy-MM-dd HH:mm:ss")), "_run")

    with ThreadPoolExecutor(4) as pool:
        trips = pool.submit(changes, "trips", trip_states(rides, list(waiting)))
        fetched = list(pool.map(hours, fetching))
        found = {"hourly_weather": changes("hourly_weather", reduce(DataFrame.unionByName, fetched))} if fetched else {}
        found["trips"] = trips.result()
    log = state.all_rows("trips", log_schema(CLEAN_TRIP_SCHEMA)).unionByName(found["trips"].drop("_run"))
    return _Prepared(found, stored("trip_versions", versions(log, HISTORIES["trips"][0], SUMMARY_COLUMNS)))


def _refresh(state: RunFolder, month: str, since: dt.datetime, changed: dict[str, bool], prepared: _Prepared,
             polls: DataFrame, totals: dict[str, tuple[int, int]]) -> RunFolder:
    """One run; raises :class:`QualityCheckFailed` after reporting if a mart fails a check.

    ``totals`` holds each history's open and all versions, and is brought up to date.
    """
    spark, run, as_of = state.spark, state.start(), _month_end(month)
    begin, end = _instant(since), _instant(as_of)
    readings = state.all_rows("current_weather", log_schema(CURRENT_WEATHER_SCHEMA))

    def change(name: str) -> DataFrame:
        if name != "current_weather":
            return run.write(name, prepared.changes_of(name, as_of))
        return run.write(name, key_changes(readings, current_states(readings, polls, begin, end), *HISTORIES[name], end))

    def counted() -> list:
        return reduce(DataFrame.union, [count_changes(df).select(F.lit(name), "*") for name, df in changes.items()]).collect()

    # Jobs that don't need each other run side by side.
    with ThreadPoolExecutor() as pool:
        making = pool.submit(lambda: run.write("monthly_ride_summary", monthly_ride_summary(prepared.trips_after(end))))
        names = [name for name in HISTORIES if changed[name]]
        changes = dict(zip(names, pool.map(change, names)))
        counting = pool.submit(counted)
        log = readings.union(changes["current_weather"]) if "current_weather" in changes else readings
        current = open_rows(log, HISTORIES["current_weather"][0], CURRENT_WEATHER_SCHEMA.names)
        comfort = run.write("comfort_summary", comfort_summary(current))
        monthly, counts = making.result(), {r[0]: tuple(r)[1:] for r in counting.result()}
    report = run.write("checks", with_passed(mart_not_null_checks(monthly, comfort)))
    failed = report.where(~F.col("passed")).count()
    if failed:
        raise QualityCheckFailed(f"{failed} mart check(s) failed for {month}; no history was updated")
    rows = []
    for name in HISTORIES:
        inserted, updated, deleted = counts.get(name, (0, 0, 0))
        held, ever = totals.get(name, (0, 0))
        totals[name] = held + inserted - deleted, ever + inserted + updated
        rows.append((as_of, name, inserted, updated, deleted, *totals[name]))
    run.write("log", small_table(spark, rows, LOG_SCHEMA))
    return state.after(run.finish(note=month))


def monthly_refresh_log(rides: DataFrame, payloads: DataFrame, polls: DataFrame, state_dir: str,
                        stop_after: int | None = None) -> DataFrame:
    """Run every month of ``rides`` that has no complete run yet, in order; return the log of all runs.

    One row per run and history: versions inserted (their key had none open),
    updated (tracked values differ) and deleted (the key is gone), and the
    open and all versions after the run.  ``state_dir`` keeps the histories as
    change logs, the marts, checks and log of each run; later calls extend
    them.  ``stop_after`` ends the call after so many runs.
    """
    spark = rides.sparkSession
    months = sorted(r[0] for r in rides.select("source_month").distinct().collect())
    arrivals = {"hourly_weather": _arrival_months(payloads, "fetched_at"), "current_weather": _arrival_months(polls, "received_at")}
    state = open_runs(spark, state_dir)
    last = state.newest("log")
    totals = {} if last is None else {r["history"]: (r["open_versions"], r["all_versions"]) for r in last.collect()}
    before = dict(zip(months, [dt.datetime(1, 1, 1), *map(_month_end, months)]))
    waiting = {m: before[m] for m in [m for m in months if not state.has(m)][:stop_after]}
    changed = {m: {"trips": True, **{name: any(since < t <= _month_end(m) for t in times) for name, times in arrivals.items()}}
               for m, since in waiting.items()}
    if waiting:
        prepared = _prepare(state, waiting, [m for m in waiting if changed[m]["hourly_weather"]], rides, payloads)
    for month, since in waiting.items():
        state = _refresh(state, month, since, changed[month], prepared, polls, totals)
    return state.all_rows("log", spark.createDataFrame([], LOG_SCHEMA).schema)
