"""The analytics refresh: rebuild the marts, check them, then advance the histories.

Order matters: both marts are written first, the four not-null checks run
on what was written, and only if every check passes does each history get
one snapshot run as of the given instant.  A failed check fails the job
after its report is written, and no history changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.change_log import image_states, key_changes, log_schema, versions
from spokewise.operators.quality import QualityCheckFailed, check_not_null, check_unique, with_passed
from spokewise.operators.scd2 import InvalidImage, validate_image
from spokewise.plans.history import CURRENT_TRACKED_COLUMNS, HOURLY_TRACKED_COLUMNS
from spokewise.plans.marts import comfort_summary, monthly_ride_summary
from spokewise.schemas import TRIP_TRACKED_COLUMNS
from spokewise.sources.runs import open_runs

# The not-null checks of the marts: (model, columns).
MART_CHECKS = [
    ("monthly_ride_summary", ["year", "month"]),
    ("comfort_summary", ["date", "comfort_index"]),
]

# History name -> (key columns, tracked columns).
HISTORIES = {
    "trips": (["ride_id"], TRIP_TRACKED_COLUMNS),
    "current_weather": (["location_id", "date"], CURRENT_TRACKED_COLUMNS),
    "hourly_weather": (["location_id", "date"], HOURLY_TRACKED_COLUMNS),
}


def mart_not_null_checks(monthly: DataFrame, comfort: DataFrame) -> DataFrame:
    """(model, column, failures) for the four not-null checks."""
    marts = {"monthly_ride_summary": monthly, "comfort_summary": comfort}
    reports = [check_not_null(marts[model], model, cols) for model, cols in MART_CHECKS]
    return reports[0].unionByName(reports[1])


def unique_key_checks(clean: DataFrame, hourly: DataFrame, current: DataFrame) -> DataFrame:
    """Key checks of the clean trip, hourly weather and current weather tables."""
    return (check_unique(clean, "clean_trips", ["ride_id"])
            .unionByName(check_unique(hourly, "hourly_weather", ["location_id", "date"]))
            .unionByName(check_unique(current, "current_weather_upsert", ["location_id", "date"])))


def refresh_analytics(spark: SparkSession, clean: DataFrame, hourly: DataFrame, current: DataFrame,
                      out_dir: str, as_of: Column) -> DataFrame:
    """Load the current tables, write the marts, check them, and update the histories if all pass.

    The three current tables are written once under ``out_dir/tables`` and
    every later step reads them back, so none is recomputed.  Each refresh
    into the same folder is a run of its own; the histories are change logs
    under ``out_dir/history`` that runs only append to.  Their keys must be
    unique and not NULL, and ``as_of`` no older than the last run's.

    Returns the check report (model, column, failures, passed) as written
    under ``out_dir/checks``; raises :class:`QualityCheckFailed` after
    writing it when a check fails.
    """
    state = open_runs(spark, out_dir)
    run = state.start()
    tables = {"trips": clean, "current_weather": current, "hourly_weather": hourly}
    loaded = {name: run.write(f"tables/{name}", df) for name, df in tables.items()}
    monthly = run.write("marts/monthly_ride_summary", monthly_ride_summary(loaded["trips"]))
    comfort = run.write("marts/comfort_summary", comfort_summary(loaded["current_weather"]))
    report = run.write("checks", with_passed(mart_not_null_checks(monthly, comfort)))
    failed = report.where(~F.col("passed")).count()
    if failed:
        raise QualityCheckFailed(f"{failed} mart check(s) failed; histories were not updated")
    for name, (keys, tracked) in HISTORIES.items():
        image = loaded[name]
        validate_image(image, keys)
        log = state.all_rows(f"history/{name}", log_schema(image.schema))
        if not log.where(F.col("as_of") > as_of.cast("timestamp_ntz")).isEmpty():
            raise InvalidImage(f"the {name} image is older than the last change in its history")
        run.write(f"history/{name}", key_changes(log, image_states(log, image, keys), keys, tracked, as_of))
    run.finish()
    return report


def refreshed_history(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A history that refreshes into ``out_dir`` keep: its table's columns, valid_from and valid_to."""
    state = open_runs(spark, out_dir)
    columns = state.newest(f"tables/{name}").schema
    return versions(state.all_rows(f"history/{name}", log_schema(columns)), HISTORIES[name][0], columns.names)
