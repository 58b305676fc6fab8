"""Physical plans: filters reach the scan, shuffles stay few, no Python in the hot path."""

from __future__ import annotations

import re

from spokewise.plans import current, hourly, marts, trips
from spokewise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _without_adaptive(spark, fn):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_clean_trips_prunes_pushes_and_scans_once(spark, sf):
    plan = _without_adaptive(spark, lambda: _plan(trips.clean_trips(read_table(spark, sf, "rides"))))
    assert "PushedFilters: [IsNotNull(ride_id)" in plan
    assert plan.count("FileScan parquet") == 1
    # One shuffle, by ride, with copies combined before it.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["ride_id"]
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "Join" not in plan


def test_hourly_weather_shuffles_once(spark, sf):
    plan = _without_adaptive(spark, lambda: _plan(hourly.hourly_weather(read_table(spark, sf, "hourly_payloads"))))
    assert len(re.findall(r"Exchange ", plan)) == 1
    assert "EvalPython" not in plan


def test_monthly_summary_reads_only_what_it_needs(spark, sf):
    plan = _without_adaptive(spark, lambda: _plan(marts.monthly_ride_summary(trips.clean_trips(read_table(spark, sf, "rides")))))
    assert "HashAggregate" in plan and "partial_count" in plan
    assert "source_month" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_reply_body_is_parsed_once(spark, sf):
    plan = _plan(current.current_weather_upsert(read_table(spark, sf, "current_polls")))
    assert plan.count("from_json") == 1
