"""The monthly refresh: every run equals a full snapshot of the images, wherever the chain was stopped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.operators.change_log import log_schema, versions
from spokewise.operators.quality import QualityCheckFailed
from spokewise.operators.scd2 import empty_history, scd2_merge
from spokewise.plans import monthly_refresh
from spokewise.plans.analytics import HISTORIES
from spokewise.plans.current import current_weather_latest
from spokewise.plans.hourly import hourly_weather
from spokewise.plans.trips import clean_trips
from spokewise.sources.runs import open_runs
from test_history import PAYLOAD_SCHEMA, PAYLOADS, POLL_SCHEMA, POLLS
from test_trips import RIDE_SCHEMA, ride

# Made-up exports: R2 repeats in the next month, R3 within one, and R3 and R2 come again later.
EXPORTS = [("R1", "202401"), ("R2", "202401"), ("R3", "202401"), ("R3", "202401"), ("R2", "202402"), ("R4", "202402"),
           ("R3", "202411"), ("R2", "202412"), ("R5", "202412"), ("R4", "202412")]


@pytest.fixture(scope="module")
def inputs(spark):
    rides = [ride(i, "classic_bike", "member", f"{m[:4]}-{m[4:]}-03 10:00:00", f"{m[:4]}-{m[4:]}-03 10:20:00", month=m) for i, m in EXPORTS]
    return (spark.createDataFrame(rides, RIDE_SCHEMA), spark.createDataFrame(PAYLOADS, PAYLOAD_SCHEMA), spark.createDataFrame(POLLS, POLL_SCHEMA))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _replayed(spark, rides, payloads, polls):
    """The log and histories from whole images, one snapshot run after another."""
    log, held = [], {}
    for month in sorted({m for _, m in EXPORTS}):
        as_of = monthly_refresh._month_end(month)
        t = F.lit(str(as_of)).cast("timestamp_ntz")
        images = {"trips": clean_trips(rides.where(F.col("source_month") <= month)),
                  "hourly_weather": hourly_weather(payloads.where(F.col("fetched_at") < t)),
                  "current_weather": current_weather_latest(polls.where(F.col("received_at") < t))}
        for name, (keys, tracked) in HISTORIES.items():
            image = images[name]
            before = held.get(name, empty_history(image))
            after = spark.createDataFrame(scd2_merge(before, image, keys, tracked, t).collect(), before.schema)
            was = {tuple(r[k] for k in keys) for r in before.where("valid_to is null").collect()}
            now = {tuple(r[k] for k in keys): r["valid_from"] for r in after.where("valid_to is null").collect()}
            new = {k for k, since in now.items() if since == as_of}
            assert len(now) == image.count()
            log.append((as_of, name, len(new - was), len(new & was), len(was - now.keys()), len(now), after.count()))
            held[name] = after
    return log, held


def test_stopped_runs_continue_to_the_replayed_histories(spark, inputs, tmp_path):
    state = str(tmp_path / "state")
    want, histories = _replayed(spark, *inputs)
    first = monthly_refresh.monthly_refresh_log(*inputs, state, stop_after=2)
    assert _rows(first) == sorted(want[:6], key=repr)
    # A run stopped half-way has written changes that no one may read.
    open_runs(spark, state).start().write("trips", spark.read.parquet(f"{state}/trips"))
    assert _rows(monthly_refresh.monthly_refresh_log(*inputs, state)) == sorted(want, key=repr)
    assert _rows(monthly_refresh.monthly_refresh_log(*inputs, state)) == sorted(want, key=repr)
    for name, (keys, _) in HISTORIES.items():
        schema = monthly_refresh._SCHEMAS[name]
        kept = versions(open_runs(spark, state).all_rows(name, log_schema(schema)), keys, schema.names)
        assert _rows(kept) == _rows(histories[name].select(*kept.columns))


def test_a_failed_check_updates_no_history(spark, inputs, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    monthly_refresh.monthly_refresh_log(*inputs, state, stop_after=1)
    real = monthly_refresh.monthly_ride_summary
    monkeypatch.setattr(monthly_refresh, "monthly_ride_summary", lambda clean: real(clean).withColumn("year", F.lit(None).cast("int")))
    with pytest.raises(QualityCheckFailed):
        monthly_refresh.monthly_refresh_log(*inputs, state)
    assert [r["note"] for r in open_runs(spark, state).runs] == ["202401"]
    monkeypatch.undo()
    assert _rows(monthly_refresh.monthly_refresh_log(*inputs, state)) == sorted(_replayed(spark, *inputs)[0], key=repr)


def test_month_ends():
    assert monthly_refresh._month_end("202312") == dt.datetime(2024, 1, 1)
    assert monthly_refresh._month_end("202401") == dt.datetime(2024, 2, 1)
