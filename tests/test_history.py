"""Histories: the one-pass closed forms equal a replay of every snapshot run with scd2_merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.operators.scd2 import InvalidImage, empty_history, scd2_merge
from spokewise.plans import history
from spokewise.plans.current import valid_readings
from spokewise.plans.hourly import hourly_weather
from spokewise.plans.trips import clean_trips
from spokewise.schemas import CURRENT_WEATHER_COLUMNS, HOURLY_WEATHER_COLUMNS, TRIP_TRACKED_COLUMNS
from test_trips import RIDE_SCHEMA, ride

TRACKED = ["temp", "temp_feel", "humidity", "rain"]


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _ts(text):
    return F.lit(text).cast("timestamp_ntz")


# --- the merge itself --------------------------------------------------------

def test_merge_follows_the_type2_rules(spark):
    schema = "key string, temp double, day_temp_max double"
    runs = [
        ("2024-01-01 00:00:00", [("k1", 50.0, 60.0), ("k2", 50.0, 60.0), ("k3", 50.0, 60.0), ("k5", None, 60.0)]),
        ("2024-01-02 00:00:00", [("k1", 50.0, 65.0), ("k2", 51.0, 65.0), ("k4", None, 60.0), ("k5", 40.0, 60.0)]),
        ("2024-01-03 00:00:00", [("k1", 50.0, 65.0), ("k2", 51.0, 65.0), ("k3", 50.0, 60.0), ("k4", None, 60.0)]),
    ]
    hist = None
    for as_of, rows in runs:
        image = spark.createDataFrame(rows, schema)
        hist = empty_history(image) if hist is None else hist
        hist = _materialise(spark, scd2_merge(hist, image, ["key"], ["temp"], _ts(as_of)))
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    assert _rows(hist, ["key", "temp", "day_temp_max", "valid_from", "valid_to"]) == sorted([
        ("k1", 50.0, 60.0, t1, None),
        ("k2", 50.0, 60.0, t1, t2), ("k2", 51.0, 65.0, t2, None),
        ("k3", 50.0, 60.0, t1, t2), ("k3", 50.0, 60.0, t3, None),
        ("k4", None, 60.0, t2, None),
        ("k5", None, 60.0, t1, t2), ("k5", 40.0, 60.0, t2, t3),
    ], key=repr)


def test_merge_rejects_null_and_repeated_keys(spark):
    image = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "key string, temp double")
    with pytest.raises(InvalidImage):
        scd2_merge(empty_history(image), image, ["key"], ["temp"], _ts("2024-01-01 00:00:00"))
    image = spark.createDataFrame([(None, 1.0)], "key string, temp double")
    with pytest.raises(InvalidImage):
        scd2_merge(empty_history(image), image, ["key"], ["temp"], _ts("2024-01-01 00:00:00"))


def _materialise(spark, df):
    """Collect a small intermediate history so the replay's plans stay short."""
    return spark.createDataFrame(df.collect(), df.schema)


# --- trips -------------------------------------------------------------------

# Made-up exports over four months: repeats, late rows and incomplete copies.
TRIP_MONTHS = [
    ride("R1", "classic_bike", "member", "2024-01-05 10:00:00", "2024-01-05 10:10:00", month="202401"),
    ride("R2", "classic_bike", "member", "2024-01-06 10:00:00", "2024-01-06 10:10:00", month="202401"),
    ride("R2", "electric_bike", "member", "2024-01-06 10:00:00", "2024-01-06 10:10:00", month="202403"),
    ride("R3", "classic_bike", "casual", "2024-02-01 10:00:00", "2024-02-01 10:10:00", month="202402"),
    ride("R3", "classic_bike", "casual", "2024-02-01 10:00:00", "2024-02-01 10:10:00", month="202402"),
    ride("R4", "docked_bike", "casual", "2024-02-02 10:00:00", "2024-02-02 10:30:00", month="202402"),
    ride("R4", "docked_bike", "casual", "2024-02-02 10:00:00", "bad time", month="202403"),
    ride("R5", "classic_bike", "member", "NA", "2024-01-07 10:10:00", month="202401"),
    ride("R5", "classic_bike", "member", "2024-01-07 10:00:00", "2024-01-07 10:10:00", month="202402"),
    ride("R6", "classic_bike", "member", "2024-01-31 23:50:00", "2024-02-01 00:10:00", month="202403"),
    ride("R7", "classic_bike", "member", "2024-01-08 10:00:00", "2024-01-08 10:10:00", month="202401"),
    ride("R7", "classic_bike", "member", "2024-01-08 10:00:00", "2024-01-08 10:10:00", month="202402"),
    ride("R7", "classic_bike", "member", "2024-01-08 10:00:00", "2024-01-08 10:10:00", month="202404"),
    ride("R8", "classic_bike", "member", "2024-04-01 10:00:00", "2024-04-01 10:10:00", month="202404"),
]


def test_trip_history_equals_monthly_replay(spark):
    rides = spark.createDataFrame(TRIP_MONTHS, RIDE_SCHEMA)
    months = sorted({r[-1] for r in TRIP_MONTHS})
    hist = None
    for m in months:
        image = clean_trips(rides.where(F.col("source_month") <= m))
        hist = empty_history(image) if hist is None else hist
        as_of = history.month_after(F.lit(m))
        hist = _materialise(spark, scd2_merge(hist, image, ["ride_id"], TRIP_TRACKED_COLUMNS, as_of))
    closed_form = history.history_trips(rides)
    cols = closed_form.columns
    assert _rows(closed_form, cols) == _rows(hist, cols)
    versions = {r["ride_id"]: (r["valid_from"], r["valid_to"]) for r in closed_form.collect()}
    assert versions["R2"] == (dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 1))
    assert "R3" not in versions and versions["R4"][1] is None
    assert versions["R5"] == (dt.datetime(2024, 3, 1), None)
    assert versions["R7"] == (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1))


# --- current weather ----------------------------------------------------------

POLL_SCHEMA = "poll_id long, location_id string, polled_at timestamp_ntz, received_at timestamp_ntz, body string"


def _body(last_updated, temp_f=61.0, feels=61.0, humidity=42, precip=0.0):
    # Made-up replies in the current-conditions layout for the tests.
    parts = []
    for key, value in (("temp_f", temp_f), ("feelslike_f", feels), ("humidity", humidity), ("precip_mm", precip)):
        if value is not ...:
            parts.append(f'"{key}": {"null" if value is None else value}')
    extra = (", " + ", ".join(parts)) if parts else ""
    return '{"location": {"name": "Test Place"}, "current": {"last_updated": "%s"%s}}' % (last_updated, extra)


def _poll(pid, loc, received, body):
    t = dt.datetime.fromisoformat(received)
    return (pid, loc, t.replace(second=0, microsecond=0), t, body)


POLLS = [
    _poll(1, "L1", "2024-11-26 19:30:04", _body("2024-11-26 15:15")),
    _poll(2, "L1", "2024-11-26 20:00:05", _body("2024-11-26 15:15")),
    _poll(3, "L1", "2024-12-05 20:26:43", _body("2024-12-05 15:30", 37.9, 27.5)),
    _poll(4, "L1", "2024-12-05 20:40:00", _body("2024-12-05 15:00", 37.9, 27.5)),
    _poll(5, "L2", "2024-12-05 20:00:01", _body("2024-12-05 21:00", 50.0, 48.0, 80, None)),
    _poll(6, "L2", "2024-12-05 20:30:01", '{"location": {"name": "Test Place"}, "current": {"last_upd'),
    _poll(7, "L2", "2024-12-05 21:00:01", _body("2024-12-05 21:00", 50.0, 48.0, ..., 1.5)),
    _poll(8, "L2", "2024-12-05 21:30:01", _body("2024-12-05 21:30", 51.0, 49.0, 81, 1.5)),
    _poll(9, "L2", "2024-12-05 22:00:01", _body("2024-12-05 21:00", 50.0, 48.0, ..., 1.5)),
]


def test_current_history_equals_reply_replay(spark):
    polls = spark.createDataFrame(POLLS, POLL_SCHEMA)
    readings = valid_readings(polls).orderBy("received_at", "poll_id").collect()
    hist = None
    for r in readings:
        image = spark.createDataFrame([tuple(r[c] for c in CURRENT_WEATHER_COLUMNS)],
                                      valid_readings(polls).select(*CURRENT_WEATHER_COLUMNS).schema)
        hist = empty_history(image) if hist is None else hist
        here = hist.where(F.col("location_id") == r["location_id"])
        others = hist.where(F.col("location_id") != r["location_id"])
        merged = scd2_merge(here, image, ["location_id", "date"], TRACKED, _ts(str(r["received_at"])))
        hist = _materialise(spark, others.unionByName(merged))
    closed_form = history.history_current_weather(polls)
    cols = closed_form.columns
    assert _rows(closed_form, cols) == _rows(hist, cols)
    l1 = closed_form.where(F.col("location_id") == "L1")
    assert l1.count() == 3 and l1.where(F.col("valid_to").isNull()).count() == 1


# --- hourly weather ----------------------------------------------------------

PAYLOAD_SCHEMA = (
    "payload_id long, location_id string, latitude double, longitude double, elevation double, "
    "utc_offset_seconds int, fetched_at timestamp_ntz, hourly struct<time: bigint, time_end: bigint, "
    "step_seconds: int, temperature_2m: array<double>, relative_humidity_2m: array<double>, "
    "apparent_temperature: array<double>, rain: array<double>>")
DAY1 = 1704067200  # 2024-01-01 00:00 UTC


def payload(pid, loc, fetched, start_hour, temps, humid=None, rain=None, n=None, step=3600):
    n = len(temps) if n is None else n
    humid = humid if humid is not None else [50.0] * len(temps)
    rain = rain if rain is not None else [0.0] * len(temps)
    feel = [t - 1 if t is not None else None for t in temps]
    t0 = DAY1 + start_hour * 3600
    return (pid, loc, 40.0, -74.0, 10.0, 0, dt.datetime.fromisoformat(fetched),
            (t0, t0 + n * step, step, temps, humid, feel, rain))


# Made-up archive replies: a re-fetch with revisions, a NULL and a NaN, and two invalid replies.
PAYLOADS = [
    payload(1, "A", "2024-01-03 10:00:00", 0, [30.0, 50.0, 40.0, 35.0] + [36.0] * 20 + [20.0] * 24),
    payload(2, "A", "2024-01-05 08:00:00", 20, [37.0, 36.0, 36.0, 36.0, 21.0, 22.0],
            humid=[50.0, None, 50.0, 50.0, 50.0, 50.0]),
    payload(3, "A", "2024-01-05 09:00:00", 24, [25.0, 26.0], rain=[0.0, float("nan")]),
    payload(4, "A", "2024-01-06 09:00:00", 40, [1.0, 2.0, 3.0], n=4),
    payload(5, "B", "2024-01-03 12:00:00", 0, [10.0, 11.0]),
    payload(6, "B", "2024-01-06 12:00:00", 1, [11.0, 12.0, 13.0]),
    payload(7, "B", "2024-01-06 12:00:00", 5, [14.0], step=0),
]


def test_hourly_history_equals_daily_replay(spark):
    payloads = spark.createDataFrame(PAYLOADS, PAYLOAD_SCHEMA)
    days = sorted({p[6].date() for p in PAYLOADS})
    hist = None
    for d in days:
        midnight = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        image = hourly_weather(payloads.where(F.col("fetched_at") < F.lit(str(midnight)).cast("timestamp_ntz")))
        hist = empty_history(image) if hist is None else hist
        merged = scd2_merge(hist, image, ["location_id", "date"], TRACKED, _ts(str(midnight)))
        hist = _materialise(spark, merged)
    closed_form = history.history_hourly_weather(payloads)
    cols = HOURLY_WEATHER_COLUMNS + ["valid_from", "valid_to"]
    assert _rows(closed_form, cols) == _rows(hist, cols)
    # The table rebuilt at each run equals that run's image on keys and tracked values; the day
    # range is carried from when a version opened, so it may lag a later image's range.
    same = ["location_id", "date"] + TRACKED
    for d in days:
        midnight = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        t = _ts(str(midnight))
        rebuilt = history.as_of_image(closed_form, t, HOURLY_WEATHER_COLUMNS)
        direct = hourly_weather(payloads.where(F.col("fetched_at") < t))
        assert _rows(rebuilt, same) == _rows(direct, same)


def test_hourly_changes_between_cutoffs(spark):
    payloads = spark.createDataFrame(PAYLOADS, PAYLOAD_SCHEMA)
    changes = history.hourly_weather_changes(payloads, _ts("2024-01-05 00:00:00"))
    kinds = {}
    for r in changes.collect():
        kinds.setdefault(r["change"], set()).add((r["location_id"], r["date"].hour + 24 * (r["date"].day - 1)))
    assert kinds["update"] >= {("A", 20)}
    assert ("A", 21) in kinds["delete"]
    assert ("A", 0) in kinds["unchanged"]
