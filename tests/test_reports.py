"""CSV round trips, request tables, approximate reports, the refresh gate, hourly and current details."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import queries
from spokewise.operators.quality import QualityCheckFailed
from spokewise.plans import analytics, current, demand_model, hourly, rides, stations
from spokewise.plans.weather_rides import current_vs_archive_drift
from spokewise.plans.trips import clean_trips
from spokewise.schemas import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, HOURLY_WEATHER_COLUMNS
from spokewise.sources import csv_files, requests
from spokewise.sources.tables import read_table
from test_history import DAY1, PAYLOAD_SCHEMA, POLL_SCHEMA, POLLS, payload
from test_trips import RIDE_SCHEMA, ride


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    odd_rows = [
        ride("Q1", "classic_bike", "member", "2024-06-01 10:00:00.123456", "2024-06-01 10:10:00",
             start_station_name='Quote "A", comma', end_station_id="7624.50"),
        ride("Q2", "classic_bike", "member ", "2024-06-01 11:00:00", "2024-06-01 11:10:00.5",
             start_station_name="Ünïcødé Plaza  ", end_station_name="Line\nbreak", start_lat=0.1 + 0.2,
             end_lng=-73.123456789012345),
    ]
    clean = clean_trips(spark.createDataFrame(odd_rows, RIDE_SCHEMA))
    path = str(tmp_path / "csv")
    csv_files.write_csv(clean, path)
    back = csv_files.read_csv(spark, path, CLEAN_TRIP_SCHEMA)
    assert _rows(back, CLEAN_TRIP_COLUMNS) == _rows(clean, CLEAN_TRIP_COLUMNS)
    header = next(p for p in (tmp_path / "csv").glob("part-*")).read_text().splitlines()[0]
    assert header == ",".join(CLEAN_TRIP_COLUMNS)


def test_csv_reader_binds_by_header_name(spark, tmp_path):
    path = tmp_path / "swapped"
    path.mkdir()
    (path / "part-0.csv").write_text("b,a\n2,x\n")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    back = csv_files.read_csv(spark, str(path), schema)
    assert [tuple(r) for r in back.collect()] == [("x", 2)]


def test_requests_keep_coordinates(spark):
    sites = spark.createDataFrame(
        [("S1", "One", 40.7178, -74.0431, None, "UTC"), ("S2", "Two", -0.0005, 65.5, 10.0, "UTC"),
         ("S3", "Three", 40.0, 1e-4, 1.0, "UTC")],
        "site_id string, name string, latitude double, longitude double, elevation double, tz_id string")
    got = {r["site_id"]: r["query"] for r in requests.current_conditions_requests(sites).collect()}
    assert got == {"S1": "40.7178,-74.0431", "S2": "-0.0005,65.5", "S3": "40.0,0.0001"}
    archive = requests.hourly_archive_requests(sites, "2024-01-01", "2024-01-31").orderBy("site_id").collect()
    assert archive[0]["longitude"] == -74.0431 and archive[0]["start_date"] == dt.date(2024, 1, 1)
    assert archive[0]["variables"] == "temperature_2m,relative_humidity_2m,apparent_temperature,rain"
    assert archive[0]["temperature_unit"] == "fahrenheit"


def test_approximate_reports_against_exact_counts(spark, sf):
    clean = clean_trips(read_table(spark, sf, "rides")).cache()
    n = clean.count()
    exact = {r["start_station_id"]: r["count"] for r in clean.groupBy("start_station_id").count().collect()}
    top = {r["station_id"]: r["starts"] for r in stations.approx_top_start_stations(clean, 0.01).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(top)
    assert all(exact[s] >= 0.9 * 0.01 * n and abs(top[s] - exact[s]) <= 0.001 * n for s in top)
    distinct = {(r["year"], r["month"]): r for r in rides.distinct_start_stations_approx(clean).collect()}
    truth = clean.groupBy("start_year", "start_month").agg(
        F.countDistinct("start_station_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    for t in truth:
        est = distinct[(t["start_year"], t["start_month"])]
        assert abs(est["stations"] - t["d"]) <= 0.05 * t["d"] and est["rides"] == t["n"]
    durations = {}
    for r in clean.select("start_year", "start_month", "duration").collect():
        durations.setdefault((r[0], r[1]), []).append(r[2])
    for q in rides.duration_quantiles_monthly(clean).collect():
        values = sorted(durations[(q["year"], q["month"])])
        assert q["rides"] == len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == q[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))
    clean.unpersist()


def test_refresh_blocks_histories_when_a_check_fails(spark, tmp_path):
    bad = spark.createDataFrame([ride("Z1", "classic_bike", "member", "2024-06-01 10:00:00", "2024-06-01 10:10:00")],
                                RIDE_SCHEMA)
    clean = clean_trips(bad).withColumn("start_year", F.lit(None).cast("int"))
    polls = spark.createDataFrame(POLLS, POLL_SCHEMA)
    payloads = spark.createDataFrame([payload(1, "A", "2024-01-03 10:00:00", 0, [30.0, 31.0])], PAYLOAD_SCHEMA)
    out = str(tmp_path / "refresh")
    with pytest.raises(QualityCheckFailed):
        analytics.refresh_analytics(spark, clean, hourly.hourly_weather(payloads), current.current_weather_upsert(polls),
                                    out, F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    report = {(r["model"], r["column"]): r["failures"] for r in spark.read.parquet(f"{out}/checks").collect()}
    assert report[("monthly_ride_summary", "year")] == 1 and report[("comfort_summary", "date")] == 0
    assert not (tmp_path / "refresh" / "history").exists() and not (tmp_path / "refresh" / "runs").exists()
    good = clean_trips(bad)
    ok = analytics.refresh_analytics(spark, good, hourly.hourly_weather(payloads), current.current_weather_upsert(polls),
                                     out, F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    assert all(r["passed"] for r in ok.collect())
    assert (tmp_path / "refresh" / "history" / "trips").exists()


def test_hourly_axis_and_daily_range(spark):
    # A three-year axis of whole hours; and a day where the NULL-humidity hour gives no row or range.
    start, end = 1633046400, 1730419200
    n = (end - start) // 3600
    long_axis = (1, "A", 40.0, -74.0, 10.0, 0, dt.datetime(2024, 11, 1),
                 (start, end, 3600, [50.0] * n, [50.0] * n, [49.0] * n, [0.0] * n))
    q8 = payload(2, "B", "2024-01-03 10:00:00", 0, [30.0, 50.0, 40.0], humid=[60.0, None, 55.0])
    df = spark.createDataFrame([long_axis, q8], PAYLOAD_SCHEMA)
    table = hourly.hourly_weather(df)
    a = table.where(F.col("location_id") == "A").agg(F.count(F.lit(1)), F.min("date"), F.max("date")).first()
    assert tuple(a) == (27048, dt.datetime(2021, 10, 1), dt.datetime(2024, 10, 31, 23))
    b = _rows(table.where(F.col("location_id") == "B"), ["hour", "temp", "day_temp_max", "day_temp_min"])
    assert b == [(0, 30.0, 40.0, 30.0), (2, 40.0, 40.0, 30.0)]
    short = payload(3, "C", "2024-01-03 10:00:00", 0, [1.0, 2.0], n=3)
    invalid = hourly.invalid_hourly_payloads(spark.createDataFrame([short, q8], PAYLOAD_SCHEMA)).collect()
    assert [(r["payload_id"], r["reason"], r["expected"], r["shortest"], r["longest"]) for r in invalid] == \
        [(3, "length_mismatch", 3, 2, 2)]
    assert DAY1 == 1704067200


def test_current_replies_parse_and_upsert(spark):
    polls = spark.createDataFrame(POLLS, POLL_SCHEMA)
    parsed = {r["poll_id"]: r for r in current.parse_current_replies(polls).collect()}
    assert parsed[6]["valid"] is False and parsed[6]["date"] is None
    assert parsed[5]["rain"] is None and parsed[7]["humidity"] is None and parsed[5]["humidity"] == 80.0
    assert parsed[4]["date"] == dt.datetime(2024, 12, 5, 15, 0) and parsed[4]["hour"] == 15
    latest = {r["location_id"]: r["date"] for r in current.current_weather_latest(polls).collect()}
    assert latest == {"L1": dt.datetime(2024, 12, 5, 15, 0), "L2": dt.datetime(2024, 12, 5, 21, 0)}
    upserted = current.current_weather_upsert(polls)
    assert upserted.where(F.col("location_id") == "L1").count() == 3
    l2 = {r["date"]: r["humidity"] for r in upserted.where(F.col("location_id") == "L2").collect()}
    assert l2[dt.datetime(2024, 12, 5, 21, 0)] is None


def test_demand_model_beats_the_mean_on_held_out_hours(spark, sf):
    hours = queries.rides_vs_hourly_weather(spark, sf)
    predictions = demand_model.ride_demand_weather_model(hours)
    errors = {r["split"]: r for r in demand_model.held_out_error(predictions).collect()}
    assert errors["test"]["hours"] > 0
    assert errors["test"]["rmse"] < errors["test"]["baseline_rmse"]


def test_hourly_table_columns(spark, sf):
    assert hourly.hourly_weather(read_table(spark, sf, "hourly_payloads")).columns == HOURLY_WEATHER_COLUMNS


def test_drift_places_local_readings_on_the_archive_hour(spark):
    reply = lambda epoch, date, temp, humidity: ('{"location": {"name": "Test Place"}, "current": {"last_updated_epoch": %s, "last_updated": "%s", '
                                                 '"temp_f": %s, "feelslike_f": 30.0, "humidity": %s, "precip_mm": 0.0}}' % (epoch, date, temp, humidity))
    hour = 1704067200  # 2024-01-01 00:00 UTC, where the archive starts
    bodies = [reply(hour + 900, "2023-12-31 19:15", 35.0, 52), reply(hour + 3600, "2023-12-31 20:00", 28.0, "null"),
              reply(hour + 40 * 86400, "2024-02-09 19:00", 10.0, 50), reply(f"{hour + 1}.5", "2023-12-31 19:30", 99.0, 99)]
    at = dt.datetime(2024, 3, 1)
    polls = spark.createDataFrame([(k, "A", at, at + dt.timedelta(minutes=k), b) for k, b in enumerate(bodies)], POLL_SCHEMA)
    payloads = spark.createDataFrame([payload(1, "A", "2024-01-03 10:00:00", 0, [30.0, 31.0])], PAYLOAD_SCHEMA)
    got = {r["month"]: tuple(r) for r in current_vs_archive_drift(polls, hourly.hourly_weather(payloads)).collect()}
    assert got == {1: ("A", 2024, 1, 2, 2, 1.0, 4.0, 2.0, 2.0), 2: ("A", 2024, 2, 1, 0, None, None, None, None)}


def test_hourly_load_records_counts_and_quarantines(spark, tmp_path):
    rows = [payload(1, "A", "2024-01-03 10:00:00", 0, [30.0, 31.0, 32.0]),
            payload(2, "A", "2024-01-04 10:00:00", 1, [41.0, 42.0], humid=[50.0, None]),
            payload(3, "A", "2024-01-04 11:00:00", 5, [1.0], n=2)]
    counts = hourly.load_hourly_weather(spark.createDataFrame(rows, PAYLOAD_SCHEMA), str(tmp_path / "hourly"),
                                        quarantine=str(tmp_path / "bad"))
    assert counts == {"expanded": 5, "newest": 3, "complete": 2}
    assert spark.read.parquet(str(tmp_path / "hourly")).count() == 2
    assert [r["payload_id"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [3]


def test_current_load_writes_table_and_quarantine(spark, tmp_path):
    polls = spark.createDataFrame(POLLS, POLL_SCHEMA)
    current.load_current_weather(polls, str(tmp_path / "current"), quarantine=str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "current")).count() == current.current_weather_upsert(polls).count()
    assert [r["poll_id"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [6]
