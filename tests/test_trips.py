"""Trip cleaning and the monthly mart on hand-made rows that pin the cleaning rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import pyarrow as pa
import pyarrow.parquet as pq

from spokewise.operators.keys import keep_unique_keys
from spokewise.plans import marts, trips
from spokewise.schemas import CLEAN_TRIP_COLUMNS, TRIP_COLUMNS

RIDE_SCHEMA = ", ".join(
    f"{c} {'double' if c.endswith(('_lat', '_lng')) else 'string'}" for c in TRIP_COLUMNS) + ", source_month string"


def ride(ride_id, bike, rider, start, end, end_station_id="S1", month="202406", **other):
    row = {
        "ride_id": ride_id, "rideable_type": bike, "started_at": start, "ended_at": end,
        "start_station_name": "Dock A", "start_station_id": "S0", "end_station_name": "Dock B",
        "end_station_id": end_station_id, "start_lat": 40.7, "start_lng": -74.0, "end_lat": 40.71,
        "end_lng": -74.01, "member_casual": rider, "source_month": month,
    }
    row.update(other)
    return tuple(row[c] for c in TRIP_COLUMNS + ["source_month"])


# Made-up extracted trip rows, one per cleaning rule.
SAMPLE = [
    ride("A", "classic_bike", "member", "2024-06-01 10:00:00", "2024-06-01 10:10:00.956", "5905.10"),
    ride("B", "classic_bike", "member", "2024-06-02 10:00:00", "2024-06-02 10:05:00"),
    ride("B", "classic_bike", "casual", "2024-06-03 10:00:00", "2024-06-03 10:05:00"),
    ride("C", "electric_bike", "casual", "2024-06-04 10:00:00", "2024-06-04 10:20:00"),
    ride("C", "electric_bike", "casual", "2024-06-04 10:00:00", "2024-06-04 10:20:00", None),
    ride("D", "docked_bike", "casual", "2024-06-05 00:00:00", "2024-06-06 01:00:00"),
    ride("E", "classic_bike", "member", "2024-06-30 23:00:00", "2024-07-02 00:00:01"),
    ride("F", "cargo_bike", "member", "2024-11-03 01:55:00", "2024-11-03 01:05:00", month="202411"),
]


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame(SAMPLE, RIDE_SCHEMA)


def test_clean_trips_rules(sample):
    rows = {r["ride_id"]: r for r in trips.clean_trips(sample).collect()}
    assert set(rows) == {"A", "C", "D", "E", "F"}
    assert rows["A"]["duration"] == 10.02 and rows["A"]["end_station_id"] == "5905.10"
    assert rows["C"]["duration"] == 20.0
    assert rows["D"]["duration"] == 1500.0
    assert rows["E"]["duration"] == 1500.02 and (rows["E"]["start_year"], rows["E"]["start_month"]) == (2024, 6)
    assert rows["F"]["duration"] == -50.0
    assert list(trips.clean_trips(sample).columns) == CLEAN_TRIP_COLUMNS


def test_funnel(sample):
    got = {r["stage"]: r["rows"] for r in trips.trip_cleaning_funnel(sample).collect()}
    assert got == {"read": 8, "malformed": 0, "complete": 7, "unique": 5}


def test_monthly_summary(sample):
    clean = trips.clean_trips(sample)
    got = [tuple(r) for r in marts.monthly_ride_summary(clean).collect()]
    assert got == [(2024, 6, 4, 2, 2, 1, 1, 2, 757.51), (2024, 11, 1, 1, 0, 0, 0, 0, -50.0)]
    capped = [tuple(r) for r in marts.monthly_ride_summary(clean, max_minutes=1500).collect()]
    assert capped[0] == (2024, 6, 3, 1, 2, 1, 1, 1, 510.01)


def test_duration_filter_has_no_lower_bound(sample):
    kept = {r["ride_id"] for r in trips.trips_within_duration_limit(trips.clean_trips(sample)).collect()}
    assert kept == {"A", "C", "D", "F"}


def test_malformed_rows_are_quarantined_with_column_and_value(spark):
    rows = [ride("G", "classic_bike", "member", "2023-02-30 10:00:00", "2023-03-01 10:00:00"),
            ride("H", "classic_bike", "member", "2024-06-01 10:00:00", "2024-06-01T10:05:00Z"),
            ride("I", "classic_bike", "member", "NA", "2024-06-01 10:05:00")]
    df = spark.createDataFrame(rows, RIDE_SCHEMA)
    got = sorted(tuple(r) for r in trips.malformed_time_values(df).select("ride_id", "column", "value").collect())
    assert got == [("G", "started_at", "2023-02-30 10:00:00"), ("H", "ended_at", "2024-06-01T10:05:00Z")]
    funnel = {r["stage"]: r["rows"] for r in trips.trip_cleaning_funnel(df).collect()}
    assert funnel == {"read": 3, "malformed": 2, "complete": 0, "unique": 0}


def test_unique_key_filter_drops_all_of_a_hot_key(spark):
    # One ID holds a third of the rows.
    rows = [(f"r{i}", i) for i in range(200)] + [("hot", i) for i in range(100)] + [("twice", 1), ("twice", 2)]
    df = spark.createDataFrame(rows, "ride_id string, v int")
    expected = {f"r{i}" for i in range(200)}
    got = {r["ride_id"] for r in keep_unique_keys(df, ["ride_id"]).collect()}
    assert got == expected


def test_unique_keys_follow_a_table_that_another_writer_replaces(spark, tmp_path):
    path = str(tmp_path / "rides.parquet")
    for ids, unique in ((["A", "B"], ["A", "B"]), (["A", "B", "B", "C"], ["A", "C"])):
        pq.write_table(pa.table({"ride_id": ids, "v": list(range(len(ids)))}), path)
        spark.catalog.refreshByPath(path)
        got = keep_unique_keys(spark.read.parquet(path), ["ride_id"])
        assert sorted(r["ride_id"] for r in got.collect()) == unique


def test_load_records_counts_and_partitions(spark, sample, tmp_path):
    counts = trips.load_clean_trips(sample, str(tmp_path / "trips"), quarantine=str(tmp_path / "bad"))
    assert counts == {"read": 8, "complete": 7, "unique": 5}
    loaded = spark.read.parquet(str(tmp_path / "trips"))
    assert loaded.count() == 5
    assert {(r[0], r[1]) for r in loaded.select("start_year", "start_month").distinct().collect()} == {(2024, 6), (2024, 11)}


def test_repeated_ids_report(spark):
    rows = SAMPLE + [SAMPLE[1]]
    df = spark.createDataFrame(rows, RIDE_SCHEMA)
    got = {r["ride_id"]: (r["rows"], r["distinct_rows"], r["complete_rows"]) for r in trips.repeated_ride_ids(df).collect()}
    assert got == {"B": (3, 2, 3), "C": (2, 2, 1)}


def test_late_rows_report(spark):
    rows = [ride("J", "classic_bike", "member", "2024-06-30 23:00:00", "2024-07-01 00:10:00", month="202407"),
            ride("K", "classic_bike", "member", "2024-05-30 23:00:00", "2024-05-31 00:10:00", month="202407"),
            ride("L", "classic_bike", "member", "bad", "2024-05-31 00:10:00", month="202407")]
    got = sorted(tuple(r) for r in trips.late_ride_report(spark.createDataFrame(rows, RIDE_SCHEMA)).collect())
    assert got == [("202407", 1, 1), ("202407", 2, 1)]


def test_preview_is_smallest_ids(spark, sample):
    got = [r["ride_id"] for r in trips.trips_preview(trips.clean_trips(sample), n=3).collect()]
    assert got == ["A", "C", "D"]


def test_clean_plan_stays_native(sample):
    plan = trips.clean_trips(sample.where(F.lit(True)))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_loading_the_marts_checks_them(spark, sample, tmp_path):
    clean = trips.clean_trips(sample)
    report = marts.load_monthly_ride_summary(clean, str(tmp_path / "monthly"))
    assert [(r["column"], r["failures"]) for r in report] == [("year", 0), ("month", 0)]
    from spokewise.operators.quality import QualityCheckFailed
    with pytest.raises(QualityCheckFailed):
        marts.load_monthly_ride_summary(clean.withColumn("start_month", F.lit(None).cast("int")),
                                        str(tmp_path / "monthly_bad"))
