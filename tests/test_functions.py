"""Column expressions: strict parsing, exact rounding, missing tokens, comfort classes."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise.functions import (
    comfort_index, duration_minutes, is_missing, parse_reading_ts, parse_trip_ts, round2_half_even_exact,
    trip_ts_status,
)
from spokewise.functions.rounding import round_hundredths_half_away


def _round_many(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, x double")
    rows = df.select("i", round2_half_even_exact(F.col("x")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_rounding_matches_python_on_ties_and_random_values(spark):
    rng = random.Random(7)
    values = [k / 1000 for k in range(-20005, 20005, 5)]                 # many near-ties
    values += [rng.uniform(-5000, 5000) for _ in range(3000)]
    values += [m / 60_000_000 for m in range(0, 60_000_000 * 3, 150_001)]  # durations in minutes
    values += [0.125, 0.375, -0.125, 2.675, 1.005, 1e-9, -1e-9, 0.0]
    got = _round_many(spark, values)
    expected = [round(v, 2) for v in values]
    mismatches = [(v, g, e) for v, g, e in zip(values, got, expected) if g != e]
    assert not mismatches, mismatches[:10]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_rounding_property(spark, values):
    assert _round_many(spark, values) == [round(v, 2) for v in values]


def test_rounding_ties_of_elapsed_milliseconds(spark):
    # Elapsed 4.5 s, 7.5 s, 10.5 s and 160.5 s in minutes: Python's round on the exact value.
    df = spark.createDataFrame([(4500,), (7500,), (10500,), (160500,)], "ms long")
    start = F.expr("TIMESTAMP_NTZ'2024-06-01 10:00:00'")
    end = F.timestamp_add("MILLISECOND", F.col("ms"), start)
    got = [r[0] for r in df.select(round2_half_even_exact(duration_minutes(start, end))).collect()]
    assert got == [0.07, 0.12, 0.17, 2.67]


TRIP_TIMES = [
    ("2024-06-01 10:00:00", "ok", dt.datetime(2024, 6, 1, 10, 0, 0)),
    ("2024-06-01 10:10:00.956", "ok", dt.datetime(2024, 6, 1, 10, 10, 0, 956000)),
    ("2024-06-01 10:10:00.5", "ok", dt.datetime(2024, 6, 1, 10, 10, 0, 500000)),
    ("2024-02-29 23:59:59.999999", "ok", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("2024-06-01 10:10:00.1234567", "malformed", None),
    ("2023-02-30 10:00:00", "malformed", None),
    ("2023-02-29 10:00:00", "malformed", None),
    ("2024-06-01 25:00:00", "malformed", None),
    ("2024-06-01 10:60:00", "malformed", None),
    ("2024-06-01 10:00:60", "malformed", None),
    ("2024-06-01T10:00:00Z", "malformed", None),
    ("01/06/2024 10:00:00", "malformed", None),
    ("2024-06-01", "malformed", None),
    ("unknown", "malformed", None),
    (" 2024-06-01 10:00:00", "malformed", None),
    ("2024-06-01 10:00:00 ", "malformed", None),
    ("2024-06-01 10:00:00\n", "malformed", None),
    ("", "missing", None),
    ("NA", "missing", None),
    ("N/A", "missing", None),
    ("null", "missing", None),
    ("None", "missing", None),
    (None, "missing", None),
]


def test_trip_time_parsing_is_strict(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TRIP_TIMES)], "i int, t string")
    parsed = df.select("i", "t", parse_trip_ts("t").alias("ts")).select(
        "i", "ts", trip_ts_status("t", F.col("ts")).alias("status")).orderBy("i").collect()
    for row, (text, status, ts) in zip(parsed, TRIP_TIMES):
        assert row["status"] == status, text
        assert row["ts"] == ts, text


def test_no_fraction_equals_zero_fraction(spark):
    df = spark.createDataFrame([("2024-06-01 10:00:00", "2024-06-01 10:00:00.000000")], "a string, b string")
    row = df.select(parse_trip_ts("a").alias("a"), parse_trip_ts("b").alias("b")).first()
    assert row["a"] == row["b"]


def test_reading_time_parsing(spark):
    cases = [("2024-12-05 15:00", dt.datetime(2024, 12, 5, 15, 0)), ("2024-12-05 15:00:00", None),
             ("2024-12-05 15:00\n", None),
             ("2024-02-30 15:00", None), ("2024-12-05 24:00", None), ("", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, e timestamp_ntz")
    got = [r[0] for r in df.select(parse_reading_ts("t")).collect()]
    assert got == [e for _, e in cases]


def test_duration_is_wall_clock_and_signed(spark):
    # 01:55 to 01:05 on a clock-change day stays -50 minutes: no zone is applied.
    df = spark.createDataFrame([("2024-11-03 01:55:00", "2024-11-03 01:05:00")], "s string, e string")
    got = df.select(duration_minutes(parse_trip_ts("s"), parse_trip_ts("e"))).first()[0]
    assert got == -50.0


def test_missing_tokens(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", None,
              "na", "Null", " NA", "0", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_missing("v")).collect()]
    assert got == [True] * 12 + [False] * 5
    nums = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    assert [r[0] for r in nums.select(is_missing("x", numeric=True)).collect()] == [True, True, False]


COMFORT = [
    (3, (25, 50, 70)), (3, (20, 50, 70)), (3, (10.1, 90, 90)), (3, (15, None, None)),
    (1, (10, 81, 86)),
    (2, (0, 39, 60)), (2, (0, 39, 75)),
    (4, (10, 80, 86)), (4, (0, 81, 85)), (4, (0, 40, 70)), (4, (0, 39, 75.1)), (4, (None, 90, 90)),
    (4, (0, None, 70)),
]


def test_comfort_index_rules(spark):
    rows = [(float(r) if r is not None else None, float(h) if h is not None else None,
             float(t) if t is not None else None) for _, (r, h, t) in COMFORT]
    df = spark.createDataFrame(rows, "rain double, humidity double, temp double")
    got = [r[0] for r in df.select(comfort_index()).collect()]
    assert got == [c for c, _ in COMFORT]


def test_mean_rounding_halves_away_from_zero(spark):
    # Sums of hundredths and counts whose mean sits exactly on a half.
    cases = [(3, 2, 0.02), (-3, 2, -0.02), (1, 2, 0.01), (-1, 2, -0.01), (303004, 4, 757.51), (7, 3, 0.02)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s long, n long")
    got = [r[0] for r in df.select(round_hundredths_half_away(F.col("s"), F.col("n"))).collect()]
    assert got == [e for _, _, e in cases]


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    # Times inside a daylight-saving gap of the session zone keep their wall-clock meaning.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-10 03:30:00"),
                                    ("2024-03-10 01:30:00", "2024-03-10 02:15:00.5"),
                                    ("2024-11-03 01:55:00", "2024-11-03 01:05:00")], "s string, e string")
        got = [r[0] for r in df.select(duration_minutes(parse_trip_ts("s"), parse_trip_ts("e"))).collect()]
        assert got == [60.0, 2700.5 / 60, -50.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
