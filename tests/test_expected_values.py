"""Reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise import queries
from spokewise.operators.scd2 import InvalidImage, empty_history, scd2_merge
from spokewise.plans import analytics, current, rides, stations, trips, weather_rides

TRIP = ("started_at timestamp_ntz, ended_at timestamp_ntz, start_station_id string, end_station_id string, "
        "start_station_name string, end_station_name string, start_lat double, start_lng double, end_lat double, "
        "end_lng double, duration double, start_year int, start_month int, member_casual string")


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _trip(start: str, end: str, a: str = "A", b: str = "B", lat: float = 1.0, minutes: float = 5.0, name: str = "Dock",
          rider: str = "member"):
    t = _at(start)
    return (t, _at(end), a, b, name, "End", lat, -lat, 9.0, 8.0, minutes, t.year, t.month, rider)


def _rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame([
        _trip("2024-03-01 23:50:00", "2024-03-02 00:10:00", minutes=20.0),
        _trip("2024-03-02 08:00:30", "2024-03-02 08:10:00", b="A", minutes=10.0, rider="casual"),
        _trip("2024-03-02 09:00:00", "2024-03-02 09:30:00", minutes=30.0),
        _trip("2024-03-05 09:00:00", "2024-03-05 09:30:00", a="B", b="A", minutes=30.0),
    ], TRIP)


def test_rolling_counts_bridge_days_without_rides(clean):
    got = _rows(rides.daily_ride_counts_rolling(clean, 4), "ride_date", "rides", "rides_4d")
    assert got == [(dt.date(2024, 3, 1), 1, 1), (dt.date(2024, 3, 2), 2, 3), (dt.date(2024, 3, 5), 1, 3)]


def test_rolling_balance_counts_each_end_on_its_day(clean):
    got = _rows(stations.station_daily_balance_rolling(clean, 4), "station_id", "day", "departures", "arrivals", "net", "net_4d")
    assert got == [("A", dt.date(2024, 3, 1), 1, 0, -1, -1), ("A", dt.date(2024, 3, 2), 2, 1, -1, -2),
                   ("A", dt.date(2024, 3, 5), 0, 1, 1, 0), ("B", dt.date(2024, 3, 2), 0, 2, 2, 2),
                   ("B", dt.date(2024, 3, 5), 1, 0, -1, 1)]


def test_round_trips_and_rider_durations(clean):
    assert _rows(rides.round_trip_share_monthly(clean), "month", "rides", "round_trips", "share") == [(3, 4, 1, 0.25)]
    got = _rows(rides.member_duration_stats(clean), "member_casual", "rides", "mean_duration", "min_duration", "max_duration")
    assert [(a, b, float(c), d, e) for a, b, c, d, e in got] == [("casual", 1, 10.0, 10.0, 10.0), ("member", 3, 80 / 3, 20.0, 30.0)]


def test_weekday_and_hour_of_the_start(clean):
    got = _rows(rides.hourly_ride_profile(clean), "weekday", "hour", "rides", "member_rides", "casual_rides")
    assert got == [(2, 9, 1, 1, 0), (5, 23, 1, 1, 0), (6, 8, 1, 0, 1), (6, 9, 1, 1, 0)]


def test_busiest_stations_and_pairs_break_ties_by_id(clean):
    assert _rows(stations.top_start_stations_monthly(clean, 1), "rank", "station_id", "starts") == [(1, "A", 3)]
    got = _rows(stations.station_pair_flows_top(clean, 2), "rank", "start_station_id", "end_station_id", "rides")
    assert got == [(1, "A", "B", 2), (2, "A", "A", 1)]
    assert _rows(stations.approx_top_start_stations(clean, 0.3), "station_id", "starts") == [("A", 3)]


def test_one_dock_with_most_rides_has_its_lower_median(spark):
    # 400 positions spread over several ranges and both signs, then two far away; names tie.
    lats = [(k - 200) * 3e-6 for k in range(400)] + [50.0, 60.0]
    trips = [_trip("2024-01-01 00:00:00", "2024-01-01 00:05:00", lat=lat, name=("X", "Y")[k % 2]) for k, lat in enumerate(lats)]
    got = {r["station_id"]: r for r in stations.station_dimension(spark.createDataFrame(trips, TRIP)).collect()}
    dock = got["A"]
    assert (dock["name"], dock["observations"]) == ("X", 402)
    assert dock["latitude"] == sorted(lats)[200] and dock["longitude"] == sorted(-x for x in lats)[200]
    assert (got["B"]["latitude"], got["B"]["longitude"]) == (9.0, 8.0)


def test_rides_take_the_class_of_the_reading_in_force(spark, clean):
    comfort = spark.createDataFrame([
        ("L", _at("2024-03-02 08:00:00"), "cold"), ("L", _at("2024-03-02 09:00:00"), "mild"),
        ("M", _at("2024-01-01 00:00:00"), "hot")], "location_id string, date timestamp_ntz, comfort_index string")
    got = _rows(weather_rides.rides_by_comfort_class(clean, comfort, "L"), "comfort_index", "rides", "mean_duration")
    assert [(a, b, float(c)) for a, b, c in got] == [("cold", 1, 10.0), ("mild", 2, 30.0)]


def test_feed_quality_counts_late_repeated_and_unreadable_replies(spark):
    # Made-up replies: one late, one repeated, one followed by other text, one missed half hour.
    body = lambda at: '{"current": {"last_updated": "%s", "temp_f": 40.5}}' % at
    polls = [(1, "L", "10:00", body("2024-01-01 10:00")), (2, "L", "10:30", body("2024-01-01 09:30")),
             (3, "L", "11:00", body("2024-01-01 10:00")), (4, "L", "12:00", body("2024-01-01 12:00") + " trailing")]
    rows = [(k, site, _at(f"2024-01-01 {t}:00"), _at(f"2024-01-01 {t}:07"), text) for k, site, t, text in polls]
    df = spark.createDataFrame(rows, "poll_id long, location_id string, polled_at timestamp_ntz, received_at timestamp_ntz, body string")
    got = _rows(current.current_feed_quality(df), "location_id", "polls", "invalid", "readings", "repeated", "late",
                "max_delay_seconds", "missed_polls")
    assert got == [("L", 4, 1, 2, 1, 1, 7, 1)]


def test_an_image_older_than_the_history_is_refused(spark):
    image = spark.createDataFrame([("a", 1.0)], "key string, temp double")
    instant = lambda day: F.lit(f"2024-01-{day} 00:00:00").cast("timestamp_ntz")
    history = scd2_merge(empty_history(image), image, ["key"], ["temp"], instant("05"))
    assert scd2_merge(history, image, ["key"], ["temp"], instant("05")).count() == 1
    with pytest.raises(InvalidImage):
        scd2_merge(history, image, ["key"], ["temp"], instant("04"))


def test_jobs_continue_the_state_they_are_given(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    stream = str(tmp_path / "stream")
    first = queries.stream_current_weather(spark, small, stream).count()
    assert queries.stream_current_weather(spark, small, stream).count() == first > 0
    refresh = str(tmp_path / "refresh")
    for _ in range(2):
        queries.refresh_analytics(spark, small, refresh)
    assert spark.read.parquet(f"{refresh}/runs").count() == 2
    assert analytics.refreshed_history(spark, refresh, "trips").where("valid_to is null").count() == queries.clean_trips(spark, small).count()


def test_peak_counts_rides_from_earlier_days_and_not_the_ending_one(spark):
    trips = spark.createDataFrame([
        _trip("2024-03-01 23:00:00", "2024-03-04 00:00:00"), _trip("2024-03-01 23:30:00", "2024-03-02 08:00:00"),
        _trip("2024-03-02 08:00:00", "2024-03-02 09:00:00"), _trip("2024-03-05 09:00:00", "2024-03-05 09:00:00"),
    ], TRIP)
    assert _rows(rides.bikes_in_use_peak(trips), "day", "peak", "peak_at") == [
        (dt.date(2024, 3, 1), 2, _at("2024-03-01 23:30:00")), (dt.date(2024, 3, 2), 2, _at("2024-03-02 00:00:00")),
        (dt.date(2024, 3, 3), 1, _at("2024-03-03 00:00:00"))]


def test_longest_idle_time_takes_the_earliest_of_equal_gaps(spark, clean):
    got = _rows(stations.station_longest_idle(clean), "station_id", "idle_from", "idle_until", "idle_hours")
    assert got == [("A", _at("2024-03-02 09:00:00"), _at("2024-03-05 09:30:00"), 72.5),
                   ("B", _at("2024-03-02 09:30:00"), _at("2024-03-05 09:00:00"), 71.5)]
    even = spark.createDataFrame([_trip(f"2024-03-0{d} 12:00:00", f"2024-03-0{d} 12:00:00", b="A") for d in (1, 2, 3)]
                                 + [_trip("2024-03-01 12:00:00", "2024-03-01 12:10:00", a="A", b="once")], TRIP)
    assert _rows(stations.station_longest_idle(even), "station_id", "idle_from", "idle_hours", "mean_gap_hours") == [
        ("A", _at("2024-03-01 12:00:00"), 24.0, 24.0)]


def test_flow_importance_solves_its_equation(spark):
    flows = {("A", "B"): 3, ("A", "A"): 1, ("B", "A"): 2, ("B", "C"): 2, ("D", "C"): 1}  # no ride starts at C, none ends at D
    trips = [_trip("2024-03-01 12:00:00", "2024-03-01 12:05:00", a=a, b=b) for (a, b), n in flows.items() for _ in range(n)]
    got = dict(_rows(stations.station_flow_importance(spark.createDataFrame(trips, TRIP)), "station_id", "importance"))
    starts = {a: sum(n for (x, _), n in flows.items() if x == a) for a in "ABCD"}
    want = dict.fromkeys("ABCD", 0.25)
    for _ in range(200):
        share = lambda a, b: flows.get((a, b), 0) / starts[a] if starts[a] else 0.25
        want = {b: 0.15 / 4 + 0.85 * sum(want[a] * share(a, b) for a in "ABCD") for b in "ABCD"}
    assert got == pytest.approx(want, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_rain_effect_counts_hours_without_rides(spark, clean):
    weather = [("L", _at(f"2024-03-0{d} 09:00:00"), rain) for d, rain in ((1, 1.0), (2, 0.0), (3, 0.0), (4, 0.5), (5, 0.2), (6, 0.0))]
    df = spark.createDataFrame(weather + [("M", _at("2024-03-02 08:00:00"), 0.0)], "location_id string, date timestamp_ntz, rain double")
    got = _rows(weather_rides.rain_effect_on_rides(clean, df), "hour", "dry_hours", "rainy_hours", "dry_mean", "rainy_mean", "change")
    assert got == [(9, 2, 2, 0.5, 0.5, 0.0)]


def test_loading_jobs_keep_quarantine_and_counts_beside_the_table(spark, sf, monkeypatch, tmp_path):
    monkeypatch.setattr(queries, "scratch_path", lambda _, name: str(tmp_path / name))
    times = queries.parse_trip_times(spark, sf)
    malformed = sum(times.where(F.col(f"{c}_status") == "malformed").count() for c in ("started", "ended"))
    invalid = queries.invalid_hourly_payloads(spark, sf).count()
    for job, rejected, rows, last_stage in (("clean_trips", "malformed_times", malformed, "unique"),
                                            ("hourly_weather", "invalid_replies", invalid, "complete")):
        loaded = getattr(queries, job)(spark, sf).count()
        counts = dict(_rows(spark.read.parquet(str(tmp_path / job / "counts")), "stage", "rows"))
        assert counts[last_stage] == loaded == min(counts.values()) > 0
        assert spark.read.parquet(str(tmp_path / job / rejected)).count() == rows
