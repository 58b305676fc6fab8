"""Range answers against full counts, updates of changed days alone, and planted changes of demand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from spokewise import queries
from spokewise.plans.ridership import best_stretches, ridership_of_ranges, station_demand_shifts, store_daily_summaries

DAY = dt.date(2024, 1, 1)


def _clean(spark, rows):
    return spark.createDataFrame([(dt.datetime.combine(d, dt.time(9)), s, m) for d, s, m in rows],
                                 "started_at timestamp_ntz, start_station_id string, duration double")


def test_ranges_equal_full_counts(spark, sf, tmp_path):
    clean = queries.clean_trips(spark, sf).select("started_at", "start_station_id", "duration").cache()
    rides = [(r["started_at"].date(), r["start_station_id"], r["duration"]) for r in clean.collect()]
    last = max(d for d, _, _ in rides)
    ranges = [(last, last), (last - dt.timedelta(days=90), last), (dt.date(2020, 1, 1), last), (dt.date(1990, 1, 1), dt.date(1990, 1, 9))]
    state = str(tmp_path / "days")
    store_daily_summaries(clean, state)
    got = {(r["first_day"], r["last_day"]): r for r in ridership_of_ranges(spark, state, ranges + ranges[:1]).collect()}
    assert len(got) == 4
    for a, b in ranges:
        inside, row = [(s, m) for d, s, m in rides if a <= d <= b], got[a, b]
        assert row["rides"] == len(inside)
        if not inside:
            assert tuple(row)[3:] == (None, 0, None, None, None)
            continue
        assert row["mean_duration"] == pytest.approx(sum(m for _, m in inside) / len(inside))
        stations, durations = len({s for s, _ in inside}), np.sort([m for _, m in inside])
        assert abs(row["start_stations"] - stations) <= max(1, 0.05 * stations)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            low, high = np.searchsorted(durations, row[name], "left") + 1, np.searchsorted(durations, row[name], "right")
            want, slack = math.ceil(q * len(inside)), max(1, 0.01 * len(inside))
            assert high >= low and low - slack <= want <= high + slack
    assert ridership_of_ranges(spark, state).count() == 4


def test_only_changed_days_are_summarised_again(spark, tmp_path):
    state, days = str(tmp_path / "days"), [DAY + dt.timedelta(days=k) for k in range(4)]
    rows = [(d, s, 5.0) for d in days for s in "AB"]
    assert store_daily_summaries(_clean(spark, rows), state) == 4
    assert store_daily_summaries(_clean(spark, rows), state) == 0
    changed = [(d, "C" if d == days[1] and s == "A" else s, m) for d, s, m in rows if d != days[3]] + [(days[2], "A", 8.0)]
    assert store_daily_summaries(_clean(spark, changed), state) == 3  # one station, one more ride, one empty day
    row = ridership_of_ranges(spark, state, [(days[0], days[3])]).first()
    assert (row["rides"], row["start_stations"], row["p99"]) == (7, 3, 8.0)


def _cost(rides, totals, cuts, n):
    cost = 0.0
    for a, b in cuts:
        r, t = rides[a:b].sum(), totals[a:b].sum()
        cost += 3 * math.log(n) - (2 * r * math.log(r / t) if r else 0)
    return cost


@pytest.mark.parametrize("seed", range(12))
def test_stretches_cost_least(seed):
    rng = np.random.default_rng(seed)
    n, least = int(rng.integers(1, 13)), 3
    totals = rng.integers(0, 60, n)
    rides = rng.binomial(totals, np.where(np.arange(n) < n // 2, 0.1, 0.6))

    def cuts(begin):
        yield [(begin, n)]
        for end in range(begin + least, n - least + 1):
            for rest in cuts(end):
                yield [(begin, end), *rest]
    best = min(_cost(rides, totals, c, n) for c in cuts(0))
    assert _cost(rides, totals, best_stretches(rides, totals, least), n) == pytest.approx(best)


def test_planted_shift_is_found_and_steady_stations_stay_whole(spark):
    rows = []
    for k in range(120):
        busy = 1 + k % 3  # the whole city changes; shares do not
        rows += [(DAY + dt.timedelta(days=k), s, 5.0) for s in "A" * 4 * busy + "B" * (busy if k < 70 else 9 * busy) + "C" * (9 * busy if k < 70 else busy)]
    got = station_demand_shifts(_clean(spark, rows)).orderBy("station_id", "from_day").collect()
    assert [(r["station_id"], (r["from_day"] - DAY).days, (r["to_day"] - DAY).days) for r in got] == \
        [("A", 0, 119), ("B", 0, 69), ("B", 70, 119), ("C", 0, 69), ("C", 70, 119)]
    assert got[0]["share"] == pytest.approx(4 / 14) and sum(r["rides"] for r in got) == len(rows)
    assert station_demand_shifts(_clean(spark, rows[:0])).count() == 0
