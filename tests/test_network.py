"""Moves between stations against an exact optimum, and successors on hand-placed stations."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.operators.transport import cheapest_moves
from spokewise.plans.network import rebalancing_plan, station_successors


def _lowest_cost(have, need, cost) -> float:
    """By trying every way to pair single units."""
    giving, taking = np.repeat(np.arange(len(have)), have), np.repeat(np.arange(len(need)), need)
    if len(giving) > len(taking):
        giving, taking, cost = taking, giving, cost.T
    return min((sum(cost[a, b] for a, b in zip(giving, order)) for order in permutations(taking, len(giving))), default=0.0)


@pytest.mark.parametrize("seed", range(60))
def test_moves_cost_least(seed):
    rng = np.random.default_rng(seed)
    have, need = (rng.multinomial(rng.integers(1, 8), np.ones(k) / k) for k in rng.integers(1, 5, 2))
    cost = rng.integers(0, 20, (len(have), len(need))) * rng.choice([1.0, 0.37])
    moved = cheapest_moves(have, need, cost)
    assert (moved >= 0).all() and (moved.sum(axis=1) <= have).all() and (moved.sum(axis=0) <= need).all()
    assert moved.sum() == min(have.sum(), need.sum())
    assert (moved * cost).sum() == pytest.approx(_lowest_cost(have, need, cost))


def test_many_places_with_large_amounts():
    # Made-up amounts: 300 places on each side, with up to a million each.
    rng = np.random.default_rng(3)
    have, need = rng.integers(1, 1_000_000, (2, 300))
    cost = rng.random((300, 300))
    moved = cheapest_moves(have, need, cost)
    assert moved.sum() == min(have.sum(), need.sum()) and (moved > 0).sum() < 600
    assert (moved.sum(axis=1) <= have).all() and (moved.sum(axis=0) <= need).all()


def test_days_are_spread_over_tasks(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(40)]
    stations = spark.createDataFrame([("A", 40.0, -74.0), ("B", 40.1, -74.0)], "station_id string, latitude double, longitude double")
    balance = spark.createDataFrame([row for d in days for row in ((d, "A", 1), (d, "B", -1))], "day date, station_id string, net long")
    tasks = rebalancing_plan(balance, stations).groupBy(F.spark_partition_id()).count()
    assert tasks.count() > 20


def test_days_are_planned_separately(spark):
    stations = spark.createDataFrame([("A", 40.0, -74.0), ("B", 40.1, -74.0), ("C", 40.2, -74.0)], "station_id string, latitude double, longitude double")
    one, two, three = (dt.date(2024, 1, d) for d in (1, 2, 3))
    balance = spark.createDataFrame([(one, "A", 2), (one, "B", -1), (one, "C", -2), (two, "C", 3), (two, "B", -1), (two, "A", 0), (three, "A", 4)],
                                    "day date, station_id string, net long")
    plan = sorted(map(tuple, rebalancing_plan(balance, stations).collect()))
    assert plan == [(one, "A", "B", 1), (one, "A", "C", 1), (two, "C", "B", 1)]


def test_each_station_has_one_successor_at_most(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    metre = 1 / 111_194.93  # degrees of latitude
    rows = [("A", 0.0, day(1), day(5)), ("B", 30 * metre, day(6), day(20)),  # B follows A
            ("C", 50 * metre, day(7), day(20)),  # nearer to D than A is
            ("D", 80 * metre, day(1), day(3)),
            ("E", 95 * metre, day(5), day(20)),  # 15 m from D: nearer than C
            ("F", 500 * metre, day(1), day(9)), ("G", 500 * metre, day(9), day(20)),  # in use at the same instant
            ("H", 601 * metre, day(10), day(20)),  # too far from F
            ("I", 30 * metre, day(21), day(25))]  # follows B at the same place: a chain
    stations = spark.createDataFrame([(i, 40 + lat, -74.0, a, b) for i, lat, a, b in rows],
                                     "station_id string, latitude double, longitude double, first_seen timestamp_ntz, last_seen timestamp_ntz")
    got = {(r["old_station_id"], r["new_station_id"]): r["distance_m"] for r in station_successors(stations).collect()}
    assert got == {("A", "B"): pytest.approx(30, abs=0.01), ("D", "E"): pytest.approx(15, abs=0.01), ("B", "I"): pytest.approx(0, abs=0.01)}
    assert station_successors(stations.limit(0)).count() == 0
