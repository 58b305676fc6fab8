"""Missing weather: better than a straight line on hidden hours, with honest ranges."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from spokewise.plans.hourly import newest_rows
from spokewise.plans.weather_gaps import LIMITS, complete_hourly_weather, estimate_missing, smooth, weather_estimates
from spokewise.schemas import READING_VALUE_COLUMNS
from spokewise.sources.tables import read_table
from test_history import PAYLOAD_SCHEMA, payload


def _check(values: pd.Series, limits=(-np.inf, np.inf), seed=0) -> None:
    """Hide a tenth of the known values and compare with a straight line between the nearest others."""
    hidden = values.notna() & (np.random.default_rng(seed).random(len(values)) < 0.1)
    given = values.mask(hidden)
    got = estimate_missing(given, limits).loc[hidden[hidden].index]
    line = given.interpolate(limit_direction="both")[hidden]
    truth = values[hidden]
    assert ((got["estimate"] - truth) ** 2).sum() < ((line - truth) ** 2).sum()
    assert ((got["low"] <= truth) & (truth <= got["high"])).mean() >= 0.8
    assert (got["high"] - got["low"]).mean() <= 1.5 * (values.quantile(0.95) - values.quantile(0.05))
    assert (got["low"] <= got["estimate"]).all() and (got["estimate"] <= got["high"]).all()


def test_every_measure_of_the_archive(spark, sf):
    rows = newest_rows(read_table(spark, sf, "hourly_payloads")).toPandas()
    for _, place in rows.groupby("location_id"):
        place = place.set_index("date").sort_index()
        for measure in READING_VALUE_COLUMNS:
            _check(place[measure].asfreq("h"), LIMITS.get(measure, (-np.inf, np.inf)))


@pytest.mark.parametrize("persistence", [0.6, 0.9])
def test_correlated_weather(persistence):
    rng, deviation = np.random.default_rng(3), [0.0]
    for _ in range(4999):
        deviation.append(persistence * deviation[-1] + rng.normal())
    hours = pd.date_range("2024-01-01", periods=5000, freq="h")
    _check(pd.Series(60 + 10 * np.sin(hours.hour / 24 * 2 * np.pi) + deviation + rng.normal(size=5000) * 0.5, hours))


def test_smoother_equals_the_joint_normal_distribution():
    shared, persistence, noise = 2.0, 0.8, 0.5
    known = np.array([1.0, np.nan, np.nan, -2.0, 0.5, np.nan])
    cov = shared * persistence ** np.abs(np.subtract.outer(range(6), range(6)))
    seen = np.flatnonzero(~np.isnan(known))
    weights = cov[:, seen] @ np.linalg.inv(cov[np.ix_(seen, seen)] + noise * np.eye(len(seen)))
    mean, spread = smooth(known, shared, persistence, noise)
    assert mean == pytest.approx(weights @ known[seen])
    assert spread == pytest.approx(np.diag(cov - weights @ cov[seen]))


def test_gaps_of_a_small_archive(spark):
    # Made-up replies: a NULL, a NaN, three hours never delivered, and a place without humidity.
    rows = [payload(1, "A", "2024-01-03 10:00:00", 0, [30.0, None, 32.0], rain=[0.0, float("nan"), 0.0]),
            payload(2, "A", "2024-01-03 11:00:00", 6, [36.0]), payload(3, "B", "2024-01-03 11:00:00", 0, [1.0, 2.0], humid=[None, None])]
    complete = complete_hourly_weather(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).cache()
    assert complete.where("location_id = 'A'").count() == 7 and complete.where("location_id = 'A' and temp is null").count() == 0
    assert complete.where("location_id = 'B' and humidity is null").count() == 2
    got = sorted((r["location_id"], r["measure"], r["date"].hour) for r in weather_estimates(complete).collect())
    gap = [3, 4, 5]
    assert got == sorted([("A", m, h) for m in READING_VALUE_COLUMNS for h in gap] + [("A", "temp", 1), ("A", "temp_feel", 1), ("A", "rain", 1)])
    assert complete_hourly_weather(spark.createDataFrame([], PAYLOAD_SCHEMA)).count() == 0
