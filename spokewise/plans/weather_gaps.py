"""The hourly weather made complete: every missing value estimated, with a range that shows how sure that is.

A value is taken apart into the usual one for its hour of day and month, a
slow deviation that neighbouring hours share, and noise.  How much of the
spread is shared, and how fast it fades, follows from how alike values one
and two hours apart are.  A Kalman filter forward and a smoother backward
then estimate the shared part in every hour from all known ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.hourly import newest_rows
from spokewise.schemas import READING_VALUE_COLUMNS

# Limits of what a measure can be.
LIMITS = {"rain": (0.0, np.inf), "humidity": (0.0, 100.0)}
# The range leaves out so much on either side.
TAIL = 0.05
COURSE_VALUES = 60

_COMPLETE_SCHEMA = ("location_id string, date timestamp_ntz, " + ", ".join(f"{c} double" for c in READING_VALUE_COLUMNS)
                    + ", estimates array<struct<measure: string, estimate: double, low: double, high: double>>")


def usual_values(values: pd.Series) -> pd.Series:
    """What is usual for each hour: its time of day's mean, moved by its month's, and in part the month's own daily course.

    That course is known from some thirty days only, so it counts by its
    number of values against ``COURSE_VALUES``.
    """
    hour, month = values.index.hour, values.index.to_period("M")
    daily = values.groupby(hour).transform("mean").fillna(values.mean())
    usual = daily + (values - daily).groupby(month).transform("mean").fillna(0.0)
    course = (values - usual).groupby([month, hour])
    known = course.transform("count")
    return usual + course.transform("mean").fillna(0.0) * known / (known + COURSE_VALUES)


def _shared_spread(rest: np.ndarray) -> tuple[float, float, float]:
    """Variance of the shared part, its persistence per hour, and variance of the noise."""
    def alike(apart: int) -> float:
        products = rest[apart:] * rest[:len(rest) - apart]
        return float(np.nanmean(products)) if np.isfinite(products).any() else 0.0
    whole = float(np.nanmean(rest**2))
    one, two = alike(1), alike(2)
    if whole <= 0 or one <= 0:
        return 0.0, 0.0, whole
    persistence = min(max(two / one, 0.05), 0.995)
    shared = min(one / persistence, 0.999 * whole)
    return shared, persistence, whole - shared


def smooth(rest: np.ndarray, shared: float, persistence: float, noise: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of the shared part in every hour, given all known values."""
    n, fresh = len(rest), shared * (1 - persistence**2)
    mean, spread, ahead_mean, ahead_spread = np.zeros((4, n))
    m, v = 0.0, shared
    for k, known in enumerate(rest.tolist()):
        if k:
            m, v = persistence * m, persistence**2 * v + fresh
        ahead_mean[k], ahead_spread[k] = m, v
        if known == known:  # not missing
            gain = v / (v + noise)
            m, v = m + gain * (known - m), (1 - gain) * v
        mean[k], spread[k] = m, v
    for k in range(n - 2, -1, -1):
        back = spread[k] * persistence / ahead_spread[k + 1]
        mean[k] += back * (mean[k + 1] - ahead_mean[k + 1])
        spread[k] += back**2 * (spread[k + 1] - ahead_spread[k + 1])
    return mean, spread


def estimate_missing(values: pd.Series, limits: tuple[float, float] = (-np.inf, np.inf)) -> pd.DataFrame:
    """``estimate``, ``low`` and ``high`` for each missing hour of a measure, indexed by hour; none if all are missing."""
    missing = values.isna()
    if missing.all() or not missing.any():
        return pd.DataFrame({"estimate": [], "low": [], "high": []}, index=values.index[:0], dtype=float)
    usual = usual_values(values)
    rest = (values - usual).to_numpy()
    shared, persistence, noise = _shared_spread(rest)
    mean, spread = smooth(rest, shared, persistence, noise) if shared else (np.zeros(len(rest)), np.zeros(len(rest)))
    # The deviations' own tails, narrowed as far as the neighbours tell; so skewed measures get skewed ranges.
    low, high = np.nanquantile(rest, [TAIL, 1 - TAIL])
    narrowed = np.sqrt((spread + noise) / max(shared + noise, 1e-12))
    middle = (usual + mean).clip(*limits)
    out = pd.DataFrame({"estimate": middle, "low": (middle + narrowed * min(low, 0.0)).clip(*limits),
                        "high": (middle + narrowed * max(high, 0.0)).clip(*limits)})
    return out[missing]


def _complete_location(rows: pd.DataFrame) -> pd.DataFrame:
    known = rows.set_index("date").sort_index()
    hours = known.reindex(pd.date_range(known.index[0], known.index[-1], freq="h"))
    found: dict[pd.Timestamp, list[dict]] = {}
    out = hours[READING_VALUE_COLUMNS].copy()
    for measure in READING_VALUE_COLUMNS:
        estimates = estimate_missing(hours[measure], LIMITS.get(measure, (-np.inf, np.inf)))
        out.loc[estimates.index, measure] = estimates["estimate"]
        for at, estimate, low, high in estimates.itertuples():
            found.setdefault(at, []).append({"measure": measure, "estimate": estimate, "low": low, "high": high})
    out.insert(0, "location_id", rows["location_id"].iloc[0])
    out.insert(1, "date", out.index)
    return out.assign(estimates=[found.get(at, []) for at in out.index])


def complete_hourly_weather(payloads: DataFrame) -> DataFrame:
    """One row per location and hour from its first to its last, without gaps.

    ``estimates`` lists the measures of the row that are estimated, each with
    its range; it is empty where all four were delivered.  A measure that a
    location never reports stays NULL.  A location is one group of at most
    one row per hour.
    """
    newest = newest_rows(payloads).select("location_id", "date", *READING_VALUE_COLUMNS)
    return newest.groupBy("location_id").applyInPandas(_complete_location, _COMPLETE_SCHEMA)


def weather_estimates(complete: DataFrame) -> DataFrame:
    """One row per estimated value of the completed table."""
    return complete.select("location_id", "date", F.inline("estimates"))
