"""Ridership of any range of days from stored daily summaries, and lasting changes of stations' shares.

A day's summary has its ride count, the sum of durations, and two sketches
that merge: one of the start stations, one of the durations.  Its size does
not grow with the day's rides, so any range is answered from a few kilobytes
a day without reading the rides again.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import hundredths
from spokewise.sources.runs import open_runs

# Sizes of the sketches: station counts are off by about 1%, ranks of durations by about 0.3%.
STATION_SKETCH = 13
DURATION_SKETCH = 1000
DEFAULT_DAYS = (7, 28, 91, 364)
SUMMARY_SCHEMA = "day date, rides long, content decimal(38,0), hundredths long, stations binary, durations binary, run int"

# A station's share must hold for so many days to count as lasting.
LEAST_STRETCH = 28


def _with_day(clean: DataFrame) -> DataFrame:
    return clean.select(F.to_date("started_at").alias("day"), "start_station_id", "duration")


def _stored(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest summary of every day."""
    everything = open_runs(spark, state_dir).all_rows("daily_summaries", spark.createDataFrame([], SUMMARY_SCHEMA).schema)
    newest = everything.groupBy("day").agg(F.max("run").alias("run"))
    return everything.join(newest, ["day", "run"])


def store_daily_summaries(clean: DataFrame, state_dir: str) -> int:
    """Bring the summaries below ``state_dir`` up to date with the rides; returns how many days were written.

    Only days whose rides changed are summarised again.  A day that lost all
    its rides gets an empty summary.
    """
    spark, state = clean.sparkSession, open_runs(clean.sparkSession, state_dir)
    rides = _with_day(clean)
    content = F.sum(F.xxhash64("start_station_id", "duration").cast("decimal(20,0)")).cast("decimal(38,0)")
    now = rides.groupBy("day").agg(F.count("*").alias("rides"), content.alias("content"))
    held = _stored(spark, state_dir).where("rides > 0").select("day", F.col("rides").alias("_rides"), F.col("content").alias("_content"))
    compared = now.join(held, "day", "full_outer")
    same = F.col("rides").eqNullSafe(F.col("_rides")) & F.col("content").eqNullSafe(F.col("_content"))
    run = state.start()
    changed = run.write("changed_days", compared.where(~same).select("day", F.coalesce("rides", F.lit(0)).cast("long").alias("rides"), "content"))
    days = changed.count()
    if days:
        summaries = rides.join(changed.select("day"), "day", "left_semi").groupBy("day").agg(
            F.sum(hundredths("duration")).alias("hundredths"), F.hll_sketch_agg("start_station_id", F.lit(STATION_SKETCH)).alias("stations"),
            F.kll_sketch_agg_double("duration", F.lit(DURATION_SKETCH)).alias("durations"))
        run.write("daily_summaries", changed.join(summaries, "day", "left")
                  .select("day", "rides", "content", "hundredths", "stations", "durations", F.lit(run.number).alias("run")))
        run.finish()
    return days


def ridership_of_ranges(spark: SparkSession, state_dir: str, ranges: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Rides, mean and quantiles of duration, and start stations of each range of days, both ends included.

    Reads the stored summaries alone.  Default ranges are the last 7, 28, 91
    and 364 days up to the latest with a ride.  Rides and mean are exact;
    ``start_stations`` is within 5%, and the quantiles are durations that
    occur, within 1% of their rank.  A range without rides has zeros and NULLs.
    """
    summaries = _stored(spark, state_dir).where("rides > 0")
    if ranges is None:
        last = summaries.agg(F.max("day")).first()[0]
        ranges = [(last - dt.timedelta(days=n - 1), last) for n in DEFAULT_DAYS] if last else []
    asked = spark.createDataFrame(sorted(set(ranges)), "first_day date, last_day date")
    days = asked.where("first_day <= last_day").select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    merged = days.join(summaries, "day").groupBy("first_day", "last_day").agg(
        F.sum("rides").alias("_rides"), F.sum("hundredths").alias("_hundredths"), F.hll_union_agg("stations").alias("_stations"),
        F.kll_merge_agg_double("durations", F.lit(DURATION_SKETCH)).alias("_durations"))
    quantiles = [F.kll_sketch_get_quantile_double("_durations", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)]
    return asked.join(merged, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("_rides", F.lit(0)).cast("long").alias("rides"),
        (F.col("_hundredths") / 100 / F.col("_rides")).alias("mean_duration"),
        F.coalesce(F.hll_sketch_estimate("_stations"), F.lit(0)).cast("long").alias("start_stations"), *quantiles)


def best_stretches(rides: np.ndarray, totals: np.ndarray, least: int = LEAST_STRETCH) -> list[tuple[int, int]]:
    """Cut days into stretches (first, end) of at least ``least`` days, at the lowest cost.

    A stretch with R of all T rides costs 3 ln(n) - 2 R ln(R / T) over n
    days, so a cut must explain more than it costs.  Every cut is weighed, by
    dynamic programming over the last stretch.
    """
    n = len(rides)
    if n < 2 * least:
        return [(0, n)]
    own, everyone = np.r_[0, np.cumsum(rides)], np.r_[0, np.cumsum(totals)]
    lowest, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    lowest[0] = 0
    for end in range(least, n + 1):
        r, t = own[end] - own[:end - least + 1], everyone[end] - everyone[:end - least + 1]
        cost = lowest[:end - least + 1] - 2 * r * np.log(np.maximum(r, 1) / np.maximum(t, 1))
        begin[end] = int(cost.argmin())
        lowest[end] = cost[begin[end]] + 3 * math.log(n)
    out, end = [], n
    while end:
        out.append((int(begin[end]), end))
        end = int(begin[end])
    return out[::-1]


def station_demand_shifts(clean: DataFrame) -> DataFrame:
    """Stretches of days over which each start station's share of all rides held, by the best cut of its days.

    Shares leave out what changes all stations alike, such as season and
    weather.  One row per station and stretch; without a lasting change a
    station has one.
    """
    daily = clean.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("day")).agg(F.count("*").alias("rides"))
    # One number per calendar day.
    totals = clean.groupBy(F.to_date("started_at").alias("day")).agg(F.count("*").alias("rides")).toPandas()
    schema = "station_id string, from_day date, to_day date, rides long, share double"
    if totals.empty:
        return clean.sparkSession.createDataFrame([], schema)
    first, last = totals["day"].min(), totals["day"].max()
    everyone = np.zeros((last - first).days + 1, dtype=np.int64)
    everyone[[(d - first).days for d in totals["day"]]] = totals["rides"]

    def cut(station: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(len(everyone), dtype=np.int64)
        own[[(d - first).days for d in station["day"]]] = station["rides"]
        rows = []
        for begin, end in best_stretches(own, everyone):
            r, t = int(own[begin:end].sum()), int(everyone[begin:end].sum())
            rows.append((station["station_id"].iloc[0], first + dt.timedelta(days=begin), first + dt.timedelta(days=end - 1), r, r / t if t else None))
        return pd.DataFrame(rows, columns=["station_id", "from_day", "to_day", "rides", "share"])

    return daily.groupBy("station_id").applyInPandas(cut, schema)
