"""Station analytics over the clean trip table.

Each ride gives two station observations, its start and its end.  They are
produced in one scan with ``inline(array(start, end))`` instead of a union
of two scans.  Station IDs are text compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import hundredths, mean_from_hundredths
from spokewise.functions.times import micros_between
from spokewise.session import scratch_path

# Steps of the flow scores between two written tables.
STEPS_PER_JOB = 4


def station_observations(clean: DataFrame) -> DataFrame:
    """One row per (ride, end of ride): station_id, name, lat, lng, ts, is_start, year, month."""
    def side(prefix: str, ts: str, is_start: bool):
        return F.struct(
            F.col(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_station_name").alias("name"),
            F.col(f"{prefix}_lat").alias("lat"),
            F.col(f"{prefix}_lng").alias("lng"),
            F.col(ts).alias("ts"),
            F.lit(is_start).alias("is_start"),
            F.col("start_year").alias("year"),
            F.col("start_month").alias("month"),
        )
    return clean.select(F.inline(F.array(side("start", "started_at", True), side("end", "ended_at", False))))


def _top_name() -> F.Column:
    """Most frequent name, ties to the smallest by code point: min of (-count, name)."""
    return F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("name").alias("name")))["name"]


# Coordinates are counted in ranges of this many degrees, about 11 metres, to find the one with the median.
_RANGE_DEGREES = 1e-4


def _median_positions(obs: DataFrame) -> DataFrame:
    """(station_id, latitude, longitude): the lower middle value of each coordinate.

    Observations are counted per value, values per range, and only the values
    of the range that holds the median are ranked.  No buffer or task gathers
    the positions of a whole station, however many rides one dock has.
    """
    axes = F.inline(F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).alias("value")) for c in ("lat", "lng")]))
    values = (obs.select("station_id", axes).groupBy("station_id", "axis", "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col("value") / F.lit(_RANGE_DEGREES))))
    station = Window.partitionBy("station_id", "axis")
    upto = F.sum("in_range").over(station.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = (values.groupBy("station_id", "axis", "range").agg(F.sum("n").alias("in_range"))
              .select("station_id", "axis", "range", (upto - F.col("in_range")).alias("before"), upto.alias("upto"),
                      F.sum("in_range").over(station).alias("total"))
              .where((2 * F.col("upto") >= F.col("total")) & (2 * F.col("before") < F.col("total"))))
    inside = (Window.partitionBy("station_id", "axis", "range").orderBy("value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = values.join(middle, ["station_id", "axis", "range"]).withColumn("rank", F.col("before") + F.sum("n").over(inside))
    reached = ranked.where(2 * F.col("rank") >= F.col("total"))
    return reached.groupBy("station_id").agg(F.min(F.when(F.col("axis") == "lat", F.col("value"))).alias("latitude"),
                                             F.min(F.when(F.col("axis") == "lng", F.col("value"))).alias("longitude"))


def station_dimension(clean: DataFrame) -> DataFrame:
    """One row per station_id: usual name, median position, observations, first and last use.

    Ties between names go to the smallest; medians are the lower middle value.
    """
    obs = station_observations(clean)
    names = obs.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_seen"),
                                                  F.max("ts").alias("last_seen"))
    stations = names.groupBy("station_id").agg(
        _top_name().alias("name"), F.sum("n").alias("observations"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))
    return stations.join(_median_positions(obs), "station_id").select(
        "station_id", "name", "latitude", "longitude", "observations", "first_seen", "last_seen")


def station_identity_conflicts(clean: DataFrame) -> DataFrame:
    """Station IDs observed with more than one distinct name."""
    obs = station_observations(clean)
    per_name = obs.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("names"), F.sum("n").cast("long").alias("observations"),
                 _top_name().alias("top_name"))
            .where(F.col("names") > 1))


def station_monthly_activity(clean: DataFrame) -> DataFrame:
    """Rides starting and ending at each station per start month; a round trip counts in both."""
    obs = station_observations(clean)
    return (obs.groupBy("station_id", "year", "month")
            .agg(F.count_if(F.col("is_start")).alias("starts"), F.count_if(~F.col("is_start")).alias("ends")))


def station_daily_balance(clean: DataFrame) -> DataFrame:
    """Departures (by start day) and arrivals (by end day) per station and wall-clock day."""
    obs = station_observations(clean)
    return (obs.groupBy("station_id", F.to_date("ts").alias("day"))
            .agg(F.count_if(F.col("is_start")).alias("departures"),
                 F.count_if(~F.col("is_start")).alias("arrivals"))
            .withColumn("net", F.col("arrivals") - F.col("departures")))


def top_start_stations_monthly(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest start stations of each month, ties by station_id.

    The window's row_number filter is planned as a per-partition group limit
    before the shuffle, so only k candidates per month and task move.
    """
    counts = (clean.groupBy(F.col("start_year").alias("year"), F.col("start_month").alias("month"),
                            F.col("start_station_id").alias("station_id"))
              .agg(F.count(F.lit(1)).alias("starts")))
    w = Window.partitionBy("year", "month").orderBy(F.col("starts").desc(), F.col("station_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "month", F.col("rank").cast("int"), "station_id", "starts"))


def station_pair_flows_top(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k most travelled (start, end) station pairs, with their mean duration."""
    pairs = (clean.groupBy("start_station_id", "end_station_id")
             .agg(F.count(F.lit(1)).alias("rides"), F.sum(hundredths("duration")).alias("_h")))
    top = pairs.orderBy(F.col("rides").desc(), "start_station_id", "end_station_id").limit(k)
    w = Window.orderBy(F.col("rides").desc(), "start_station_id", "end_station_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "start_station_id", "end_station_id", "rides",
        mean_from_hundredths(F.col("_h"), F.col("rides")).alias("mean_duration"))


def approx_top_start_stations(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Start stations with at least ``share`` of all rides, with their start counts.

    Counts per station are exact (a map-side combined aggregate of one row
    per station); the threshold is a scalar subquery that adds them up, so
    the rides are shuffled once and nothing is joined or collected.
    """
    counts = clean.groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("starts"))
    total = counts.select(F.sum("starts")).scalar()
    return counts.where(F.col("starts") >= total * F.lit(float(share)))


def station_daily_balance_rolling(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per station and day with activity: that day's net flow and the net over the ``days`` days ending on it.

    Each day's net is sent to itself and the following days-1 days and summed
    per target day (days without activity count 0); no window runs over a
    station's whole series.
    """
    daily = station_daily_balance(clean)
    spread = daily.withColumn("_after", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    own = [F.sum(F.when(F.col("_after") == 0, F.col(c))).alias(c) for c in ("departures", "arrivals")]
    return (spread.groupBy("station_id", F.date_add("day", F.col("_after")).alias("day"))
            .agg(*own, F.sum("net").alias(f"net_{days}d"))
            .where(F.col("departures").isNotNull())
            .select("station_id", "day", "departures", "arrivals",
                    (F.col("arrivals") - F.col("departures")).alias("net"), f"net_{days}d"))


def station_longest_idle(clean: DataFrame) -> DataFrame:
    """Per station used at two instants or more: its longest time without a use, and its mean gap.

    A ride uses its start station when it starts and its end station when it
    ends.  Gaps are found within each station and day, then between its days,
    so a busy dock is spread over its days.
    """
    def gap(start: F.Column, end: F.Column) -> F.Column:
        return F.when(end.isNotNull(), F.struct((-micros_between(start, end)).alias("below"), start.alias("idle_from"),
                                                end.alias("idle_until")))

    uses = station_observations(clean).select("station_id", F.to_date("ts").alias("day"), "ts").distinct()
    following = F.lead("ts").over(Window.partitionBy("station_id", "day").orderBy("ts"))
    days = (uses.withColumn("gap", gap(F.col("ts"), following)).groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("uses"), F.min("ts").alias("first"), F.max("ts").alias("last"), F.min("gap").alias("gap")))
    next_day = F.lead("first").over(Window.partitionBy("station_id").orderBy("day"))
    totals = (days.withColumn("overnight", gap(F.col("last"), next_day)).groupBy("station_id")
              .agg(F.sum("uses").alias("uses"), micros_between(F.min("first"), F.max("last")).alias("span"),
                   F.least(F.min("gap"), F.min("overnight")).alias("longest")))
    per_hour = F.lit(3_600_000_000.0)
    return totals.where(F.col("uses") > 1).select(
        "station_id", "longest.idle_from", "longest.idle_until", (-F.col("longest.below") / per_hour).alias("idle_hours"),
        (F.col("span") / (F.col("uses") - 1) / per_hour).alias("mean_gap_hours"))


def station_flow_importance(clean: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Each station's share of a rider who keeps following the rides, and now and then starts anywhere.

    With probability ``damping`` the rider takes one of the rides that start
    at the station; otherwise, or if none starts there, any station is next.
    Scores start at the arrivals and are refined, several steps per job, until
    what later steps could still add is below ``tolerance`` of every score.
    Rides are counted per station pair once; steps read only those counts.
    """
    spark = clean.sparkSession
    path = scratch_path(spark, "station_flow_importance")
    start, end = F.col("start_station_id"), F.col("end_station_id")
    # Every station also gets a pair with itself without rides, so that none drops out of a step.
    pair = lambda a, b, n: F.struct(a.alias("a"), b.alias("b"), F.lit(n).alias("rides"))
    pairs = (clean.select(F.inline(F.array(pair(start, end, 1), pair(start, start, 0), pair(end, end, 0))))
             .groupBy("a", "b").agg(F.sum("rides").alias("rides")))
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    starts = pairs.groupBy("a").agg(F.sum("rides").alias("starts"))
    (pairs.join(starts, "a").select("a", "b", F.coalesce(F.try_divide("rides", "starts"), F.lit(0.0)).alias("share"))
     .write.parquet(f"{path}/shares"))
    shares = spark.read.parquet(f"{path}/shares")

    # Where no ride starts, any station is next, as after a fresh start: both add the same to every
    # station, so that part is set to 1 and the scores are scaled to add up to 1 at the end.
    arrivals = pairs.groupBy(F.col("b").alias("station_id")).agg(F.sum("rides").alias("rides"))
    total = arrivals.select(F.struct(F.sum("rides").alias("rides"), F.count(F.lit(1)).alias("stations"))).scalar()
    scores = arrivals.select("station_id", (1 + damping / (1 - damping) * total["stations"] * F.col("rides")
                                            / F.greatest(total["rides"], F.lit(1))).alias("score"))
    job = 0
    while True:
        for _ in range(STEPS_PER_JOB):
            moved = shares.join(scores.select(F.col("station_id").alias("a"), "score"), "a")
            step = moved.groupBy(F.col("b").alias("station_id")).agg((1 + damping * F.sum(F.col("share") * F.col("score"))).alias("score"))
            before, scores = scores, step
        scores.join(before.withColumnRenamed("score", "before"), "station_id").write.parquet(f"{path}/scores-{job}")
        scores = spark.read.parquet(f"{path}/scores-{job}")
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
        scores = scores.select("station_id", "score")
        # Each further step changes the scores by at most ``damping`` times the last change; no score is below 1.
        if change * damping / (1 - damping) <= tolerance:
            break
        job += 1
    return scores.select("station_id", (F.col("score") / scores.select(F.sum("score")).scalar()).alias("importance"))
