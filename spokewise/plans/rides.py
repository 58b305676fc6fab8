"""Ride analytics over the clean trip table: calendars, rider mix and duration statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import hundredths, mean_from_hundredths


def _month_keys():
    return F.col("start_year").alias("year"), F.col("start_month").alias("month")


def daily_ride_counts_rolling(clean: DataFrame, days: int = 7) -> DataFrame:
    """Rides per wall-clock day and the total over the ``days`` days ending on it.

    Each day's count is sent to itself and the following days-1 days, then
    summed per target day: a distributed trailing sum with no window over
    the whole series, and days without rides count 0.  The day's own count
    comes from the same sum.
    """
    daily = clean.groupBy(F.to_date("started_at").alias("ride_date")).agg(F.count(F.lit(1)).alias("rides"))
    spread = daily.select("rides", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_after"), "ride_date")
    return (spread.groupBy(F.date_add("ride_date", F.col("_after")).alias("ride_date"))
            .agg(F.sum(F.when(F.col("_after") == 0, F.col("rides"))).alias("_own"),
                 F.sum("rides").alias(f"rides_{days}d"))
            .where(F.col("_own").isNotNull())
            .select("ride_date", F.col("_own").alias("rides"), f"rides_{days}d"))


def hourly_ride_profile(clean: DataFrame) -> DataFrame:
    """Rides by ISO weekday (1 = Monday) and hour of the start, split by rider type."""
    return (clean.groupBy((F.weekday("started_at") + 1).cast("int").alias("weekday"),
                          F.hour("started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(F.col("member_casual") == "member").alias("member_rides"),
                 F.count_if(F.col("member_casual") == "casual").alias("casual_rides")))


def round_trip_share_monthly(clean: DataFrame) -> DataFrame:
    """Per start month: rides, rides returning to their start station, and their share."""
    return (clean.groupBy(*_month_keys())
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("rides")))


def member_duration_stats(clean: DataFrame) -> DataFrame:
    """Duration statistics per start month and rider type (value kept byte for byte)."""
    return (clean.groupBy(*_month_keys(), "member_casual")
            .agg(F.count(F.lit(1)).alias("rides"), F.sum(hundredths("duration")).alias("_h"),
                 F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))
            .select("year", "month", "member_casual", "rides",
                    mean_from_hundredths(F.col("_h"), F.col("rides")).alias("mean_duration"),
                    "min_duration", "max_duration"))


def duration_quantiles_monthly(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of duration per start month, and the exact ride count.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries map-side; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy(*_month_keys())
            .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
            .select("year", "month", "rides", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def distinct_start_stations_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct start stations per month, and the exact ride count."""
    return (clean.groupBy(*_month_keys())
            .agg(F.approx_count_distinct("start_station_id", rsd).cast("long").alias("stations"),
                 F.count(F.lit(1)).alias("rides")))


def bikes_in_use_peak(clean: DataFrame) -> DataFrame:
    """Per day: the most rides under way at one instant, and the earliest instant with that many.

    A ride is under way from its start (inclusive) to its end (exclusive);
    rides that do not end after they start are left out.  Starts and ends are
    running sums within each hour; an hour's peak then only needs the rides
    carried into it, a running sum over one row per hour of the calendar.
    """
    event = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("ended_at")))
    first_day = F.to_date("started_at")
    # A midnight during a ride changes nothing, but gives its day an instant to look at.
    midnights = F.when(last_day > first_day, F.transform(
        F.sequence(F.date_add(first_day, 1), last_day),
        lambda day: F.struct(day.cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))))
    both = F.array(event("started_at", 1), event("ended_at", -1))
    events = clean.where(F.col("ended_at") > F.col("started_at")).select(
        F.inline(F.concat(both, F.coalesce(midnights, F.slice(both, 1, 0)))))
    hour = [F.to_date("at").alias("day"), F.hour("at").alias("hour")]
    changes = events.groupBy(*hour, "at").agg(F.sum("change").alias("change"))
    within = Window.partitionBy("day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (changes.withColumn("level", F.sum("change").over(within)).groupBy("day", "hour")
             .agg(F.sum("change").alias("change"), F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("top")))
    earlier = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (hours.select("day", F.struct((F.col("top.below") - carried).alias("below"), F.col("top.at").alias("at")).alias("top"))
            .groupBy("day").agg(F.min("top").alias("top"))
            .select("day", (-F.col("top.below")).alias("peak"), F.col("top.at").alias("peak_at"))
            .where(F.col("peak") > 0))
