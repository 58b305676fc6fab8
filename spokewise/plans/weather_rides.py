"""Rides related to weather: hourly demand next to the archive, rides per comfort class,
and the agreement of the current-conditions feed with the archive.

The trips are never joined row by row to a weather series: the rides are
first aggregated to hours (one row per hour), or matched to the weather
reading in force through hour buckets, so every join is an equi-join on a
fine-grained key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import hundredths, mean_from_hundredths
from spokewise.functions.times import epoch_seconds_to_ntz
from spokewise.operators.keys import newest_per_key
from spokewise.plans.current import ARRIVAL_ORDER, parse_current_replies


def hour_of(ts: Column | str) -> Column:
    """A wall-clock timestamp truncated to its hour (TIMESTAMP_NTZ kept)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def first_site(sites: DataFrame) -> Column:
    """The smallest site_id, as a scalar subquery (the default site of the site reports)."""
    return sites.select(F.min("site_id")).scalar()


def hourly_ride_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(hour_of("started_at").alias("ride_hour")).agg(F.count(F.lit(1)).alias("rides"))


def rides_vs_hourly_weather(clean: DataFrame, hourly: DataFrame, site: Column | str,
                            offset_hours: int = 0) -> DataFrame:
    """Rides per hour of the trip clock with the site's archive weather of that hour.

    ``offset_hours`` is added to UTC to get the trip system's wall clock, so
    ride hour H matches the archive row at H - offset.
    """
    s = F.lit(site) if isinstance(site, str) else site
    weather = hourly.where(F.col("location_id") == s).select(
        F.timestamp_add("HOUR", F.lit(offset_hours), F.col("date")).alias("ride_hour"),
        "temp", "humidity", "rain")
    return hourly_ride_counts(clean).join(weather, "ride_hour", "left").select(
        "ride_hour", "rides", "temp", "humidity", "rain")


def rain_effect_on_rides(clean: DataFrame, hourly: DataFrame, site: Column | str | None = None,
                         offset_hours: int = 0) -> DataFrame:
    """Per hour of the day: mean rides in dry and in rainy hours at a site, and the relative change.

    Hours with weather but no ride count as 0 rides, from the first to the
    last hour with any ride.  The site defaults to the smallest location_id.
    """
    if site is None:
        site = hourly.select(F.min("location_id")).scalar()
    s = F.lit(site) if isinstance(site, str) else site
    counts = hourly_ride_counts(clean)
    span = counts.select(F.struct(F.min("ride_hour").alias("first"), F.max("ride_hour").alias("last"))).scalar()
    weather = hourly.where(F.col("location_id") == s).select(
        F.timestamp_add("HOUR", F.lit(offset_hours), F.col("date")).alias("ride_hour"), (F.col("rain") > 0).alias("rainy"))
    hours = weather.join(counts, "ride_hour", "left").withColumn("rides", F.coalesce("rides", F.lit(0)))
    # Hours outside the span are left out while counting: the optimizer would push a filter on them into the
    # expansion of the replies, where it fails.
    inside = F.col("ride_hour").between(span["first"], span["last"])
    dry, rainy = inside & ~F.col("rainy"), inside & F.col("rainy")
    return (hours.groupBy(F.hour("ride_hour").alias("hour"))
            .agg(F.count_if(dry).alias("dry_hours"), F.count_if(rainy).alias("rainy_hours"),
                 F.avg(F.when(dry, F.col("rides"))).alias("dry_mean"), F.avg(F.when(rainy, F.col("rides"))).alias("rainy_mean"))
            .where(F.col("dry_hours") + F.col("rainy_hours") > 0)
            .withColumn("change", F.try_divide("rainy_mean", "dry_mean") - 1))


def reading_intervals(readings: DataFrame) -> DataFrame:
    """Each reading's validity [date, next date), split into the hour buckets it covers.

    The last reading of a location has no next date and no buckets: it is
    handled separately.  One location's readings are one window partition,
    bounded by that location's readings, not by rides.
    """
    w = Window.partitionBy("location_id").orderBy("date")
    with_end = readings.withColumn("_until", F.lead("date").over(w)).where(F.col("_until").isNotNull())
    hours = F.sequence(hour_of("date"), hour_of(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("_until"))),
                       F.expr("INTERVAL 1 HOUR"))
    return with_end.where(F.col("_until") > F.col("date")).select("*", F.explode(hours).alias("_hour"))


def rides_by_comfort_class(clean: DataFrame, comfort: DataFrame, site: Column | str) -> DataFrame:
    """Rides per comfort class of the site's reading in force when each ride started.

    The reading in force is the latest with date at or before started_at
    (an as-of match).  Rides are matched to the bounded reading intervals by
    an equi-join on the start hour plus a range condition; a ride no bounded
    interval holds is either at or after the last reading (whose class, a
    scalar of the small readings table, applies) or before the first reading
    (left out).  Readings fall on whole minutes, so the rides are counted per
    minute before they are matched.  The clean trips are read once.
    """
    s = F.lit(site) if isinstance(site, str) else site
    readings = comfort.where(F.col("location_id") == s).select("location_id", "date", "comfort_index")
    last = readings.select(F.max(F.struct("date", "comfort_index"))).scalar()
    intervals = reading_intervals(readings).select(
        "_hour", F.col("date").alias("_from"), "_until", F.col("comfort_index").alias("_class"))
    start = F.col("started_at")
    minute = F.make_timestamp_ntz(F.year(start), F.month(start), F.dayofmonth(start), F.hour(start), F.minute(start), F.lit(0))
    rides = (clean.groupBy(minute.alias("started_at"))
             .agg(F.count(F.lit(1)).alias("_rides"), F.sum(hundredths("duration")).alias("_h"))
             .withColumn("_hour", hour_of("started_at")))
    cond = ((rides["_hour"] == intervals["_hour"]) & (rides["started_at"] >= intervals["_from"])
            & (rides["started_at"] < intervals["_until"]))
    matched = rides.join(intervals, cond, "left").select(
        "_rides", "_h",
        F.coalesce(F.col("_class"), F.when(F.col("started_at") >= last["date"], last["comfort_index"]))
        .alias("comfort_index"))
    return (matched.where(F.col("comfort_index").isNotNull()).groupBy("comfort_index")
            .agg(F.sum("_rides").alias("rides"), F.sum("_h").alias("_h"))
            .select("comfort_index", "rides", mean_from_hundredths(F.col("_h"), F.col("rides")).alias("mean_duration")))


def current_vs_archive_drift(polls: DataFrame, hourly: DataFrame) -> DataFrame:
    """How far the current readings are from the archive, per location and UTC month.

    Readings are the current-weather table.  Their date is local, so the
    epoch second of the reply they came from places them on the archive's UTC
    hours; readings where it isn't a whole number are left out.  ``readings``
    counts them, ``matched`` those whose hour the archive has.  The biases are
    mean differences (reading minus archive) over matched readings, the gaps
    mean absolute differences; a missing value is left out of its own means.
    """
    epoch = F.get_json_object("body", "$.current.last_updated_epoch").try_cast("decimal(38,9)")
    replies = parse_current_replies(polls.withColumn("epoch", epoch), ("epoch",)).where(F.col("valid"))
    current = (newest_per_key(replies, ["location_id", "date"], ARRIVAL_ORDER, ["epoch", "temp", "humidity"])
               .where(F.col("epoch") == F.floor("epoch")))
    placed = current.withColumn("utc_hour", hour_of(epoch_seconds_to_ntz(F.col("epoch").cast("long"))))
    archive = hourly.select("location_id", F.col("date").alias("utc_hour"), F.col("temp").alias("_temp"),
                            F.col("humidity").alias("_humidity"), F.lit(True).alias("_matched"))
    means = []
    for name in ("temp", "humidity"):
        difference = F.col(name) - F.col(f"_{name}")
        means += [F.avg(difference).alias(f"{name}_bias"), F.avg(F.abs(difference)).alias(f"{name}_gap")]
    return (placed.join(archive, ["location_id", "utc_hour"], "left")
            .groupBy("location_id", F.year("utc_hour").alias("year"), F.month("utc_hour").alias("month"))
            .agg(F.count("*").alias("readings"), F.count("_matched").alias("matched"), *means))
