"""The two marts: monthly ridership and the comfort class of each current reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import comfort_index, hundredths, round_hundredths_half_away
from spokewise.schemas import COMFORT_SUMMARY_COLUMNS, CURRENT_WEATHER_COLUMNS

# Category values counted by the monthly summary, matched exactly (case and spaces matter).
RIDER_TYPES = {"member_rides": "member", "casual_rides": "casual"}
BIKE_TYPES = {"electric_bike_rides": "electric_bike", "docked_bike_rides": "docked_bike",
              "classic_bike_rides": "classic_bike"}


def monthly_ride_summary(clean: DataFrame, max_minutes: float | None = None) -> DataFrame:
    """One row per start month with rides: totals by rider and bike type, mean duration.

    With ``max_minutes`` rides longer than it are left out first (no lower
    bound).  The mean is rounded to 2 places, halves away from zero, from the
    exact sum of whole hundredths, so it does not depend on partitioning.
    One hash aggregate with partial aggregation; the sort is over one row
    per month.
    """
    trips = clean if max_minutes is None else clean.where(F.col("duration") <= F.lit(float(max_minutes)))
    counts = {name: F.count_if(F.col("member_casual") == value).alias(name) for name, value in RIDER_TYPES.items()}
    counts.update({name: F.count_if(F.col("rideable_type") == value).alias(name) for name, value in BIKE_TYPES.items()})
    agg = trips.groupBy(F.col("start_year").alias("year"), F.col("start_month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_rides"),
        *counts.values(),
        F.sum(hundredths("duration")).alias("_hundredths"),
    )
    return (agg.select(
        "year", "month", "total_rides", *counts.keys(),
        round_hundredths_half_away(F.col("_hundredths"), F.col("total_rides")).alias("average_duration"))
        .orderBy("year", "month"))


def comfort_summary(current: DataFrame) -> DataFrame:
    """Every current-weather row with its comfort class."""
    return current.select(*CURRENT_WEATHER_COLUMNS, comfort_index().alias("comfort_index")) \
        .select(*COMFORT_SUMMARY_COLUMNS)


def load_monthly_ride_summary(clean: DataFrame, target: str, max_minutes: float | None = None) -> list[dict]:
    """Full refresh of the monthly summary at ``target``, then its not-null checks on year and month.

    Raises :class:`~spokewise.operators.quality.QualityCheckFailed` when a check fails
    (the table is already written, as a report of what was loaded).
    """
    from spokewise.operators.quality import check_not_null, require

    monthly_ride_summary(clean, max_minutes).write.parquet(target)
    written = clean.sparkSession.read.parquet(target)
    return require(check_not_null(written, "monthly_ride_summary", ["year", "month"]))


def load_comfort_summary(current: DataFrame, target: str) -> list[dict]:
    """Full refresh of the comfort summary at ``target``, then its checks on date and comfort_index."""
    from spokewise.operators.quality import check_not_null, require

    comfort_summary(current).write.parquet(target)
    written = current.sparkSession.read.parquet(target)
    return require(check_not_null(written, "comfort_summary", ["date", "comfort_index"]))
