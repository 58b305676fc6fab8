"""Properties: histories are well formed, merges are idempotent, results ignore partitioning and zone."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise import queries
from spokewise.operators.scd2 import empty_history, scd2_merge
from spokewise.plans import history


def _well_formed(df, keys):
    open_per_key = df.where(F.col("valid_to").isNull()).groupBy(*keys).count().where("count > 1").count()
    assert open_per_key == 0
    assert df.where(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from"))).count() == 0
    w = Window.partitionBy(*keys).orderBy("valid_from")
    overlaps = (df.withColumn("_next_from", F.lead("valid_from").over(w))
                .where(F.col("_next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next_from"))))
                .count())
    assert overlaps == 0


def test_histories_are_well_formed(spark, odd):
    _well_formed(queries.history_trips(spark, odd), ["ride_id"])
    _well_formed(queries.history_current_weather(spark, odd), ["location_id", "date"])
    _well_formed(queries.history_hourly_weather(spark, odd), ["location_id", "date"])


def test_a_repeated_run_changes_nothing(spark, sf):
    image = queries.current_weather_upsert(spark, sf)
    first = scd2_merge(empty_history(image), image, ["location_id", "date"], history.CURRENT_TRACKED_COLUMNS,
                       F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    first = spark.createDataFrame(first.collect(), first.schema)
    second = scd2_merge(first, image, ["location_id", "date"], history.CURRENT_TRACKED_COLUMNS,
                        F.lit("2025-02-01 00:00:00").cast("timestamp_ntz"))
    assert sorted(map(tuple, second.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_results_ignore_partitioning_and_session_zone(spark, sf):
    names = ["monthly_ride_summary", "member_duration_stats", "history_current_weather", "temperature_rolling_24h"]

    def run():
        return {n: sorted(map(tuple, getattr(queries, n)(spark, sf).collect()), key=repr) for n in names}

    base = run()
    zone, parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    for n in names:
        if n in ("member_duration_stats", "monthly_ride_summary"):
            assert other[n] == base[n], n
        else:
            assert len(other[n]) == len(base[n]), n
            for a, b in zip(other[n], base[n]):
                assert all(x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(y)))
                           for x, y in zip(a, b)), (n, a, b)
