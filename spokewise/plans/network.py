"""Jobs on the network of stations: bikes to move between them overnight, and stations that replaced others."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.transport import cheapest_moves
from spokewise.session import scratch_path

EARTH_METRES = 6_371_000.0
PLANNING_TASKS = 200


def distance_metres(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _plan_day(day: pd.DataFrame) -> pd.DataFrame:
    day = day.sort_values("station_id")
    full, low = day[day["net"] > 0], day[day["net"] < 0]
    a, b = (np.radians(side[["latitude", "longitude"]].to_numpy()) for side in (full, low))
    chord = (np.sin((a[:, None, 0] - b[None, :, 0]) / 2) ** 2
             + np.cos(a[:, None, 0]) * np.cos(b[None, :, 0]) * np.sin((a[:, None, 1] - b[None, :, 1]) / 2) ** 2)
    moved = cheapest_moves(full["net"].to_numpy(), -low["net"].to_numpy(), 2 * EARTH_METRES * np.arcsin(np.sqrt(np.minimum(chord, 1))))
    giving, taking = np.nonzero(moved)
    return pd.DataFrame({"day": day["day"].iloc[0], "from_station_id": full["station_id"].to_numpy()[giving],
                         "to_station_id": low["station_id"].to_numpy()[taking], "bikes": moved[giving, taking]})


def rebalancing_plan(balance: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes to move between stations after each day, from those that filled up to those that ran low.

    ``balance`` has a row per station and day with ``net``, ``stations`` the
    positions.  A day moves as many bikes as the smaller of what its stations
    have too many and too few, over the least total distance.  Each day is
    planned on its own, from one row per station.  Days on which no station
    gained or none lost bikes have no rows.
    """
    uneven = balance.where("net <> 0").select("day", "station_id", "net")
    placed = uneven.join(stations.select("station_id", "latitude", "longitude"), "station_id")
    # A day is a few rows but much work: a fixed number of tasks keeps adaptive execution from putting most days into one.
    return placed.repartition(PLANNING_TASKS, "day").groupBy("day").applyInPandas(_plan_day, "day date, from_station_id string, to_station_id string, bikes long")


def _cells(latitude: Column, longitude: Column, metres: float) -> list[Column]:
    """The cube of a grid through the globe in which a position lies; near positions lie in neighbouring cubes."""
    lat, lng = F.radians(latitude), F.radians(longitude)
    return [F.floor(EARTH_METRES / metres * axis) for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def station_successors(stations: DataFrame, metres: float = 100.0) -> DataFrame:
    """Stations that opened after another had closed, at most ``metres`` from it, each with one predecessor at most.

    Pairs are taken from the nearest on; a pair goes if a nearer one has its
    old or its new station.  Every round keeps the pairs that are nearest for
    both their stations and drops what these rule out, which gives the same
    result as going through all pairs in order.
    """
    spark = stations.sparkSession
    cells = F.struct(*[c.alias(f"c{k}") for k, c in enumerate(_cells(F.col("latitude"), F.col("longitude"), metres))])
    placed = stations.select("station_id", "latitude", "longitude", "first_seen", "last_seen", cells.alias("cell"))
    around = [F.struct(*[(F.col(f"cell.c{k}") + step).alias(f"c{k}") for k, step in enumerate(steps)])
              for steps in product((-1, 0, 1), repeat=3)]
    old = placed.select(F.col("station_id").alias("old_station_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"),
                        F.col("last_seen").alias("closed_at"), F.explode(F.array(*around)).alias("cell"))
    new = placed.select(F.col("station_id").alias("new_station_id"), "latitude", "longitude", F.col("first_seen").alias("opened_at"), "cell")
    pairs = (old.join(new, "cell").where("opened_at > closed_at")
             .withColumn("distance_m", distance_metres(F.col("_lat"), F.col("_lng"), F.col("latitude"), F.col("longitude")))
             .where(F.col("distance_m") <= metres).select("old_station_id", "new_station_id", "distance_m", "closed_at", "opened_at"))

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "successors")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    order = F.struct("distance_m", "old_station_id", "new_station_id")
    left, kept = stored(pairs), []
    while True:
        first = [left.groupBy(side).agg(F.min(order).alias(f"_first_{side}")) for side in ("old_station_id", "new_station_id")]
        ranked = left.join(first[0], "old_station_id").join(first[1], "new_station_id")
        chosen = stored(ranked.where((F.col("_first_old_station_id") == order) & (F.col("_first_new_station_id") == order)).select(*pairs.columns))
        kept.append(chosen)
        if chosen.isEmpty():
            break
        left = stored(left.join(chosen.select("old_station_id"), "old_station_id", "left_anti")
                      .join(chosen.select("new_station_id"), "new_station_id", "left_anti"))
    out = kept[0]
    for more in kept[1:]:
        out = out.union(more)
    return out
