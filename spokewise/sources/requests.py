"""Request tables for the weather services: one row per site, built from weather_sites.

The tables describe what to fetch; fetching itself happens outside Spark
(no network inside tasks), and the replies land as tables of their own.
Coordinates are passed on exactly as stored, never rounded or sign-flipped,
and no credential ever appears in a column.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variables of the hourly archive, in request order, and the temperature unit.
HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,apparent_temperature,rain"
TEMPERATURE_UNIT = "fahrenheit"


def shortest_decimal(c: Column) -> Column:
    """A double as its shortest decimal text, never in exponent form."""
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    small = (F.abs(c) < F.lit(1e-3)) & (c != F.lit(0.0))
    return F.when(small, plain).otherwise(c.cast("string"))


def _date(value: datetime.date | str | Column) -> Column:
    return value.cast("date") if isinstance(value, Column) else F.lit(str(value)).cast("date")


def hourly_archive_requests(sites: DataFrame, start_date: datetime.date | str | Column,
                            end_date: datetime.date | str | Column) -> DataFrame:
    """One archive request per site for the inclusive date range."""
    return sites.select(
        "site_id", "latitude", "longitude",
        _date(start_date).alias("start_date"),
        _date(end_date).alias("end_date"),
        F.lit(HOURLY_VARIABLES).alias("variables"),
        F.lit(TEMPERATURE_UNIT).alias("temperature_unit"),
    )


def current_conditions_requests(sites: DataFrame) -> DataFrame:
    """One current-conditions request per site: the query 'lat,lon' in shortest decimal form."""
    query = F.concat(shortest_decimal(F.col("latitude")), F.lit(","), shortest_decimal(F.col("longitude")))
    return sites.select("site_id", query.alias("query"))
