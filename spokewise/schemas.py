"""Declared schemas and column lists of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of an extracted trip row, in the standard export order.
TRIP_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]
TRIP_TEXT_COLUMNS = [c for c in TRIP_COLUMNS if c not in ("start_lat", "start_lng", "end_lat", "end_lng")]
TRIP_COORD_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]

RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in TRIP_COORD_COLUMNS else T.StringType()) for c in TRIP_COLUMNS]
)

CLEAN_TRIP_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("start_month", T.IntegerType()),
    T.StructField("start_day", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
])
CLEAN_TRIP_COLUMNS = [f.name for f in CLEAN_TRIP_SCHEMA.fields]

# Tracked columns of the trip history: a change in any of them opens a new version.
TRIP_TRACKED_COLUMNS = ["rideable_type", "started_at", "ended_at", "start_station_name", "end_station_name"]

READING_VALUE_COLUMNS = ["temp", "temp_feel", "humidity", "rain"]

CURRENT_WEATHER_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("temp_feel", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("rain", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])
CURRENT_WEATHER_COLUMNS = [f.name for f in CURRENT_WEATHER_SCHEMA.fields]

HOURLY_WEATHER_SCHEMA = T.StructType(
    CURRENT_WEATHER_SCHEMA.fields
    + [T.StructField("day_temp_max", T.DoubleType()), T.StructField("day_temp_min", T.DoubleType())]
)
HOURLY_WEATHER_COLUMNS = [f.name for f in HOURLY_WEATHER_SCHEMA.fields]

COMFORT_SUMMARY_COLUMNS = CURRENT_WEATHER_COLUMNS + ["comfort_index"]

MONTHLY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("total_rides", T.LongType()),
    T.StructField("member_rides", T.LongType()),
    T.StructField("casual_rides", T.LongType()),
    T.StructField("electric_bike_rides", T.LongType()),
    T.StructField("docked_bike_rides", T.LongType()),
    T.StructField("classic_bike_rides", T.LongType()),
    T.StructField("average_duration", T.DoubleType()),
])

# The fields of a current-conditions reply that the jobs read; others are ignored.
CURRENT_REPLY_SCHEMA = T.StructType([
    T.StructField("location", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tz_id", T.StringType()),
    ])),
    T.StructField("current", T.StructType([
        T.StructField("last_updated", T.StringType()),
        T.StructField("temp_f", T.DoubleType()),
        T.StructField("feelslike_f", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("precip_mm", T.DoubleType()),
    ])),
])

HISTORY_COLUMNS = ["valid_from", "valid_to"]
