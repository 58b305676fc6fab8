"""Ready-to-run jobs: each function takes a SparkSession and the folder holding the raw
tables (``rides``, ``trip_archives``, ``weather_sites``, ``hourly_payloads``,
``current_polls``, one ``NAME.parquet`` each) and returns a DataFrame.

Jobs that must write tables (histories, streams, CSV round trips, the
analytics refresh) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.plans import (
    analytics, current, demand_model, history, hourly, marts, monthly_refresh, network, nightly, rides, ridership, stations, trips, weather_gaps, weather_rides,
)
from spokewise.schemas import (
    CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA, COMFORT_SUMMARY_COLUMNS, HOURLY_WEATHER_SCHEMA, TRIP_COLUMNS,
)
from spokewise.session import scratch_path
from spokewise.sources import csv_files, requests
from spokewise.sources.tables import landing_path, read_table
from spokewise.streaming import archives as stream_archives
from spokewise.streaming import current as stream_current
from spokewise.streaming import incremental


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trips(_rides(spark, data_dir))


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_payloads")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "current_polls")


def _comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.comfort_summary(current.current_weather_upsert(_polls(spark, data_dir)))


def _read_back(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, with the columns of ``like`` in its order."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def _record_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    spark.createDataFrame(list(counts.items()), "stage string, rows long").coalesce(1).write.parquet(path)


# --- trips -----------------------------------------------------------------

def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted trip rows loaded into the clean trip table; malformed times and row counts are kept beside it."""
    root = scratch_path(spark, "clean_trips")
    counts = trips.load_clean_trips(_rides(spark, data_dir), f"{root}/table", quarantine=f"{root}/malformed_times")
    _record_counts(spark, counts, f"{root}/counts")
    return _read_back(_clean(spark, data_dir), f"{root}/table")


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end text of every extracted row, parsed and classified."""
    return trips.parse_trip_times(_rides(spark, data_dir))


def trip_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each cleaning stage."""
    return trips.trip_cleaning_funnel(_rides(spark, data_dir))


def repeated_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_ids occurring more than once among extracted rows."""
    return trips.repeated_ride_ids(_rides(spark, data_dir))


def late_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per export month and lag behind the start month."""
    return trips.late_ride_report(_rides(spark, data_dir))


def trips_within_duration_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of at most 1,500 minutes."""
    return trips.trips_within_duration_limit(_clean(spark, data_dir))


def trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five clean trips with the smallest ride_id."""
    return trips.trips_preview(_clean(spark, data_dir))


def trip_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-positive and over-limit durations per month."""
    return trips.trip_duration_anomalies(_clean(spark, data_dir))


def monthly_ride_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ridership mart, loaded and checked for missing years and months."""
    path = scratch_path(spark, "monthly_ride_summary")
    clean = _clean(spark, data_dir)
    marts.load_monthly_ride_summary(clean, path)
    return _read_back(marts.monthly_ride_summary(clean), path).orderBy("year", "month")


def monthly_ride_summary_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ridership without rides over 1,500 minutes."""
    return marts.monthly_ride_summary(_clean(spark, data_dir), max_minutes=trips.DEFAULT_MAX_MINUTES)


# --- stations and rides ----------------------------------------------------

def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station table from the clean trips: usual name, median position, observations, first and last use."""
    return stations.station_dimension(_clean(spark, data_dir))


def station_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station IDs that appear with more than one name."""
    return stations.station_identity_conflicts(_clean(spark, data_dir))


def station_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides starting and ending at each station per start month."""
    return stations.station_monthly_activity(_clean(spark, data_dir))


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return stations.station_daily_balance(_clean(spark, data_dir))


def top_start_stations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest start stations of each month."""
    return stations.top_start_stations_monthly(_clean(spark, data_dir))


def station_pair_flows_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most travelled origin-destination pairs."""
    return stations.station_pair_flows_top(_clean(spark, data_dir))


def approx_top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start stations with at least 1% of all rides, with their counts."""
    return stations.approx_top_start_stations(_clean(spark, data_dir))


def daily_ride_counts_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per day with the trailing seven-day total."""
    return rides.daily_ride_counts_rolling(_clean(spark, data_dir))


def hourly_ride_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides by weekday and hour of day, split by rider type."""
    return rides.hourly_ride_profile(_clean(spark, data_dir))


def round_trip_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rides per month that return to their start station."""
    return rides.round_trip_share_monthly(_clean(spark, data_dir))


def member_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per month and rider type."""
    return rides.member_duration_stats(_clean(spark, data_dir))


def duration_quantiles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per month."""
    return rides.duration_quantiles_monthly(_clean(spark, data_dir))


def distinct_start_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct start stations per month."""
    return rides.distinct_start_stations_approx(_clean(spark, data_dir))


# --- hourly weather --------------------------------------------------------

def hourly_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid archive reply expanded to one row per time step."""
    return hourly.hourly_payload_rows(_payloads(spark, data_dir))


def invalid_hourly_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive replies whose axis and arrays disagree, with the reason."""
    return hourly.invalid_hourly_payloads(_payloads(spark, data_dir))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather table, loaded; invalid replies and row counts are kept beside it."""
    root = scratch_path(spark, "hourly_weather")
    payloads = _payloads(spark, data_dir)
    counts = hourly.load_hourly_weather(payloads, f"{root}/table", quarantine=f"{root}/invalid_replies")
    _record_counts(spark, counts, f"{root}/counts")
    return _read_back(hourly.hourly_weather(payloads), f"{root}/table")


def hourly_weather_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather rows at each stage from replies to the table."""
    return hourly.hourly_weather_funnel(_payloads(spark, data_dir))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and UTC day: hours, temperature range and mean, rain, humidity."""
    return hourly.daily_weather_summary(hourly.hourly_weather(_payloads(spark, data_dir)))


def temperature_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean temperature, rain total and hours per location."""
    return hourly.temperature_rolling_24h(hourly.hourly_weather(_payloads(spark, data_dir)))


def hourly_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing hours in each location's hourly series."""
    return hourly.hourly_gap_report(hourly.hourly_weather(_payloads(spark, data_dir)))


# --- current weather -------------------------------------------------------

def parse_current_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current-conditions reply parsed into the reading layout."""
    return current.parse_current_replies(_polls(spark, data_dir))


def current_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-weather table, loaded: last-arriving reply per location and time; invalid replies are kept beside it."""
    root = scratch_path(spark, "current_weather")
    polls = _polls(spark, data_dir)
    current.load_current_weather(polls, f"{root}/table", quarantine=f"{root}/invalid_replies")
    return _read_back(current.current_weather_upsert(polls), f"{root}/table")


def current_weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arriving valid reading of each location."""
    return current.current_weather_latest(_polls(spark, data_dir))


def comfort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current reading with its comfort class, loaded and checked for missing dates and classes."""
    path = scratch_path(spark, "comfort_summary")
    marts.load_comfort_summary(current.current_weather_upsert(_polls(spark, data_dir)), path)
    return _read_back(_comfort(spark, data_dir), path)


def comfort_class_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per location, local day and comfort class."""
    return current.comfort_class_daily_counts(_comfort(spark, data_dir))


def current_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the current-conditions feed per location."""
    return current.current_feed_quality(_polls(spark, data_dir))


def current_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature range and largest rain per location from current readings."""
    return current.current_daily_extremes(current.current_weather_upsert(_polls(spark, data_dir)))




# --- checks, histories and the refresh --------------------------------------

def mart_not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four not-null checks of the two marts."""
    monthly = marts.monthly_ride_summary(_clean(spark, data_dir))
    comfort = _comfort(spark, data_dir)
    return analytics.mart_not_null_checks(monthly, comfort)


def unique_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks of the clean trip, hourly weather and current weather tables."""
    return analytics.unique_key_checks(_clean(spark, data_dir), hourly.hourly_weather(_payloads(spark, data_dir)),
                                       current.current_weather_upsert(_polls(spark, data_dir)))


def history_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the clean trip table, one run per export month, written as a table."""
    versions, path = history.history_trips(_rides(spark, data_dir)), scratch_path(spark, "history_trips")
    versions.write.parquet(path)
    return _read_back(versions, path)


def history_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the current-weather table, one run per reply."""
    return history.history_current_weather(_polls(spark, data_dir))


def history_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the hourly weather table, one run per fetch day."""
    return history.history_hourly_weather(_payloads(spark, data_dir))


def hourly_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table at midnight starting the last fetch day, rebuilt from its history."""
    return history.hourly_weather_as_of(_payloads(spark, data_dir))


def hourly_weather_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes made by the replies fetched on the last fetch day."""
    return history.hourly_weather_changes(_payloads(spark, data_dir))


def refresh_analytics(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Marts, checks and one history run, as of the latest arrival in the data."""
    polls = _polls(spark, data_dir)
    payloads = _payloads(spark, data_dir)
    as_of = polls.select(F.max("received_at")).scalar()
    return analytics.refresh_analytics(
        spark, _clean(spark, data_dir), hourly.hourly_weather(payloads), current.current_weather_upsert(polls),
        state_dir or scratch_path(spark, "refresh_analytics"), as_of)


def monthly_refresh_log(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The analytics refreshed once per export month: what each run changed in the three histories."""
    return monthly_refresh.monthly_refresh_log(_rides(spark, data_dir), _payloads(spark, data_dir), _polls(spark, data_dir),
                                               state_dir or scratch_path(spark, "monthly_refresh"))


# --- requests, files and archives -------------------------------------------

def hourly_archive_requests(spark: SparkSession, data_dir: str, start_date: str = "2021-10-01",
                            end_date: str = "2024-10-31") -> DataFrame:
    """One archive request per site for a range of days, both included; by default the months of the trip export plan."""
    return requests.hourly_archive_requests(read_table(spark, data_dir, "weather_sites"), start_date, end_date)


def current_conditions_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current-conditions request per weather site."""
    return requests.current_conditions_requests(read_table(spark, data_dir, "weather_sites"))


def trip_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips written as a CSV folder and read back with the declared schema."""
    path = scratch_path(spark, "trip_csv_export")
    csv_files.write_csv(_clean(spark, data_dir), path)
    return csv_files.read_csv(spark, path, CLEAN_TRIP_SCHEMA)


def hourly_weather_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather written as CSV, loaded into a typed table that replaces its contents."""
    root = scratch_path(spark, "hourly_weather_csv_export")
    csv_files.write_csv(hourly.hourly_weather(_payloads(spark, data_dir)), f"{root}/csv")
    csv_files.read_csv(spark, f"{root}/csv", HOURLY_WEATHER_SCHEMA).write.parquet(f"{root}/table")
    return spark.read.parquet(f"{root}/table")


def incremental_trip_load(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """All export months loaded one at a time; the table after the last month."""
    return incremental.incremental_trip_load(_rides(spark, data_dir),
                                             state_dir or scratch_path(spark, "incremental_trip_load"))


def _stream_dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    root = state_dir or scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_trip_archives(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The archives table streamed through the archive stream; its final clean table."""
    out, ckpt = _stream_dirs(spark, "stream_trip_archives", state_dir)
    stream_archives.stream_trip_archives(spark, landing_path(data_dir, "trip_archives"), out, ckpt)
    return stream_archives.clean_table(spark, out).select(*CLEAN_TRIP_COLUMNS)


def stream_current_weather(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The polls table streamed through the current-weather stream; its final table."""
    out, ckpt = _stream_dirs(spark, "stream_current_weather", state_dir)
    stream_current.stream_current_weather(spark, landing_path(data_dir, "current_polls"), out, ckpt)
    return stream_current.current_table(spark, out)


def stream_comfort_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The comfort summary maintained by the current-weather stream."""
    out, ckpt = _stream_dirs(spark, "stream_comfort_summary", state_dir)
    stream_current.stream_current_weather(spark, landing_path(data_dir, "current_polls"), out, ckpt)
    return stream_current.comfort_table(spark, out).select(*COMFORT_SUMMARY_COLUMNS)


# --- rides and weather -----------------------------------------------------

def rides_vs_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rides next to the archive weather of the first site (offset 0)."""
    site = weather_rides.first_site(read_table(spark, data_dir, "weather_sites"))
    return weather_rides.rides_vs_hourly_weather(_clean(spark, data_dir), hourly.hourly_weather(_payloads(spark, data_dir)), site)


def rides_by_comfort_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per comfort class of the first site's reading in force at each start."""
    site = weather_rides.first_site(read_table(spark, data_dir, "weather_sites"))
    return weather_rides.rides_by_comfort_class(_clean(spark, data_dir), _comfort(spark, data_dir), site)


def current_vs_archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far current readings are from the archive of the polled sites, per location and UTC month."""
    archive = hourly.hourly_weather(read_table(spark, data_dir, "daily_payloads"))
    return weather_rides.current_vs_archive_drift(_polls(spark, data_dir), archive)


def ride_demand_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand model for the first site's weather: predictions for train and held-out hours."""
    return demand_model.ride_demand_weather_model(rides_vs_hourly_weather(spark, data_dir))


# --- further reports --------------------------------------------------------

def station_daily_balance_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net bike flow per station and day with its trailing seven-day total."""
    return stations.station_daily_balance_rolling(_clean(spark, data_dir))


def monthly_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, temperature range and mean, rain total and rainy hours per location and month."""
    return hourly.monthly_weather_summary(hourly.hourly_weather(_payloads(spark, data_dir)))


def bikes_in_use_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's largest number of bikes out at the same time, to size the fleet."""
    return rides.bikes_in_use_peak(_clean(spark, data_dir))


def station_longest_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest time without a ride next to its usual gap, to spot closed docks."""
    return stations.station_longest_idle(_clean(spark, data_dir))


def station_flow_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations by how central they are in the flow of rides."""
    return stations.station_flow_importance(_clean(spark, data_dir))


def rain_effect_on_rides(spark: SparkSession, data_dir: str, site: str | None = None, offset_hours: int = 0) -> DataFrame:
    """How much rain changes ridership at each hour of the day."""
    return weather_rides.rain_effect_on_rides(_clean(spark, data_dir), hourly.hourly_weather(_payloads(spark, data_dir)),
                                              site, offset_hours)


def nightly_history_load(spark: SparkSession, data_dir: str, first_month: str = "202110", last_month: str = "202410",
                         state_dir: str | None = None) -> DataFrame:
    """Trips and hourly weather of a month range loaded into their tables; one row per table."""
    return nightly.nightly_history_load(read_table(spark, data_dir, "trip_archives"), _payloads(spark, data_dir),
                                        state_dir or scratch_path(spark, "nightly_tables"), first_month, last_month)


def _clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trips written once, for jobs that read them several times."""
    clean, path = _clean(spark, data_dir), scratch_path(spark, "clean_trips")
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly moves that bring bikes back from stations that filled up to stations that ran low, over the least distance."""
    clean = _clean_table(spark, data_dir)
    return network.rebalancing_plan(stations.station_daily_balance(clean), stations.station_dimension(clean))


def station_successors(spark: SparkSession, data_dir: str, metres: float = 100.0) -> DataFrame:
    """Stations that replaced a closed one at or near the same place."""
    return network.station_successors(stations.station_dimension(_clean_table(spark, data_dir)), metres)


def ridership_any_range(spark: SparkSession, data_dir: str, ranges: list | None = None, state_dir: str | None = None) -> DataFrame:
    """Ridership of the last week, month, quarter and year, or of any ranges of days, from stored daily summaries."""
    folder = state_dir or scratch_path(spark, "daily_summaries")
    ridership.store_daily_summaries(_clean(spark, data_dir), folder)
    return ridership.ridership_of_ranges(spark, folder, ranges)


def station_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station's share of all rides changed lastingly."""
    return ridership.station_demand_shifts(_clean(spark, data_dir))


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing hourly weather value estimated, with its range; the completed table is written beside."""
    complete, path = weather_gaps.complete_hourly_weather(_payloads(spark, data_dir)), scratch_path(spark, "complete_hourly_weather")
    complete.write.parquet(path)
    return weather_gaps.weather_estimates(_read_back(complete, path))
