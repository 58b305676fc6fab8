"""Independent DuckDB SQL statements of what some jobs return, used to test them.

Each ``NAME.sql`` beside the job code states one result over the raw tables
(``rides``, ``hourly_payloads``, ``current_polls``, ``trip_archives``,
``weather_sites``) or over other results named in its FROM clause.
``statement(name)`` inlines those results as CTEs, so every statement runs
on the raw tables alone.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent

# Results a statement reads besides the raw tables (direct dependencies only).
DEPENDS_ON = {
    "clean_trips": ["flagged_rides"],
    "parse_trip_times": ["flagged_rides"],
    "trip_cleaning_funnel": ["flagged_rides"],
    "repeated_ride_ids": ["flagged_rides"],
    "late_ride_report": ["flagged_rides"],
    **{name: ["clean_trips"] for name in (
        "monthly_ride_summary", "monthly_ride_summary_capped", "trips_within_duration_limit",
        "trips_preview", "trip_duration_anomalies", "station_monthly_activity", "station_daily_balance",
        "station_identity_conflicts", "station_dimension", "top_start_stations_monthly",
        "station_pair_flows_top", "daily_ride_counts_rolling", "hourly_ride_profile",
        "round_trip_share_monthly", "member_duration_stats")},
    "hourly_weather": ["hourly_payload_rows"],
    "hourly_weather_funnel": ["hourly_payload_rows", "hourly_weather"],
    "daily_weather_summary": ["hourly_weather"],
    "temperature_rolling_24h": ["hourly_weather"],
    "hourly_gap_report": ["hourly_weather"],
    "current_weather_upsert": ["parse_current_replies"],
    "current_weather_latest": ["parse_current_replies"],
    "current_feed_quality": ["parse_current_replies"],
    "comfort_summary": ["current_weather_upsert"],
    "comfort_class_daily_counts": ["comfort_summary"],
    "current_daily_extremes": ["current_weather_upsert"],
    "mart_not_null_checks": ["monthly_ride_summary", "comfort_summary"],
    "unique_key_checks": ["clean_trips", "hourly_weather", "current_weather_upsert"],
    "rides_vs_hourly_weather": ["clean_trips", "hourly_weather"],
    "rides_by_comfort_class": ["clean_trips", "comfort_summary"],
    "history_current_weather": ["parse_current_replies"],
    "hourly_weather_changes": ["hourly_payload_rows", "hourly_weather"],
    "trip_csv_export": ["clean_trips"],
    "incremental_trip_load": ["clean_trips"],
    "hourly_weather_csv_export": ["hourly_weather"],
    "stream_current_weather": ["current_weather_upsert"],
    "stream_comfort_summary": ["comfort_summary"],
    "refresh_analytics": ["mart_not_null_checks"],
    "station_daily_balance_rolling": ["clean_trips"],
    "history_hourly_weather": ["hourly_payload_rows"],
    "hourly_weather_as_of": ["history_hourly_weather"],
    "monthly_weather_summary": ["hourly_weather"],
    "history_trips": ["flagged_rides"],
    "bikes_in_use_peak": ["clean_trips"],
    "station_longest_idle": ["clean_trips"],
    "rain_effect_on_rides": ["clean_trips", "hourly_weather"],
}

# Statements that are building blocks of others, not results of a job of their own.
BUILDING_BLOCKS = {"flagged_rides"}


@lru_cache(maxsize=None)
def raw_statement(name: str) -> str:
    """The text of ``NAME.sql``, without its comment lines."""
    text = (_HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _closure(name: str) -> list[str]:
    """Dependencies of ``name`` in an order where each comes after what it reads."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in DEPENDS_ON.get(n, []):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    return order


def statement(name: str) -> str:
    """``NAME.sql`` with the results it reads inlined as CTEs (self-contained over raw tables)."""
    deps = _closure(name)
    body = raw_statement(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{raw_statement(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in BUILDING_BLOCKS)
