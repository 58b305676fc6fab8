"""Column expressions: all native Spark expressions, evaluated inside codegen."""

from spokewise.functions.values import MISSING_TOKENS, is_missing, nan_to_null
from spokewise.functions.times import (
    TRIP_TS_PATTERN, READING_TS_PATTERN, parse_trip_ts, trip_ts_status, parse_reading_ts,
    duration_minutes, epoch_seconds_to_ntz, calendar_parts, months_between_yyyymm, micros_between, epoch_micros,
)
from spokewise.functions.rounding import round2_half_even_exact, hundredths, mean_from_hundredths, \
    round_hundredths_half_away
from spokewise.functions.comfort import comfort_index

__all__ = [
    "MISSING_TOKENS", "is_missing", "nan_to_null",
    "TRIP_TS_PATTERN", "READING_TS_PATTERN", "parse_trip_ts", "trip_ts_status", "parse_reading_ts",
    "duration_minutes", "epoch_seconds_to_ntz", "calendar_parts", "months_between_yyyymm", "micros_between",
    "epoch_micros",
    "round2_half_even_exact", "hundredths", "mean_from_hundredths", "round_hundredths_half_away",
    "comfort_index",
]
