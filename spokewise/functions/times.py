"""Timestamp parsing and calendar arithmetic on wall-clock (TIMESTAMP_NTZ) values.

Parsing is strict and never raises: the text shape is checked with one
regular expression, the parts are taken by position and the calendar check
is ``try_make_timestamp_ntz``, which returns NULL for days such as
2023-02-30 or hour 25.  No session time zone is involved anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.values import MISSING_TOKENS

# Trip times: 'yyyy-MM-dd HH:mm:ss', optionally '.' and 1 to 6 fraction digits; '\z' anchors at the
# very end (Java's '$' would also accept a trailing line break).
TRIP_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Reading times of the current-conditions feed: 'yyyy-MM-dd HH:mm'.
READING_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(col: Column, pos: int, length: int) -> Column:
    return F.substring(col, pos, length).try_cast("int")


def parse_trip_ts(c: Column | str) -> Column:
    """Parse trip time text to TIMESTAMP_NTZ, keeping the fraction; NULL unless well formed.

    A value without a fraction equals the same time with '.000000'.
    """
    col = _col(c)
    fraction = F.rpad(F.substring(col, 21, 6), 6, "0")
    seconds = F.concat(F.substring(col, 18, 2), F.lit("."), fraction).try_cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(
        _part(col, 1, 4), _part(col, 6, 2), _part(col, 9, 2),
        _part(col, 12, 2), _part(col, 15, 2), seconds,
    )
    # make_timestamp rolls second 60 into the next minute; it is not a real time.
    return F.when(col.rlike(TRIP_TS_PATTERN) & (_part(col, 18, 2) < 60), made)


def trip_ts_status(c: Column | str, parsed: Column) -> Column:
    """'missing', 'ok' or 'malformed' for a trip time and its parsed value."""
    col = _col(c)
    return (F.when(col.isNull() | col.isin(MISSING_TOKENS), F.lit("missing"))
            .when(parsed.isNotNull(), F.lit("ok"))
            .otherwise(F.lit("malformed")))


def parse_reading_ts(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm' local reading time to TIMESTAMP_NTZ; NULL unless a real time."""
    col = _col(c)
    made = F.try_make_timestamp_ntz(
        _part(col, 1, 4), _part(col, 6, 2), _part(col, 9, 2),
        _part(col, 12, 2), _part(col, 15, 2), F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(col.rlike(READING_TS_PATTERN), made)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end - start in microseconds for wall-clock timestamps, with no time zone involved.

    The NTZ subtraction gives a day-to-second interval, taken as whole and
    fractional seconds.  (``timestamp_diff`` would pass both values through
    the session time zone, which shifts times in a daylight-saving gap.)
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    return micros_between(F.expr(_EPOCH_NTZ), _col(ts))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed wall-clock difference end - start in minutes, fractions kept, no zone applied."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def epoch_seconds_to_ntz(seconds: Column | str) -> Column:
    """UTC epoch seconds as a wall-clock TIMESTAMP_NTZ (the UTC wall time)."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def calendar_parts(ts: Column | str, prefix: str = "", hour: bool = False) -> dict[str, Column]:
    """year, month, day (and optionally hour) of a timestamp as INT columns."""
    col = _col(ts)
    parts = {
        f"{prefix}year": F.year(col),
        f"{prefix}month": F.month(col),
        f"{prefix}day": F.dayofmonth(col),
    }
    if hour:
        parts[f"{prefix}hour"] = F.hour(col)
    return parts


def months_between_yyyymm(start_year: Column, start_month: Column, yyyymm: Column | str) -> Column:
    """Whole calendar months from (start_year, start_month) to a 'yyyyMM' text month."""
    text = _col(yyyymm)
    target = F.substring(text, 1, 4).try_cast("int") * 12 + F.substring(text, 5, 2).try_cast("int")
    return (target - (start_year * 12 + start_month)).cast("int")
