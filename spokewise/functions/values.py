"""Missing-value rules shared by every cleaning step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing, in addition to NULL: the tokens a CSV
# export writes for "no value" (the usual pandas missing-value markers).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]


def is_missing(c: Column | str, numeric: bool = False) -> Column:
    """True when a value is missing: NULL, NaN for numbers, a missing token for text."""
    col = F.col(c) if isinstance(c, str) else c
    if numeric:
        return col.isNull() | F.isnan(col)
    return col.isNull() | col.isin(MISSING_TOKENS)


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into NULL, so that comparisons and max/min ignore it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))
