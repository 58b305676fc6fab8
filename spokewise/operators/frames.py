"""Small whole-frame operators: complete-case and timestamp filters, union of batches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions import is_missing


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None, tokens: bool = True) -> DataFrame:
    """Drop rows with a missing value in ``subset`` (default: all columns).

    Missing is NULL, NaN for floating columns and, with ``tokens``, a missing
    token for text columns.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(False)
    for c in subset or df.columns:
        numeric = isinstance(types[c], (T.DoubleType, T.FloatType))
        if isinstance(types[c], T.StringType) and tokens:
            cond = cond | is_missing(c)
        elif numeric:
            cond = cond | is_missing(c, numeric=True)
        else:
            cond = cond | F.col(c).isNull()
    return df.where(~cond)


def require_timestamp(df: DataFrame, column: str = "date") -> DataFrame:
    """Keep rows whose timestamp is present."""
    return df.where(F.col(column).isNotNull())


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; columns absent from a batch become NULL; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
