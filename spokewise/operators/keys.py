"""Key-based relational operators: rows per key, unique keys, newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key (map-side combined, so a hot key costs one row per task)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only rows whose key occurs exactly once; every copy of a repeated key goes.

    One aggregate per key at every size: it counts the rows and takes the
    smallest value of each other column, which in a group of one row is that
    row.  Copies combine before the shuffle, so a hot key stays small.
    """
    others = [F.min(c).alias(c) for c in df.columns if c not in keys]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *others)
    return counted.where(F.col("_rows") == 1).select(*df.columns)


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is largest by ``order``.

    A single hash aggregate of ``max(struct(order..., values...))``: the
    order columns come first in the struct, so the comparison is by them;
    it combines map-side, so a hot key never gathers in one task.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_newest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in list(order) + list(values)])


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
