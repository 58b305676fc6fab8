"""Order-dependent values (previous row, next row, running maximum) computed in buckets.

A window over a whole key (say, one location's replies in arrival order)
puts all of that key's rows in one task.  These operators window each
(key, bucket) instead, where the bucket is a coarse order value such as the
arrival day, and carry the value across bucket boundaries through a small
per-bucket table (one row per key and bucket) with its own window.  The
result equals the whole-key window, and a hot key is split into as many
tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _packed(order: Sequence[str], columns: Sequence[str]):
    """struct(order..., columns...) with distinct field names, compared by the order fields first."""
    return F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                    *[F.col(c).alias(f"_v_{c}") for c in columns])


def _with_bucket(df: DataFrame, bucket) -> tuple[DataFrame, str]:
    if isinstance(bucket, str):
        return df, bucket
    return df.withColumn("_bucket", bucket), "_bucket"


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket, columns: Sequence[str],
                      prefix: str = "_prev_") -> DataFrame:
    """Add ``prefix + c`` (the previous row's c, by ``order`` within ``keys``) and ``_has_prev``.

    ``bucket`` (a column name or expression) must not decrease along ``order``.
    """
    base, b = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inner = base.withColumns({
        **{f"{prefix}{c}": F.lag(c).over(w) for c in columns},
        "_first_in_bucket": F.row_number().over(w) == 1,
    })
    last = base.groupBy(*keys, b).agg(F.max(_packed(order, columns)).alias("_last"))
    carry = last.select(*keys, b, F.lag("_last").over(Window.partitionBy(*keys).orderBy(b)).alias("_carry"))
    joined = inner.join(carry, [*keys, b])
    first = F.col("_first_in_bucket")
    out = joined.select(
        *base.columns,
        *[F.when(first, F.col("_carry")[f"_v_{c}"]).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
          for c in columns],
        (~first | F.col("_carry").isNotNull()).alias("_has_prev"),
    )
    return out if isinstance(bucket, str) else out.drop(b)


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket, column: str,
                  name: str) -> DataFrame:
    """Add ``name``: the next row's ``column`` by ``order`` within ``keys`` (NULL for the last)."""
    base, b = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inner = base.withColumns({
        "_lead": F.lead(column).over(w),
        "_last_in_bucket": F.row_number().over(Window.partitionBy(*keys, b).orderBy(
            *[F.col(c).desc() for c in order])) == 1,
    })
    first = base.groupBy(*keys, b).agg(F.min(_packed(order, [column])).alias("_first"))
    carry = first.select(*keys, b, F.lead("_first").over(Window.partitionBy(*keys).orderBy(b)).alias("_carry"))
    joined = inner.join(carry, [*keys, b])
    out = joined.select(
        *base.columns,
        F.when(F.col("_last_in_bucket"), F.col("_carry")[f"_v_{column}"]).otherwise(F.col("_lead")).alias(name),
    )
    return out if isinstance(bucket, str) else out.drop(b)


def prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly before each row within ``keys``."""
    base, b = _with_bucket(df, bucket)
    before = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.withColumn("_inner_max", F.max(value).over(before))
    per_bucket = base.groupBy(*keys, b).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, b, F.max("_bucket_max").over(earlier).alias("_carry"))
    joined = inner.join(carry, [*keys, b])
    out = joined.select(*base.columns, F.greatest("_inner_max", "_carry").alias(name))
    return out if isinstance(bucket, str) else out.drop(b)
