"""Data-quality checks: not-null and key checks, and a gate that fails a job on any failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(RuntimeError):
    """Raised by :func:`require` when a check reports failures."""


def check_not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (model, column, failures), failures = rows with NULL in it.

    A single aggregate over the table, then ``stack`` into rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _{i}" for i, c in enumerate(columns))
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) as (`column`, failures)")).select(
        F.lit(model).alias("model"), "column", F.col("failures").cast("long"))


def check_unique(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """(table_name, key_columns, rows, repeated_keys, null_keys) for a table's key.

    Rows per key value are counted with one map-side combined aggregate,
    then summarised; a hot key costs one row per task.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             "rows", "repeated_keys", "null_keys")


def with_passed(report: DataFrame) -> DataFrame:
    """Add ``passed`` (failures == 0) to a not-null report."""
    return report.withColumn("passed", F.col("failures") == 0)


def require(report: DataFrame, failure_column: str = "failures") -> list[dict]:
    """Collect a (small) check report and raise if any check failed.

    A report has one row per check, so collecting it is bounded by the
    number of checks, not by the data.
    """
    rows = [r.asDict() for r in report.collect()]
    failed = [r for r in rows if (r.get(failure_column) or 0) > 0]
    if failed:
        raise QualityCheckFailed(f"{len(failed)} check(s) failed: {failed}")
    return rows
