"""Writing results: typed full-refresh loads and materialisation of a result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def coerce(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types, in declared order."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(df: DataFrame, schema: T.StructType, target: str,
               partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df``, coerced to ``schema``, as a new table at ``target``; return it as read back."""
    writer = coerce(df, schema).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.schema(schema).parquet(target)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Make a result available by name: 'table' (written, read back), 'view' or 'inline' (the plan itself)."""
    spark = df.sparkSession
    if kind == "table":
        if path:
            df.write.parquet(path)
            spark.read.parquet(path).createOrReplaceTempView(name)
        else:
            df.write.saveAsTable(name)
        return spark.table(name)
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "inline":
        return df
    raise ValueError(f"unknown kind {kind!r}")
