"""A Type-2 history kept as a log of changes, which runs only append to.

Each run adds one row per key whose version opens, closes, or does both: the
row's columns, the run's instant ``as_of``, and the flags ``opens`` and
``closes``.  A run costs the keys that may have changed, not the history.
The version rules are those of :mod:`spokewise.operators.scd2`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.operators.keys import null_safe_differs


def log_schema(columns: T.StructType) -> T.StructType:
    """The log's columns for a table's."""
    return T.StructType([*columns.fields, T.StructField("as_of", T.TimestampNTZType()),
                         T.StructField("opens", T.BooleanType()), T.StructField("closes", T.BooleanType())])


def key_changes(log: DataFrame | None, states: DataFrame, keys: Sequence[str], tracked: Sequence[str], as_of: Column,
                returning: bool = True) -> DataFrame:
    """The log rows of one run, or of several at once.

    ``states`` has a row for every key that may have changed: the table's
    columns and ``present``, whether the key is in the run's image.  ``as_of``
    is the run's instant; for several runs it is a column of ``states``, later
    than all instants of ``log``.  With ``returning`` false, a key that any run
    has seen never opens again; keys that are absent when first seen are then
    logged too, without a flag.  Each key's states follow its rows in the log,
    so history and states are shuffled once, however many runs there are.
    """
    columns = [c for c in states.columns if c not in ("present", "as_of")]
    compared = list(tracked) if returning else []
    rows = states.select(*columns, as_of.cast("timestamp_ntz").alias("as_of"), "present", F.lit(True).alias("_new"))
    if log is not None:
        needed = dict.fromkeys([*keys, *compared])
        rows = rows.unionByName(log.select(*needed, "as_of", F.col("opens").alias("present"), F.lit(False).alias("_new")),
                                allowMissingColumns=True)
    in_order = Window.partitionBy(*keys).orderBy("as_of")
    placed = rows.select("*", F.row_number().over(in_order).alias("_nth"),
                         F.lag(F.struct("present", *compared)).over(in_order).alias("_last")).where("_new")
    seen, was_open = F.col("_nth") > 1, F.coalesce(F.col("_last.present"), F.lit(False))
    if returning:
        present = F.col("present")
    else:
        present, was_open = F.col("present") & ~seen, was_open & (F.col("_nth") == 2)
    differs = null_safe_differs([F.col(c) for c in compared], [F.col(f"_last.{c}") for c in compared])
    flagged = placed.select(*columns, "as_of", (present & (~was_open | differs)).alias("opens"),
                            (was_open & (~present | differs)).alias("closes"), seen.alias("_seen"))
    wanted = F.col("opens") | F.col("closes")
    return flagged.where(wanted if returning else wanted | ~F.col("_seen")).drop("_seen")


def open_rows(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The rows of all open versions: the last image, with the columns as each version opened."""
    ends = log.where("closes").select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("as_of").alias("_end"))
    later = F.col("_end") > F.col("as_of")
    for k in keys:
        later = later & (F.col(k) == F.col(f"_{k}"))
    return log.where("opens").join(ends, later, "left_anti").select(*columns)


def image_states(log: DataFrame, image: DataFrame, keys: Sequence[str]) -> DataFrame:
    """States for a run with a whole image: its rows, and the open keys that it lacks."""
    gone = open_rows(log, keys, keys).join(image.select(*keys), list(keys), "left_anti")
    return image.withColumn("present", F.lit(True)).unionByName(gone.withColumn("present", F.lit(False)), allowMissingColumns=True)


def versions(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The history: every version's columns with ``valid_from`` and ``valid_to`` (NULL while open)."""
    changed = log.where("opens or closes")
    ended = F.lead("as_of").over(Window.partitionBy(*keys).orderBy("as_of"))
    return (changed.withColumn("_end", ended).where("opens")
            .select(*columns, F.col("as_of").alias("valid_from"), F.col("_end").alias("valid_to")))


def count_changes(log: DataFrame) -> DataFrame:
    """One row: versions ``inserted``, ``updated`` and ``deleted``."""
    kinds = {"inserted": "opens and not closes", "updated": "opens and closes", "deleted": "closes and not opens"}
    return log.agg(*[F.count_if(F.expr(kind)).alias(name) for name, kind in kinds.items()])
