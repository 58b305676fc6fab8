"""Type-2 change history (slowly changing dimension, check strategy).

A history holds versions of rows: the row's columns as opened, plus
``valid_from`` and ``valid_to`` (NULL while open); intervals are half-open.
At each run, with an image of the source and an instant ``as_of``:

* a key in the image with no open version gets a new version from as_of;
* an open version whose tracked columns differ from the image (NULL-safe)
  is closed at as_of and a new version with the image's row opens;
* an open version whose key is absent from the image is closed at as_of;
* anything else changes nothing, even if untracked columns differ.

Closed versions never change.  Two forms are provided: ``scd2_merge`` applies
one run to a whole history (set-based: one full outer join of open versions
and the image), and ``versions_from_states`` builds the whole history at once
from a per-key sequence of states, for histories whose runs can be derived
from the data itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.keys import null_safe_differs


class InvalidImage(ValueError):
    """An image with NULL or repeated keys, or older than the history, cannot be versioned."""


def validate_image(image: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`InvalidImage` when any key is NULL or repeated (one small job)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = (image.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where((F.col("_n") > 1) | any_null).limit(1).count())
    if bad:
        raise InvalidImage(f"image has NULL or repeated keys on {list(keys)}")


def empty_history(image: DataFrame) -> DataFrame:
    """A history with the image's columns and no versions."""
    return image.limit(0).select(
        "*", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def scd2_merge(history: DataFrame, image: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               as_of: Column, validate: bool = True) -> DataFrame:
    """Apply one snapshot run to ``history`` and return the new history.

    Raises :class:`InvalidImage` when ``as_of`` is older than a change in the
    history, or when the image's keys are not valid.  The result is
    a new DataFrame; write it to a different location than the one read.
    """
    if validate:
        validate_image(image, keys)
        if not history.where(F.greatest("valid_from", "valid_to") > as_of.cast("timestamp_ntz")).isEmpty():
            raise InvalidImage("the image is older than the last change in the history")
    columns = [c for c in image.columns]
    closed = history.where(F.col("valid_to").isNotNull())
    opened = history.where(F.col("valid_to").isNull())
    o = opened.select(*[F.col(c).alias(f"_o_{c}") for c in columns], F.col("valid_from").alias("_o_from"),
                      F.lit(True).alias("_o_present"))
    n = image.select(*[F.col(c).alias(f"_n_{c}") for c in columns], F.lit(True).alias("_n_present"))
    cond = None
    for k in keys:
        c = F.col(f"_o_{k}") == F.col(f"_n_{k}")
        cond = c if cond is None else cond & c
    joined = o.join(n, cond, "full_outer").withColumn("_as_of", as_of.cast("timestamp_ntz"))
    as_of = F.col("_as_of")
    has_old = F.col("_o_present").isNotNull()
    has_new = F.col("_n_present").isNotNull()
    differs = null_safe_differs([F.col(f"_o_{c}") for c in tracked], [F.col(f"_n_{c}") for c in tracked])
    keep_old = has_old & has_new & ~differs
    close_old = has_old & (~has_new | differs)
    open_new = has_new & (~has_old | differs)

    def version(prefix: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns],
                        valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    null_ts = F.lit(None).cast("timestamp_ntz")
    candidates = F.array(
        F.when(keep_old, version("_o_", F.col("_o_from"), null_ts)),
        F.when(close_old, version("_o_", F.col("_o_from"), as_of)),
        F.when(open_new, version("_n_", as_of, null_ts)),
    )
    emitted = joined.select(F.explode(F.filter(candidates, lambda v: v.isNotNull())).alias("_v")).select("_v.*")
    return closed.select(*columns, "valid_from", "valid_to").unionByName(emitted)


def versions_from_states(states: DataFrame, keys: Sequence[str], run_order: str, as_of: str,
                         present: str, tracked: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """The full history from each key's states at the runs where it may change.

    ``states`` has one row per (key, run): ``run_order`` orders the runs,
    ``as_of`` is the run's instant, ``present`` tells whether the key is in
    that run's image and ``row_columns`` are its row there.  Runs at which a
    key's state cannot change may be left out.  A version opens where the key
    becomes present or its tracked values change, and lasts until the next
    change of any kind.  Each key's sequence is one window partition, so the
    per-key work is bounded by the number of runs that touch it.
    """
    w = Window.partitionBy(*keys).orderBy(run_order)
    prev_present = F.lag(present).over(w)
    prev_tracked = [F.lag(c).over(w) for c in tracked]
    changed_values = null_safe_differs([F.col(c) for c in tracked], prev_tracked)
    change = (F.when(prev_present.isNull(), F.col(present))
              .otherwise((F.col(present) != prev_present) | (F.col(present) & changed_values)))
    changes = states.withColumn("_change", change).where(F.col("_change"))
    versions = changes.withColumn("_next_change", F.lead(as_of).over(w)).where(F.col(present))
    return versions.select(*row_columns, F.col(as_of).alias("valid_from"), F.col("_next_change").alias("valid_to"))
