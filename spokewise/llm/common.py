"""Helpers shared by the corpus operators: words, shared tables and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.session import scratch_path

# Words are runs of anything but the space and these ASCII controls.
OTHER_SPACES = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL.

    Replacing each control by a space first lets the split run without a
    regular expression, which is faster.
    """
    spaced = F.coalesce(text, F.lit(""))
    for control in OTHER_SPACES:
        spaced = F.replace(spaced, F.lit(control), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and everything else unchanged; empty for NULL."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: work above it is not repeated when the table is
    read again or when an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], value: str,
                  name: str) -> DataFrame:
    """Add the running total of ``value`` per key, in the order of (part, order columns).

    ``part`` must not decrease along the order.  Rows are summed per key and
    part first; only rows of one part meet in a task, so a key that holds
    much of the table is spread over its parts.  Rows that tie share the
    total that includes all of them.
    """
    group = [*keys, part]
    sums = df.groupBy(*group).agg(F.sum(value).alias("_part_sum"))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*[F.col(c).alias(f"_k_{c}") for c in group],
                         F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0)).alias("_before"))
    cond = F.lit(True)
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    inside = Window.partitionBy(*group).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.withColumn("_inside", F.sum(value).over(inside)).join(before, cond)
            .withColumn(name, F.col("_inside") + F.col("_before"))
            .drop("_inside", "_before", *[f"_k_{c}" for c in group]))


def text_key(text: Column) -> Column:
    """A 64-bit key of a text, to tell rows that share an id apart; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, listed: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents not in ``listed``, a table of (id, key) with ``text_key`` of the text; all columns stay.

    The list grows with the corpus, so it is joined by a shuffle at every size and never broadcast.  Both
    sides are sorted, so neither has to fit in memory.
    """
    return docs.join(listed.hint("merge"), _listed_as(docs, listed, id_col, text_col), "left_anti")


def _listed_as(docs: DataFrame, listed: DataFrame, id_col: str, text_col: str) -> Column:
    return docs[id_col].eqNullSafe(listed["id"]) & (text_key(docs[text_col]) == listed["key"])


def keep_one_of_each(docs: DataFrame, decided: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents decided to stay, with all their columns.

    ``decided`` has a row (id, key, kept) per document, with ``text_key`` of
    its text.  Where rows repeat both id and text, one of them stays.  Only
    the rows to remove are looked up, as they are the fewer.
    """
    listed = shared_table(decided.groupBy("id", "key").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
                          .where(~F.col("kept") | (F.col("rows") > 1)), "decisions")
    out = without(docs, listed, id_col, text_col)
    repeated = listed.where("kept")
    if repeated.isEmpty():
        return out
    again = docs.join(repeated, _listed_as(docs, repeated, id_col, text_col), "left_semi")
    return out.union(again.dropDuplicates([id_col, text_col]))
