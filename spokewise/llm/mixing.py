"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, gone through up
to ``max_passes`` times.  A document's virtual finish time is the words its
source has handed out once it is done, divided by the source's target.
Sorted by that time, all sources advance at the pace of their targets;
cutting the order at the total budget gives the mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.common import running_total, shared_table, words

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
# The shuffled order of a source, and the range of finish times, are cut into 2**ORDER_BITS parts.
ORDER_BITS = 12


def _shuffled(id_col: str, text_col: str) -> Column:
    """Place of a document in its source's shuffled order; repeated rows share one."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mix"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """(id, source, size, place) per document: its words and its place in the shuffled order."""
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.size(words(F.col(text_col))).cast("long").alias("size"),
                       _shuffled(id_col, text_col).alias("place"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, budget_share: float = 1.5,
                   max_passes: int = 2) -> DataFrame:
    """(source, source_size, target) per source.

    Sources in code point order, NULL last, take the weights in turn and
    share ``budget_share`` of all words by weight.  No target is above
    ``max_passes`` times the source's size; what is over goes to the other
    sources by weight.  With the sources ordered by limit per weight, those
    that reach their limit come first, so one pass of running sums finds the
    common level of the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    limited = weighed.withColumn("limit", F.col("source_size") * F.lit(float(max_passes)))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) * F.lit(float(budget_share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = limited.withColumn("level", level)
    # Past the first source that stays below its limit, the levels only fall.
    within = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return (levels.withColumn("common", within)
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_cuts(sizes: DataFrame, targets: DataFrame, max_passes: int = 2) -> DataFrame:
    """How far the mix goes through each source: the last ``place`` taken in each pass.

    Returns the columns of ``targets`` and ``cut_1``, ``cut_2``, ... (NULL: nothing of that pass).
    """
    dealt = sizes.where(F.col("size") > 0).withColumn("part", F.shiftright("place", 64 - ORDER_BITS))
    queued = running_total(dealt, ["source"], "part", ["place"], "size", "handed_out")
    joined = queued.join(targets.select(F.col("source").alias("_source"), "source_size", "target"),
                         F.col("source").eqNullSafe(F.col("_source")))
    entries = (joined.select("source", "place", "size", "handed_out", "source_size", "target",
                             F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("pass"))
               # A document counts by its middle, so that the cut takes it if more than half lies before.
               .withColumn("finish", (F.col("handed_out") - F.col("size") / 2 + F.col("pass") * F.col("source_size"))
                           / F.col("target"))
               .withColumn("range", F.floor(F.col("finish") / (F.col("finish") + 1) * 2**ORDER_BITS)))
    # Sorted by finish time over all sources, up to the budget.
    lined_up = running_total(entries.select("source", "place", "pass", "size", "finish", "range"), [], "range",
                             ["finish", "source", "place", "pass"], "size", "total")
    taken = lined_up.where(F.col("total") <= targets.agg(F.sum("target")).scalar())
    cuts = taken.groupBy(F.col("source").alias("_source")).agg(
        *[F.max(F.when(F.col("pass") == k, F.col("place"))).alias(f"cut_{k + 1}") for k in range(max_passes)])
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _times_taken(place: Column, cuts: DataFrame) -> Column:
    taken = [F.coalesce((place <= cuts[c]).cast("int"), F.lit(0)) for c in cuts.columns if c.startswith("cut_")]
    return sum(taken[1:], taken[0])


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = DEFAULT_WEIGHTS, budget_share: float = 1.5,
             max_passes: int = 2) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: one row per document, and one per source.

    The first table has id, source, size, ``source_size``, ``target`` and
    ``taken`` (words the mix takes, repeats counted); the second is that of
    ``mix_cuts``.  Texts without words and NULL texts have size 0 and are
    never taken.  Documents without a source are a source of their own.
    Reruns over the same rows take the same documents.
    """
    sizes = shared_table(document_sizes(docs, id_col, text_col, source_col), "document_sizes")
    targets = shared_table(source_targets(sizes, weights, budget_share, max_passes), "source_targets")
    cuts = shared_table(mix_cuts(sizes, targets, max_passes), "mix_cuts")
    joined = sizes.join(cuts, sizes["source"].eqNullSafe(cuts["source"]))
    taken = F.when(sizes["size"] > 0, sizes["size"] * _times_taken(sizes["place"], cuts)).otherwise(F.lit(0))
    return joined.select("id", sizes["source"], "size", "source_size", "target", taken.cast("long").alias("taken")), cuts


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: Sequence[float] = DEFAULT_WEIGHTS, budget_share: float = 1.5,
                  max_passes: int = 2) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns kept.

    The cuts are a row per source, so no text is shuffled to apply them.
    """
    cuts = plan_mix(docs, id_col, text_col, source_col, weights, budget_share, max_passes)[1]
    rows = docs.select(F.struct("*").alias("_row"), F.col(source_col).alias("_of"),
                       _shuffled(id_col, text_col).alias("_place"), F.size(words(F.col(text_col))).alias("_size"))
    times = (rows.where(F.col("_size") > 0).join(cuts, F.col("_of").eqNullSafe(cuts["source"]))
             .select("_row", _times_taken(F.col("_place"), cuts).alias("_times")).where(F.col("_times") > 0))
    return times.select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")
