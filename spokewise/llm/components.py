"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import shared_table


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, then its smaller ones, to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = (both.where(F.col("b") > F.col("a")).join(smallest, "a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    # The node itself joins the smallest neighbour too, which keeps it connected.
    small = (large.join(lowest, "a").select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        F.struct(F.col("a"), F.col("low").alias("b")))).alias("link")).select("link.*"))
    return small.where(F.col("a") != F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Returns
    (node, root) for every node that is not itself the smallest of its
    component; a node without links, or linked only to itself, is absent.

    Alternates large-star and small-star steps, each a grouped minimum and a
    join, so a node with very many neighbours never gathers in one task.
    Every step is written to the shared folder; the number of steps grows
    with the logarithm of the largest component.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = shared_table(ordered.where(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        # Finished when each node has one link and links change no more.
        new_state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new_state
        current = shared_table(_stars(current), "links")
