"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links (a, b)``; a group is named by one of its nodes.

    In each round every node joins the neighbour that comes first in an order
    drawn anew for the round, and the links between joined nodes
    disappear.  The number of nodes left falls by a constant factor, so long
    chains take few rounds.  A node with very many links costs one
    partial aggregate, never a list of its neighbours.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left, steps = materialize(both.distinct()), []
    while not left.isEmpty():
        place = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("place"), F.col(c).alias("node"))
        step = materialize(left.groupBy("a").agg(F.min(place("b")).alias("_b"))
                           .select("a", F.least(place("a"), "_b")["node"].alias("to")))
        steps.append(step)
        ends = step.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        left = materialize(left.join(step, "a").join(ends, "b").where("to <> b_to")
                           .select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct())
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("group")).limit(0)
    out = steps[0].select(F.col("a").alias("node"), F.col("to").alias("group"))
    for step in steps[1:]:
        out = out.join(step, F.col("group") == step["a"], "left").select("node", F.coalesce("to", "group").alias("group"))
    return out
