"""Sums over every subtree of a forest, by parallel tree contraction.

A plain walk takes as many joins as the tree has levels.  Contraction alternates
two steps instead.  *Compress* takes out every chain of nodes with one child:
pointers that double their reach find the chain's lower end, and the chain's sum
goes to the node above it.  *Rake* then takes off all leaves, whose sums are
complete, and adds them to their parents.  Each round at least halves the leaves.
Afterwards the chains are put back in reverse order: a chain node's sum is the
sum of the chain from it downwards and that of the chain's lower end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _added(first: str, second: str, values: list[str]) -> list:
    return [(F.col(f"{first}.{v}") + F.coalesce(f"{second}.{v}", F.lit(0))).alias(v) for v in values]


def _lower_ends(chains: DataFrame, values: list[str]) -> DataFrame:
    """For each chain node (node, child as ``below``) the first node below it outside the chain, and the sums down to there."""
    while True:
        a, b = chains.alias("a"), chains.alias("b")
        below = F.coalesce("b.below", "a.below").alias("below")
        chains = stored(a.join(b, F.col("a.below") == F.col("b.node"), "left").select("a.node", below, *_added("a", "b", values), F.col("b.node").isNotNull().alias("moved")), "chains")
        if chains.where("moved").isEmpty():
            return chains.drop("moved")
        chains = chains.drop("moved")


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """node and, for each of ``values``, its sum over the node and everything below it.

    ``tree`` has one row per node: node, parent (null at a root) and the values, which
    are numbers and not null.  Nodes may be of any type that Spark can join and sort.
    """
    alive = stored(tree.select("node", "parent", *values), "tree")
    leaves, rounds = [], []
    while not alive.isEmpty():
        below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.min("node").alias("below"))
        state = stored(alive.join(below, "node", "left").withColumn("children", F.coalesce("children", F.lit(0))), "tree")
        done, gains = state.where("children = 0"), []
        inner = state.where("children > 1").select("node", "parent", *values)
        chains = state.where("children = 1")
        if not chains.isEmpty():
            ends = _lower_ends(chains.select("node", "below", *values), values)
            rounds.append(ends)
            # The chain's top has a parent outside of it, which takes the chain's sum and its lower end.
            tops = chains.join(chains.select(F.col("node").alias("parent")), "parent", "left_anti").select("node", F.col("parent").alias("above"))
            tops = stored(tops.join(ends, "node").select(F.col("below").alias("node"), "above", *values), "tops")
            gains.append(tops.select(F.col("above").alias("node"), *values))

            def lifted(nodes: DataFrame) -> DataFrame:
                moved = nodes.join(tops.select("node", "above", F.lit(True).alias("moved")), "node", "left")
                return moved.select("node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"), *values)

            done, inner = lifted(done), lifted(inner)
        done = stored(done.select("node", "parent", *values), "leaves")
        leaves.append(done.select("node", *values))
        gains.append(done.select(F.col("parent").alias("node"), *values))
        gained = reduce(DataFrame.union, gains).where("node is not null").groupBy("node").agg(*[F.sum(v).alias(v) for v in values])
        alive = stored(inner.alias("a").join(gained.alias("b"), "node", "left").select("node", "a.parent", *_added("a", "b", values)), "tree")
    known = reduce(DataFrame.union, leaves) if leaves else alive.select("node", *values)
    for ends in reversed(rounds):
        a, b = ends.alias("a"), known.alias("b")
        known = stored(known.union(a.join(b, F.col("a.below") == F.col("b.node")).select("a.node", *_added("a", "b", values))), "sums")
    return known
