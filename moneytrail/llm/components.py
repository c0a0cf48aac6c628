"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The least id that each linked node can reach: node, component.

    ``edges`` has two long columns.  Alternates two steps until nothing changes:
    first every node links its larger neighbours to its least one, then every
    node links itself and its smaller neighbours to the least of these.  Both use
    aggregates with partial sums, so a node with very many links is no bottleneck.
    Nodes without a link to another one don't appear.
    """
    a, b = edges.columns
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    now, before = stored(edges.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
        before = state
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(small.union(least).distinct(), "links")


def merged(known: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, component) of a graph that new links are added to.

    Only components, not their nodes, take part in the search, so it costs what the new links cost.
    """
    a, b = links.columns
    place = lambda end: known.select(F.col("node").alias(end), F.col("component").alias(f"_{end}"))
    ends = links.join(place(a), a, "left").join(place(b), b, "left")
    found = stored(components(ends.select(F.coalesce(f"_{a}", a).alias("a"), F.coalesce(f"_{b}", b).alias("b"))), "merged")
    moved = found.select(F.col("node").alias("component"), F.col("component").alias("to"))
    alone = found.join(known.select("node"), "node", "left_anti")
    return stored(known.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")).union(alone), "joined")
