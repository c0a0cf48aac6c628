"""Local moving: single accounts change community for as long as modularity grows.

Merging whole communities can't take back an early merge.  Here every account
looks at the communities of its neighbours.  Moving account v from A to B gains
``2m (k(v,B) - k(v,A)) - d(v) (D(B) - D(A) + d(v))``, where ``k`` counts its
neighbours in a community, ``d`` all of them, and ``D`` sums ``d`` over a community.

All accounts choose at once, but only moves that can't spoil each other are
carried out: a pair of communities exchanges accounts if its best move is the
best for both of them, so no community takes part in two exchanges of a round.
Many accounts take the same way at once if that pays for all of them together.  Every round thus raises modularity, and the search ends.
Gains are whole numbers in decimals, hence exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.graph.communities import undirected_pairs
from moneytrail.operators.graph.edges import FlowGraph
from moneytrail.session import stored

MOST_ROUNDS = 10


def _times(a: Column, b: Column) -> Column:
    return a.cast("decimal(19,0)") * b.cast("decimal(18,0)")


def _moves(links: DataFrame, members: DataFrame, two_m: int) -> DataFrame:
    """Accounts that change community this round: v, target."""
    totals = members.groupBy("comm").agg(F.sum("d").alias("total"))
    total_of = lambda column: totals.select(F.col("comm").alias(column), F.col("total").alias(f"{column}_total"))
    near = links.join(members.select(F.col("v").alias("u"), F.col("comm").alias("target")), "u").groupBy("v", "target").agg(F.count("*").alias("k"))
    worth = _times(F.lit(two_m), F.col("k")) - _times(F.col("target_total"), F.col("d"))
    option = F.struct(worth.alias("worth"), F.xxhash64("v", "target").alias("tie"), "target", "k", "target_total")
    best = near.join(members, "v").join(total_of("target"), "target").groupBy("v", "comm", "d").agg(
        F.max(F.when(F.col("target") != F.col("comm"), option)).alias("best"),
        F.coalesce(F.max(F.when(F.col("target") == F.col("comm"), F.col("k"))), F.lit(0)).alias("k_own"),
    )
    more = best.where("best is not null").join(total_of("comm"), "comm").select(
        "v", "comm", "d", "best.target", (F.col("best.k") - F.col("k_own")).alias("more"), (F.col("best.target_total") - F.col("comm_total")).alias("heavier")
    )
    gain = _times(F.lit(two_m), F.col("more")) - _times(F.col("heavier") + F.col("d"), F.col("d"))
    movers = more.withColumn("gain", gain).where("gain > 0").transform(stored)

    # Together, accounts on one way gain at least the sum of their values less the square of their summed degrees.  The
    # more valuable per neighbour go first; they are added up in steps, of which a way has few however many accounts take it.
    value = _times(F.lit(two_m), F.col("more")) - _times(F.col("heavier"), F.col("d"))
    movers = movers.withColumn("step", F.floor(4 * F.log2(value.cast("double") / F.col("d"))))
    steps = movers.groupBy("comm", "target", "step").agg(F.sum(value).alias("value"), F.sum("d").alias("d"), F.max(F.struct("gain", "v")).alias("first"))
    so_far = Window.partitionBy("comm", "target").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    joint = F.sum("value").over(so_far) - _times(F.sum("d").over(so_far), F.sum("d").over(so_far))
    ways = steps.withColumn("joint", joint).groupBy("comm", "target").agg(F.max(F.struct("joint", "step")).alias("group"), F.max("first").alias("first"))
    choice = F.struct(F.greatest("group.joint", "first.gain").alias("gain"), "comm", "target", "group", "first").alias("choice")
    ends = ways.select(F.explode(F.array("comm", "target")).alias("end"), choice).groupBy("end").agg(F.max("choice").alias("choice"))
    # A way is open if both of its ends chose it.
    open_ = ends.groupBy("choice").agg(F.count("*").alias("n")).where("n = 2").select("choice.comm", "choice.target", "choice.group", "choice.first")
    goes = F.when(F.col("group.joint") >= F.col("first.gain"), F.col("step") >= F.col("group.step")).otherwise(F.col("v") == F.col("first.v"))
    return movers.join(open_, ["comm", "target"]).where(goes).select("v", "target").transform(stored)


def moved_communities(graph: FlowGraph, communities: DataFrame, most_rounds: int | None = MOST_ROUNDS) -> DataFrame:
    """Communities (account, community_id) after local moving from the given ones.

    Modularity is never below that of ``communities``, which must name each
    account once.  Numbers stay those of the start; communities that all accounts
    left are gone.  The search ends when no move pays, or after ``most_rounds``
    (None: no limit); what has been gained until then is kept.
    """
    nodes = communities.select("account", F.col("community_id").cast("long").alias("comm"), F.monotonically_increasing_id().alias("v")).transform(stored)
    end = lambda side, name: nodes.select(F.col("account").alias(side), F.col("v").alias(name))
    pairs = undirected_pairs(graph.edges).join(end("a", "x"), "a").join(end("b", "y"), "b")
    half = lambda one, other: F.struct(F.col(one).alias("v"), F.col(other).alias("u"))
    links = pairs.select(F.inline(F.array(half("x", "y"), half("y", "x")))).transform(stored)
    degrees = links.groupBy("v").agg(F.count("*").alias("d"))
    members = nodes.select("v", "comm").join(degrees, "v", "left").withColumn("d", F.coalesce("d", F.lit(0))).transform(stored)
    two_m, done = links.count(), 0
    while most_rounds is None or done < most_rounds:
        moves = _moves(links, members, two_m)
        if moves.isEmpty():
            break
        members = members.join(moves, "v", "left").select("v", F.coalesce("target", "comm").alias("comm"), "d").transform(stored)
        done += 1
    return nodes.select("account", "v").join(members, "v").select("account", F.col("comm").cast("int").alias("community_id"))
