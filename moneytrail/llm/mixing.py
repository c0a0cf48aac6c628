"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is dealt into up to BLOCKS blocks by a hash of doc_id.  The targets fix, exactly,
how many blocks each source gives; a source that must give more than it has is
passed over again, up to a limit.  A binary tree then splits those quotas among
the output shards: at every node, the left half receives from each source a
hypergeometric number of blocks, as if all blocks of the node had been shuffled
and cut in two.  The leaves say which permuted blocks of a source go to which
shard, so shards draw disjoint blocks without looking at each other, and rows
only need to be shuffled within their shard.

Everything is DataFrame expressions.  Tables that are ordered in one piece have
one row per source, or per block of a source, never per document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved, small

WORD = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 3
BLOCKS = 1024
WORDS_PER_SHARD = 1 << 24
SEED = 20_240_601


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends only on the parts."""
    return (F.xxhash64(*parts).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, total: Column | None = None) -> DataFrame:
    """Add weight and target to one row per source with its source_size.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating.  The total
    is shared by weight; no source gives more than MOST_PASSES times its size, and
    what exceeds that is shared among the others until no target is above.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    most = MOST_PASSES * F.col("source_size")
    by_ratio = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    # In order of limit per weight, sources reach their limit first to last; the level is what one unit of weight gets.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum(
        "weight"
    ).over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    shared = ranked.withColumn("level", level).withColumn("free_level", F.when(most / F.col("weight") > F.col("level"), F.col("level")))
    final = F.max("free_level").over(everything)
    return shared.withColumn("target", F.least(most.cast("double"), F.coalesce(final * F.col("weight"), most.cast("double")))).drop("level", "free_level")


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items are marked, when ``marked`` of ``total`` are; ``u`` in (0, 1) picks the outcome.

    Inverts the distribution function over all outcomes within twelve standard
    deviations of the mean, with probabilities relative to the least of them.
    """
    n, k, d = total.cast("double"), marked.cast("double"), drawn.cast("double")
    mean = F.when(n > 0, k * d / n).otherwise(0.0)
    spread = 12 * F.sqrt(F.greatest(F.lit(0.0), F.when(n > 1, mean * (1 - k / n) * (n - d) / (n - 1)).otherwise(0.0))) + 2
    low = F.greatest(F.lit(0.0), d + k - n, F.floor(mean - spread)).cast("long")
    high = F.least(k, d, F.ceil(mean + spread)).cast("long")

    def pick(r: Column) -> Column:
        # log of p(x + 1) / p(x), summed up, gives each outcome's log weight
        ratio = lambda x: F.log((r.k - x) * (r.d - x)) - F.log((x + 1) * (r.n - r.k - r.d + x + 1))
        logs = F.aggregate(
            F.sequence(r.low, r.high),
            F.struct(F.lit(0.0).alias("at"), F.array().cast("array<double>").alias("all")),
            lambda a, x: F.struct(
                (a["at"] + F.when(x < r.high, ratio(x.cast("double"))).otherwise(0.0)).alias("at"), F.concat(a["all"], F.array(a["at"])).alias("all")
            ),
        )["all"]
        weights = let(logs, lambda w: let(F.array_max(w), lambda top: F.transform(w, lambda x: F.exp(x - top))))

        def choose(w: Column) -> Column:
            add = lambda a, x: a + x
            goal = F.aggregate(w, F.lit(0.0), add) * r.u
            step = F.aggregate(
                w,
                F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below"), goal.alias("goal")),
                lambda a, x: F.struct(
                    (a["sum"] + x).alias("sum"), (a["below"] + F.when(a["sum"] + x < a["goal"], 1).otherwise(0)).alias("below"), a["goal"].alias("goal")
                ),
            )
            return F.least(r.low + step["below"], r.high)

        return let(weights, choose)

    fields = F.struct(n.alias("n"), k.alias("k"), d.alias("d"), low.alias("low"), high.alias("high"), u.alias("u"))
    return let(fields, pick)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split each source's quota (source, quota) among 2**levels shards: source, shard, first, n.

    ``first`` counts the source's blocks that went to shards before.  The sources
    of a node are split one after the other: each takes a hypergeometric share of
    the room that those before it left in the left half.
    """
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("part")).select(F.lit(0).cast("long").alias("node"), "part")
    for level in range(levels):
        total = F.aggregate("part", F.lit(0).cast("long"), lambda a, p: a + p["quota"])

        def share(a: Column, p: Column) -> Column:
            u = _uniform(F.lit(seed), F.lit(level), a["node"], p["source"])
            return let(
                hypergeometric(a["rest"], p["quota"], a["room"], u),
                lambda left: F.struct(
                    a["node"].alias("node"),
                    (a["rest"] - p["quota"]).alias("rest"),
                    (a["room"] - left).alias("room"),
                    F.concat(a["left"], F.array(left)).alias("left"),
                ),
            )

        start = F.struct(
            F.col("node").alias("node"), total.alias("rest"), F.floor(total / 2).cast("long").alias("room"), F.array().cast("array<bigint>").alias("left")
        )
        halves = nodes.select("node", "part", F.aggregate("part", start, share)["left"].alias("left"))
        left = F.zip_with("part", "left", lambda p, n: F.struct(p["source"].alias("source"), n.alias("quota")))
        right = F.zip_with("part", "left", lambda p, n: F.struct(p["source"].alias("source"), (p["quota"] - n).alias("quota")))
        nodes = halves.select(
            F.inline(F.array(F.struct((F.col("node") * 2).alias("node"), left.alias("part")), F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("part"))))
        )
    leaves = nodes.select(F.col("node").alias("shard"), F.inline("part"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return leaves.select("source", "shard", F.coalesce(F.sum("quota").over(before), F.lit(0)).alias("first"), F.col("quota").alias("n"))


def _sized(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (number of words) of each document."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )


def _blocks(sized: DataFrame, seed: int) -> DataFrame:
    """One row per block of a source: its target, its passes, what the last pass takes of it, and the shards of its copies."""
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    sources = small(saved(sources.withColumnRenamed("source", "of").drop("weight")))

    # Documents larger than all that the last pass may take don't count towards it.
    fitting = F.when(F.col("size") <= F.col("rest"), F.col("size")).otherwise(0)
    blocks = sized.join(sources.select("of", "rest"), F.col("source").eqNullSafe(F.col("of")))
    blocks = blocks.groupBy("source", "block").agg(F.sum("size").alias("in_block"), F.sum(fitting).alias("fitting"))
    blocks = blocks.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    of_source = Window.partitionBy("source")  # at most BLOCKS rows
    in_order = of_source.orderBy("block")
    blocks = blocks.withColumns({"until": F.sum("fitting").over(in_order), "nth": F.row_number().over(in_order) - 1, "n_blocks": F.count("*").over(of_source)})
    # The last pass takes whole blocks while they fit, then single documents of all later ones, the edge.
    whole = F.col("until") <= F.col("rest")
    blocks = blocks.withColumns(
        {
            "whole": whole,
            "n_whole": F.sum(whole.cast("int")).over(of_source),
            "room": F.col("rest") - F.coalesce(F.max(F.when(whole, F.col("until"))).over(of_source), F.lit(0)),
        }
    )
    blocks = blocks.withColumn("edge", ~F.col("whole") & (F.col("room") >= 1))
    # The edge has the words of about one block, so it counts as one; its documents are dealt over the places of the last pass.
    counted = F.col("whole") | (F.col("edge") & (F.col("nth") == F.col("n_whole")))
    blocks = blocks.withColumns({"copies": F.col("passes") + (F.col("whole") | F.col("edge")).cast("int"), "counted": F.col("passes") + counted.cast("int")})
    blocks = saved(blocks.drop("fitting", "until"))

    quotas = blocks.groupBy("source").agg(F.sum("counted").alias("quota"))
    words = blocks.agg(F.sum("in_block")).first()[0] or 0
    shares = split_quotas(quotas, max(0, (words // WORDS_PER_SHARD).bit_length()), seed)
    # Every leaf of the tree draws the next places of the source's permuted passes; the mix holds what the leaves have drawn.
    draws = shares.where("n > 0").select(F.col("source").alias("of"), "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("drawn"))
    turned = lambda p: F.when(p < F.col("passes"), F.pmod(F.col("nth") + F.xxhash64(F.lit(seed), p), F.col("n_blocks"))).otherwise(F.pmod("nth", F.col("n_whole") + 1))
    copies = blocks.where("copies > 0").select("*", F.explode(F.expr("sequence(0, int(copies) - 1)")).alias("copy"))
    copies = copies.withColumn("place", F.col("copy") * F.col("n_blocks") + turned(F.col("copy")))
    drawn = copies.join(draws, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("drawn")))
    drawn = drawn.groupBy(F.col("source").alias("of"), F.col("block").alias("nr")).agg(F.sort_array(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards"))
    placed = blocks.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nr")), "left").drop("of", "nr")
    return placed.withColumn("shards", F.coalesce("shards", F.array().cast("array<bigint>")))


def mix_plan(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document, and where the copies go.

    Returns doc_id, size, source_size, target, taken (words, repeats counted) and
    shards (one entry per copy), one row per document.  Every source gives whole
    blocks up to its target and, of all later blocks, documents of falling size as
    long as they fit; what is missing is less than any document left.  Null texts have size 0, null sources form a source of their
    own, and repeated rows count as documents.  Equal input gives an equal mix; no
    rows give no rows.
    """
    sized = saved(_sized(docs).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS))))
    blocks = _blocks(sized, seed).select(
        F.col("source").alias("of"), F.col("block").alias("nr"), "source_size", "target", "passes", "rest", "room", "whole", "edge", "shards"
    )
    dealt = sized.join(blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nr"))).drop("of", "nr")

    # How many documents of each size fit at a source's edge, largest first.
    counts = saved(dealt.where("edge and size > 0 and size <= room").groupBy("source", "room", "size", "block").agg(F.count("*").alias("n")))
    by_size = counts.groupBy("source", "room", "size").agg(F.sum("n").alias("n"))
    by_size = by_size.groupBy("source", "room").agg(F.sort_array(F.collect_list(F.struct("size", "n")), False).alias("sizes"))

    def fill(a: Column, s: Column) -> Column:
        n = F.least(s["n"], F.floor(a["room"] / s["size"]))
        fits = F.when(n > 0, F.concat(a["fits"], F.array(F.struct(s["size"].alias("of_size"), n.alias("fit"))))).otherwise(a["fits"])
        return F.struct((a["room"] - n * s["size"]).alias("room"), fits.alias("fits"))

    nothing = F.array().cast("array<struct<of_size:bigint,fit:bigint>>")
    fits = by_size.select(F.col("source").alias("of"), F.inline(F.aggregate("sizes", F.struct(F.col("room").alias("room"), nothing.alias("fits")), fill)["fits"]))
    # Documents of one size are taken block by block, so that no size is ordered in one piece.
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source", "size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spots = counts.join(fits, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))).withColumn("left", F.col("fit") - before)
    spots = spots.where("left > 0").select("of", "of_size", F.col("block").alias("nr"), "left")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("nr")) & (F.col("size") == F.col("of_size"))
    nth = F.row_number().over(Window.partitionBy("source", "block", "size").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"))
    once_more = F.when(F.col("whole"), F.col("size") <= F.col("rest")).otherwise(F.col("nth") <= F.coalesce("left", F.lit(0)))
    taken = dealt.join(spots, same, "left").withColumn("nth", nth).withColumn("times", F.col("passes") + once_more.cast("int"))
    taken = taken.withColumn("shards", F.slice("shards", F.lit(1), F.col("times").cast("int")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the documents' columns, one row per copy, dealt to shards and shuffled within each.

    Rows without a doc_id are left out; see ``mix_plan`` for the other cases.
    """
    copies = mix_plan(docs, seed).where("doc_id is not null").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_mixed"), F.explode("shards").alias("_shard"))
    rows = docs.join(copies, F.col("doc_id").cast("long") == F.col("_mixed"))
    return rows.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), "_shard", "_mixed")).select(*[F.col(f"`{c}`") for c in docs.columns])
