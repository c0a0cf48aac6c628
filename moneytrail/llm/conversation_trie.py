"""The prefix tree of chat conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns.  Its fingerprint is a running sum
of hashes of the turns, each hashed with its position, so all nodes of all
conversations come out of one pass over the sorted turns, however long a
conversation is.  Totals over subtrees come from tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .contraction import subtree_sums
from .ordering import PART, ROW, in_order, running_sums
from .storage import map_batches, stored

KEY = ["depth", "s1", "s2"]
IDS_PER_PIECE = 10_000


def _hash(turn: Column, slot: int) -> Column:
    """60 bits of the turn's digest, as a decimal whose sums don't overflow."""
    return F.conv(F.substring(turn, 1 + 15 * slot, 15), 16, 10).cast("decimal(19,0)")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn's position in its conversation, from 1: conv_id, position, role, text.

    Sorted by turn, null first, then role and text.  Null roles and texts become empty;
    turns without a conversation are left out.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = in_order(rows.withColumn("start", F.left("text", F.lit(32))), ["conv_id", "turn", "role", "start"], ("text",), ("turn", "start"))
    return running_sums(rows, "conv_id", {"position": F.lit(1).cast("long")})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined ids of each node; its pieces arrive one after the other, in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, ids in zip(*[batch[name].to_pylist() for name in [*KEY, "ids"]]):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    out.append([*node, digest.hexdigest()])
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _rows(out, batch)
    if node:
        yield _rows([[*node, digest.hexdigest()]], batch)


def _rows(rows: list[list], like: pa.RecordBatch) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [like.schema.field(name).type for name in KEY] + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*KEY, "ends_sha256"])


def _ends(last: DataFrame) -> DataFrame:
    """Per node, the digest of the ids of the conversations that end there, ascending and joined by commas."""
    rows = in_order(last, [*KEY, "conv_id"])
    piece = F.floor(F.col(ROW) / IDS_PER_PIECE).alias("piece")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    pieces = rows.groupBy(*KEY, PART, piece).agg(ids)
    pieces = pieces.repartition(*KEY).sortWithinPartitions(*KEY, PART, "piece").select(*KEY, "ids")
    return map_batches(pieces, _digests, "depth long, s1 decimal(29,0), s2 decimal(29,0), ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root (no turns) down.

    ``turns`` has conv_id, turn, role and text, in the order of `ordered_turns`;
    ``conversations`` may name further conv_ids, which have no turns and end at the root.
    A node is told by its depth and the least conv_id that starts with it:

    - conv_id, depth, and parent_conv_id, the parent's conv_id (null at the root)
    - n_convs: conversations that start with it; n_children; n_leaves: childless nodes in its subtree
    - saved_tokens: over its subtree, each node's last text in code points, for every conversation but one
    - ends_sha256: SHA-256 of the conv_ids that end at it, ascending and joined by commas

    Repeated turns count as turns of their own.  Texts may be of any length; they are
    hashed whole.  Other columns are ignored, and without conversations there are no nodes.
    """
    rows = ordered_turns(turns)
    said = F.concat_ws(":", "position", F.octet_length("role"), F.concat("role", "text"))
    rows = stored(rows.select("conv_id", PART, ROW, F.col("position").alias("depth"), F.length("text").cast("long").alias("n_chars"), F.sha2(said, 256).alias("turn")), "turns")
    own = [_hash(F.col("turn"), 0), _hash(F.col("turn"), 1)]
    paths = running_sums(rows, "conv_id", dict(zip(["s1", "s2"], own)))
    before = [(F.col(s) - h).cast("decimal(29,0)") for s, h in zip(["s1", "s2"], own)]
    paths = stored(paths.select("conv_id", "depth", F.col("s1").cast("decimal(29,0)"), F.col("s2").cast("decimal(29,0)"), before[0].alias("p1"), before[1].alias("p2"), "n_chars"), "paths")

    zero = F.lit(0).cast("decimal(29,0)")
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    every = every.where("conv_id is not null").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), zero.alias("s1"), zero.alias("s2"))
    last = paths.select("conv_id", *KEY).union(every).groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")

    root = every.select("*", F.lit(None).cast("decimal(29,0)").alias("p1"), F.lit(None).cast("decimal(29,0)").alias("p2"), F.lit(0).cast("long").alias("n_chars"))
    # Conversations with the same first turns have equal last texts and equal parents.
    nodes = paths.union(root).groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"), F.max("p1").alias("p1"), F.max("p2").alias("p2"))
    nodes = stored(nodes, "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("s1").alias("p1"), F.col("s2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(above, ["depth", "p1", "p2"], "left"), "nodes")

    parent = F.when(F.col("depth") > 0, F.struct(F.col("depth") - 1, "parent_conv_id"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "conv_id"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    tree = nodes.select(
        F.struct("depth", "conv_id").alias("node"),
        parent.cast("struct<depth:bigint,conv_id:bigint>").alias("parent"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"),
    )
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")
    nodes = nodes.join(sums, ["depth", "conv_id"]).join(_ends(last), KEY, "left")
    nobody = F.sha2(F.lit(""), 256)
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
