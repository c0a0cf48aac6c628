"""Sharding by a weighted hash tree of regions, racks and shards.

A document walks down the tree.  At each level every child draws a number from
the hash of its name and the document's id, divided by the child's weight, and
the least draw wins; so each child gets its share, and no table of placements is
kept.  A draw depends on nothing but its own child.  When a weight changes, rows
therefore move only into or out of the subtrees above that shard, and rows that
stay in any other region or rack keep their shard.  A shard that joins in a
region of its own takes rows into itself and moves no others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import in_order, running_sums
from .storage import stored


@dataclass(frozen=True)
class Shard:
    """A place for rows; ``weight`` is its share against the others, and 0 keeps it empty."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> list[Shard]:
    """Shards of equal weight, numbered from 0: so many per rack, racks per region, and regions."""
    places = [(a, b) for a in range(regions) for b in range(racks) for _ in range(shards)]
    return [Shard(n, f"region {a}", f"rack {b}") for n, (a, b) in enumerate(places)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree and one more shard, which stands in a new region and so takes rows only into itself."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"region of shard {number}", "rack 0", weight)]


def _level(groups: list[dict[str, float]]) -> Column:
    """For each parent, its children's names, weights and positions in the next level."""
    at, out = 0, []
    for children in groups:
        out.append(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight"), F.lit(at + i).alias("at")) for i, (name, w) in enumerate(children.items())]))
        at += len(children)
    return F.array(*out)


def _descend(key: Column, level: Column, parent: Column) -> Column:
    """Position of the child with the least draw."""

    def draw(child: Column) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["at"].alias("at"))

    return F.array_min(F.transform(F.get(level, parent), draw))["at"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """Number of the shard that a key belongs to.  Equal keys, null too, share one shard."""
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[tuple[str, str], dict[str, float]] = {}
    numbers: dict[str, int] = {}
    for s in sorted(tree, key=lambda s: s.number):
        if s.weight <= 0:
            continue
        rack, name = f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"
        regions[s.region] = regions.get(s.region, 0) + s.weight
        racks.setdefault(s.region, {})[rack] = racks.get(s.region, {}).get(rack, 0) + s.weight
        shards.setdefault((s.region, rack), {})[name] = s.weight
        numbers[name] = s.number
    if not numbers:
        raise ValueError("no shard has a weight above 0")
    of_racks = [shards[region, rack] for region in regions for rack in racks[region]]
    region = _descend(key, _level([regions]), F.lit(0))
    rack = _descend(key, _level([racks[r] for r in regions]), region)
    shard = _descend(key, _level(of_racks), rack)
    return F.get(F.array(*[F.lit(numbers[name]) for children in of_racks for name in children]), shard)


def place_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard] | None = None) -> DataFrame:
    """Shard and slot of every document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's bytes in UTF-8 plus one, for a separator; a null text has
    no bytes.  Slots number the documents of a shard from 0 without gaps, in order of
    doc_id (then checksum and size, so that repeated rows get slots of their own).
    ``grown_shard`` is the document's shard in the tree ``grown``, or null without
    one.  Only doc_id decides: repeated ids and null ids share a shard.  Texts of any
    length are read once; what is sorted is a few bytes a document.  Other columns
    are ignored, and an empty table gives an empty one.
    """
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    # Stored first, since sorting reads its input twice: once to find the ranges.
    slots = running_sums(in_order(stored(rows, "placed"), ["shard", "doc_id", "text_crc32", "size"]), "shard", {"slot": F.lit(1).cast("long")})
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, tree: Sequence[Shard], path: str) -> None:
    """Write the documents with all their columns as Parquet, one folder ``shard=<number>`` for each shard.

    A shard is cut into several files by the hash of doc_id, so no task writes a whole one.
    A column of the documents named ``shard`` is replaced.
    """
    placed = docs.withColumn("shard", shard_of(docs["doc_id"], tree)).withColumn("_at", F.xxhash64("doc_id", "text"))
    placed.repartitionByRange("shard", "_at").drop("_at").write.partitionBy("shard").parquet(path)
