"""Sharding: shares follow weights, and growth moves only the rows that it has to."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moneytrail.llm.sharding import Shard, even_tree, place_documents, shard_of, with_new_region, write_shards
from moneytrail.session import scratch_path

TREE = even_tree()


def placed(spark, *trees, n=20_000):
    rows = spark.range(n).select("id", *[shard_of(F.col("id"), t).alias(f"t{i}") for i, t in enumerate(trees)])
    return [tuple(r)[1:] for r in rows.collect()]


def test_every_document_gets_a_shard_and_a_slot(spark):
    texts = [None, "", "é" * 5, "same", "same", "word " * 50_000] * 40
    rows = [(i if i % 50 else None, t, "clash", 7, "clash") for i, t in enumerate(texts)] + [(3, "same", "", 1, "")] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int, _row string").repartition(3)
    got = place_documents(docs, TREE, with_new_region(TREE)).collect()
    data = lambda t: (t or "").encode()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len(data(t)) + 1, zlib.crc32(data(t))) for i, t, *_ in rows)
    for shard in range(8):
        slots = sorted((r.slot, r.doc_id is not None, r.doc_id or 0) for r in got if r.shard == shard)
        assert [s[0] for s in slots] == list(range(len(slots)))
        assert [s[1:] for s in slots] == sorted(s[1:] for s in slots)
    assert {r.law for r in got} == {"key"} and all(r.grown_shard in (r.shard, 8) for r in got)
    assert all(len({r.shard for r in got if r.doc_id == i}) == 1 for i in (None, 3))
    assert all(r.grown_shard is None for r in place_documents(docs, TREE).collect())
    assert place_documents(docs.limit(0), TREE).collect() == []


def test_a_shard_in_a_new_region_only_takes_rows(spark):
    rows = placed(spark, TREE, with_new_region(TREE))
    assert all(before == after or after == 8 for before, after in rows)
    assert Counter(after for _, after in rows)[8] == pytest.approx(20_000 / 9, rel=0.1)


def test_a_new_weight_moves_rows_only_in_its_own_subtrees(spark):
    heavier = [Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else 1.0) for s in TREE]
    rows = placed(spark, TREE, heavier)
    counts = Counter(after for _, after in rows)
    assert counts[0] == pytest.approx(20_000 * 3 / 10, rel=0.05) and counts[7] == pytest.approx(20_000 / 10, rel=0.1)
    moved = {(before, after) for before, after in rows if before != after}
    # Region 1 (shards 4 to 7) only gives rows away; in rack 1 of region 0 (shards 2 and 3) none change places.
    assert moved and all(after < 4 for _, after in moved) and not moved & {(2, 3), (3, 2)}


def test_shards_without_weight_stay_empty(spark):
    tree = [Shard(0, "a", "a"), Shard(1, "a", "a", 0.0), Shard(5, "b", "a", 2.0)]
    assert {shard for (shard,) in placed(spark, tree, n=500)} == {0, 5}
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [Shard(0, "a", "a", 0.0)])


def test_written_shards_hold_every_document_once(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "concat('text ', id) as text", "'a' as source")
    path = scratch_path(spark, "shards")
    write_shards(docs, TREE, path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select(*docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    assert back.where(F.col("shard") != shard_of(F.col("doc_id"), TREE)).isEmpty()
