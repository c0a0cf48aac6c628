"""Hard negatives against a full comparison, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from moneytrail.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score long, positives string, block string"


def made_up_vectors():
    r = np.random.default_rng(4)
    centres = r.normal(size=(3, 20))
    rows = [(i, (centres[i % 3] * 0.4 + r.normal(size=20)).round(2).astype(np.float32).tolist(), i % 3) for i in range(300)]
    rows += [(1000 + i, rows[4][1], i % 2) for i in range(30)]
    return rows + [(2000, None, 1), (2001, rows[0][1], None), (None, rows[0][1], 1), (2010, [1.0, None], 1), (2020, [math.nan] * 20, 1), (2030, [math.inf], 2), (2040, [], 1), (2050, [0.5], 2), (2060, [0.0] * 20, 9)]


def full_comparison(rows, is_anchor):
    items = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, items):
        score = {i: sum(x * y for x, y in zip(items[a][1], v)) for i, (_, v) in items.items()}
        order = sorted(items, key=lambda i: (-score[i], i))
        for p in [i for i in order if items[i][0] == items[a][0] and i != a][:5]:
            fits = [i for i in order if items[i][0] != items[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_ROWS": 40, "ANCHORS_PER_BLOCK": 3, "ANCHORS_PER_PASS": 6, "COLUMNS_PER_STEP": 3}])
def test_equals_full_comparison(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(hn, name, value)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, 1, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in hn.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    want = full_comparison(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 500 and set(got) == want


def test_repeated_ids_count_once_and_empty_tables_give_nothing(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (0, [9.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.5, 0.5], 2), (2, [0.5, 0.5], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hn.mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    for nothing in (vectors.limit(0), vectors.where("vec_id = 1")):
        assert hn.mine_hard_negatives(nothing, F.col("vec_id") == 0).collect() == []


def test_a_scan_leaves_out_rows_early():
    """Few columns settle most rows: the scan must not score all of them to the end."""
    r = np.random.default_rng(0)
    columns = r.integers(-50, 50, size=(64, 5000))
    query = (r.normal(size=64) * 1000 / np.arange(1, 65) ** 2).astype(np.int64)
    seen = []

    def best_ten(least, most):
        seen.append(len(least))
        return most >= hn._reach(least, 10)

    rows, scores = hn.scan(query, columns, columns.min(axis=1), columns.max(axis=1), np.arange(5000), best_ten)
    exact = query @ columns
    assert set(np.argsort(-exact)[:10]) <= set(rows) and np.array_equal(scores, exact[rows])
    assert seen[2] < 1000 and seen[-1] < 100
