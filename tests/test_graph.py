"""Graph algorithms against the worked example and against plain-Python references."""

from __future__ import annotations

import datetime as dt
import threading
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

import graph_reference as ref
from conftest import sf_dir
from moneytrail.operators.graph import edges
from moneytrail.operators.graph.edges import FlowGraph, degree_metrics, graph_accounts, read_graph
from moneytrail.operators.graph.moving import moved_communities
from moneytrail.schema import LEDGER
from moneytrail.sources.tables import read_table

# One transfer per edge, plus two self-transfers (A and a self-only account Z).
EXAMPLE = [("A", "B", 100), ("B", "C", 100), ("A", "C", 500), ("C", "A", 50), ("C", "D", 200), ("D", "E", 100),
           ("E", "F", 100), ("F", "D", 100), ("D", "F", 200), ("F", "G", 10), ("A", "A", 999), ("Z", "Z", 999)]

EXPECTED = {  # in, out, centrality, pagerank, betweenness, community, role
    "A": (1, 2, 0.5, 0.042607, 0.0333, 1, "STANDARD"),
    "B": (1, 1, 0.3333, 0.033882, 0.1667, 1, "HUB"),
    "C": (2, 2, 0.6667, 0.086826, 0.3, 1, "HUB"),
    "D": (2, 2, 0.6667, 0.336934, 0.3333, 0, "HUB"),
    "E": (1, 1, 0.3333, 0.123311, 0.1333, 0, "CENTRAL"),
    "F": (2, 2, 0.6667, 0.323590, 0.2, 0, "HUB"),
    "G": (1, 0, 0.1667, 0.052851, 0.0, 0, "STANDARD"),
}


@pytest.fixture(scope="module")
def example(spark):
    rows = [(f"t{i}", dt.datetime(2026, 1, 1), a, b, Decimal(w), "PLN", "PL", "ONLINE", False)
            for i, (a, b, w) in enumerate(EXAMPLE)]
    return FlowGraph.from_transfers(spark.createDataFrame(rows, LEDGER))


@pytest.fixture(scope="module")
def small_graph(spark):
    return FlowGraph.from_transfers(read_table(spark, sf_dir("sf0.001"), "transfers"))


def _edge_dict(graph, cents=False):
    out = {}
    for r in graph.edges.collect():
        out[(r["src"], r["dst"])] = int(r["weight"] * 100) if cents else float(r["weight"])
    return out


def test_degrees_sum_to_edges(small_graph):
    rows = degree_metrics(small_graph).collect()
    assert sum(r["in_degree"] for r in rows) == small_graph.m == sum(r["out_degree"] for r in rows)
    assert len(rows) == graph_accounts(small_graph.edges).count() == small_graph.n


def test_accounts_move_to_the_community_that_they_belong_to(spark):
    """Two rings of all with all, joined by one transfer; three accounts start on the wrong side."""
    left, right = [f"l{i}" for i in range(6)], [f"r{i}" for i in range(6)]
    pairs = [(a, b) for side in (left, right) for a in side for b in side if a < b] + [("l0", "r0")]
    rows = [(f"t{i}", dt.datetime(2026, 1, 1), a, b, Decimal(5), "PLN", "PL", "ONLINE", False) for i, (a, b) in enumerate(pairs)]
    graph = FlowGraph.from_transfers(spark.createDataFrame(rows, LEDGER))
    start = {a: int(a[0] == "r") for a in left + right} | {"l4": 1, "l5": 1, "r5": 0}
    got = {r["account"]: r["community_id"] for r in moved_communities(graph, spark.createDataFrame(list(start.items()), "account string, community_id int"), None).collect()}
    assert got == {a: int(a[0] == "r") for a in left + right}
