"""Jobs of the graph stage: build and store the flow graph, compute and store metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT, Thresholds
from moneytrail.operators.graph import betweenness as bc
from moneytrail.operators.graph import communities as cm
from moneytrail.operators.graph import edges as ge
from moneytrail.operators.graph import rank_updates, roles
from moneytrail.operators.graph.merging import merged_communities
from moneytrail.operators.graph.metrics import graph_metrics as compute_metrics
from moneytrail.operators.graph.moving import moved_communities
from moneytrail.operators.graph.pagerank import pagerank
from moneytrail.plans.load_jobs import load_feed
from moneytrail.session import scratch_path, stored
from moneytrail.sources.ledger import Ledger
from moneytrail.sources.tables import read_latest, read_table, upsert, write_version


def _graph(spark: SparkSession, data_dir: str) -> ge.FlowGraph:
    return ge.FlowGraph.from_transfers(read_table(spark, data_dir, "transfers"))


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted edge per ordered pair of different accounts."""
    return ge.flow_edges(read_table(spark, data_dir, "transfers"))


def flow_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph accounts with stored risk score and level, or the no-alert default."""
    return ge.flow_vertices(flow_edges(spark, data_dir), read_table(spark, data_dir, "score_snapshot"))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, edges and density of the flow graph."""
    return ge.graph_summary(_graph(spark, data_dir))


def top_degree_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accounts with the most counterparties, with their stored level."""
    return ge.top_degree_accounts(flow_edges(spark, data_dir), read_table(spark, data_dir, "score_snapshot"))


def alerted_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph accounts with any stored risk level."""
    return ge.alerted_vertices(flow_vertices(spark, data_dir))


def degree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree in counterparties and degree centrality."""
    return ge.degree_metrics(_graph(spark, data_dir))


def store_graph(txns: DataFrame, scores: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Build the graph, store edges and vertices under ``location`` and read them back."""
    edges = ge.flow_edges(txns)
    vertices = ge.with_stored_risk(ge.graph_accounts(edges), scores)
    ge.store_graph(edges, vertices, location)
    return ge.read_graph(txns.sparkSession, location)


def store_flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flow graph's vertices and edges and return the edges as read back."""
    edges, _ = store_graph(
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "score_snapshot"),
        scratch_path(spark, "flow-graph"),
    )
    return edges


def build_graph(txns: DataFrame, scores: DataFrame, location: str, t: Thresholds = DEFAULT) -> DataFrame:
    """Build and store the graph with risk on its vertices; store the top-degree report.

    Returns one row: nodes, edges, density and the number of alerted vertices.
    """
    spark = txns.sparkSession
    edges, vertices = store_graph(txns, scores, location)
    ge.top_degree_accounts(edges, scores, t).write.mode("overwrite").parquet(f"{location.rstrip('/')}/top_degree")
    graph = ge.FlowGraph.from_edges(edges)
    alerted = ge.alerted_vertices(vertices).count()
    return spark.createDataFrame(
        [(graph.n, graph.m, ge.density(graph.n, graph.m), alerted)],
        "nodes bigint, edges bigint, density double, alerted bigint",
    )


def build_flow_graph_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and summarise the money-flow graph."""
    return build_graph(
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "score_snapshot"),
        scratch_path(spark, "flow-graph"),
    )


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow-weighted PageRank iterated to the tolerance rule."""
    return pagerank(_graph(spark, data_dir))


def pagerank_fixed_steps(spark: SparkSession, data_dir: str, steps: int = DEFAULT.pagerank_fixed_steps) -> DataFrame:
    """Flow-weighted PageRank for a fixed number of steps."""
    return pagerank(_graph(spark, data_dir), steps=steps)


def flow_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact normalised betweenness with total flow as edge length."""
    return bc.betweenness(_graph(spark, data_dir))


def sampled_betweenness(spark: SparkSession, data_dir: str, pivots: int = 256) -> DataFrame:
    """Betweenness estimated from a hash-chosen sample of source accounts."""
    return bc.sampled_betweenness(_graph(spark, data_dir), pivots=pivots)


def greedy_modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy modularity communities, identical to one-merge-at-a-time merging."""
    result, _ = cm.greedy_modularity(_graph(spark, data_dir))
    return result.select("account", "community_id")


def community_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of greedy communities and the partition's modularity."""
    graph = _graph(spark, data_dir)
    result, _ = cm.greedy_modularity(graph)
    return cm.modularity(graph, result)


def network_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles recomputed from stored metrics beside the stored role."""
    return roles.network_roles(read_table(spark, data_dir, "metric_snapshot"))


def role_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.role_distribution(read_table(spark, data_dir, "metric_snapshot"))


def blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored graph accounts with a central role and no alert."""
    return roles.blind_spots(read_table(spark, data_dir, "metric_snapshot"))


def graph_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account network metrics, role and stored risk for every graph account."""
    return compute_metrics(_graph(spark, data_dir), read_table(spark, data_dir, "score_snapshot"))


def analyze_graph(txns: DataFrame, scores: DataFrame, initial: DataFrame, table_dir: str,
                  t: Thresholds = DEFAULT, graph: ge.FlowGraph | None = None) -> DataFrame:
    """Compute fresh metrics, upsert them into the metric table in ``table_dir``
    (newest version, or ``initial`` when new), and store role counts and blind spots.

    ``graph`` is the flow graph of the transfers, if it has been built already."""
    spark = txns.sparkSession
    fresh = compute_metrics(graph or ge.FlowGraph.from_transfers(txns), scores, t)
    current = read_latest(spark, f"{table_dir}/graph_metrics")
    base = current if current is not None else initial
    path = write_version(upsert(base, fresh.select(*initial.columns), "account"), f"{table_dir}/graph_metrics")
    stored = spark.read.parquet(path)
    roles.role_distribution(stored).write.mode("overwrite").parquet(f"{table_dir}/role_distribution")
    roles.blind_spots(stored).write.mode("overwrite").parquet(f"{table_dir}/blind_spots")
    return stored


def analyze_flow_graph_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph metrics from the ledger and upsert them into the stored metric table."""
    return analyze_graph(
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "score_snapshot"),
        read_table(spark, data_dir, "metric_snapshot"),
        scratch_path(spark, "graph-analysis"),
    ).orderBy(F.desc_nulls_last("pagerank"), F.asc("account"))


def community_parallel_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community count and modularity when many communities merge each round.

    Set beside community_modularity, it shows how far the faster parallel merge
    drifts from the one-at-a-time partition on the same graph.
    """
    graph = _graph(spark, data_dir)
    return cm.modularity(graph, merged_communities(graph))


def update_ranks_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, bring the stored ranks up to date from what it changed, and show both ranks of every account."""
    ledger = Ledger(read_table(spark, data_dir, "transfers"), scratch_path(spark, "ledger"))
    ranks_dir = scratch_path(spark, "ranks")
    before = stored(ge.flow_edges(ledger.current()))
    write_version(rank_updates.rank_weights(before), ranks_dir)
    load_feed(read_table(spark, data_dir, "transfer_feed"), ledger)
    old = read_latest(spark, ranks_dir)
    write_version(rank_updates.updated_weights(old, before, stored(ge.flow_edges(ledger.current()))), ranks_dir)
    new = rank_updates.ranks(read_latest(spark, ranks_dir)).withColumnRenamed("rank", "new_rank")
    old = rank_updates.ranks(old).withColumnRenamed("rank", "old_rank")
    return new.join(old, "account", "left").select("account", "old_rank", "new_rank")


def refined_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged communities after single accounts have moved to where they fit better, with the merged one beside each."""
    graph = _graph(spark, data_dir)
    merged = stored(merged_communities(graph))
    return moved_communities(graph, merged).join(merged.withColumnRenamed("community_id", "merged_id"), "account")
