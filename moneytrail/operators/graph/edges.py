"""The directed money-flow graph: one weighted edge per ordered pair of accounts.

Vertices are the edge endpoints only, so an account with nothing but
self-transfers is not in the graph.  Edge and vertex tables are plain
DataFrames; the graph size (n, m) is read once as two scalars.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.config import DEFAULT, Thresholds
from moneytrail.functions.columns import mean_cents
from moneytrail.sources.tables import read_latest, write_version


def flow_edges(txns: DataFrame) -> DataFrame:
    """One row per ordered pair of different, non-null accounts: count, total weight, mean."""
    return (
        txns.where(
            F.col("account_from").isNotNull()
            & F.col("account_to").isNotNull()
            & (F.col("account_from") != F.col("account_to"))
        )
        .groupBy(F.col("account_from").alias("src"), F.col("account_to").alias("dst"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("_sum"),
            F.count("amount").alias("_n"),
        )
        .select(
            "src",
            "dst",
            "txn_count",
            F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)").alias("weight"),
            mean_cents(F.col("_sum"), F.col("_n")).cast("decimal(18,2)").alias("avg_amount"),
        )
    )


def graph_accounts(edges: DataFrame) -> DataFrame:
    """Distinct edge endpoints as a one-column ``account`` table."""
    return edges.select(F.explode(F.array("src", "dst")).alias("account")).distinct()


def with_stored_risk(vertices: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach the stored score and level (exact account match), or 0 and 'NO ALERT'."""
    s = scores.select("account", F.col("score").alias("_score"), F.col("level").alias("_level"))
    return vertices.join(s, on="account", how="left").select(
        "account",
        F.coalesce(F.col("_score"), F.lit(0)).cast("int").alias("risk_score"),
        F.coalesce(F.col("_level"), F.lit("NO ALERT")).alias("risk_level"),
    )


def flow_vertices(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Graph accounts with their stored risk score and level, or the no-alert default."""
    return with_stored_risk(graph_accounts(edges), scores)


def degree_counts(edges: DataFrame) -> DataFrame:
    """In- and out-degree in distinct counterparties, one row per vertex."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("account"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("account"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.account").alias("account")).agg(
        F.sum("e.i").cast("int").alias("in_degree"), F.sum("e.o").cast("int").alias("out_degree")
    )


def graph_size(edges: DataFrame) -> tuple[int, int]:
    """(nodes, edges) of the graph, computed in one aggregation."""
    ends = edges.select(
        F.explode(F.array(F.struct(F.col("src").alias("a"), F.lit(1).alias("e")), F.struct(F.col("dst").alias("a"), F.lit(0).alias("e")))).alias("x")
    )
    row = ends.agg(F.count_distinct("x.a").alias("n"), F.coalesce(F.sum("x.e"), F.lit(0)).alias("m")).first()
    return int(row["n"]), int(row["m"])


@dataclass
class FlowGraph:
    """Edges and vertices of the flow graph with its size, edges kept in memory."""

    edges: DataFrame
    n: int
    m: int

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "FlowGraph":
        edges = edges.persist()
        n, m = graph_size(edges)
        return cls(edges=edges, n=n, m=m)

    @classmethod
    def from_transfers(cls, txns: DataFrame) -> "FlowGraph":
        return cls.from_edges(flow_edges(txns))

    def accounts(self) -> DataFrame:
        return graph_accounts(self.edges)

    def release(self) -> None:
        self.edges.unpersist()


def density(n: int, m: int) -> float:
    return float(m) / (n * (n - 1)) if n >= 2 else 0.0


def graph_summary(graph: FlowGraph) -> DataFrame:
    """One row: nodes, edges and density m / (n(n-1)) (0 below two nodes)."""
    spark = graph.edges.sparkSession
    return spark.createDataFrame(
        [(graph.n, graph.m, density(graph.n, graph.m))], "nodes bigint, edges bigint, density double"
    )


def degree_metrics(graph: FlowGraph) -> DataFrame:
    """In- and out-degree and degree centrality (in + out) / (n - 1) per vertex."""
    scale = 1.0 / (graph.n - 1) if graph.n > 1 else 0.0
    return degree_counts(graph.edges).select(
        "account",
        "in_degree",
        "out_degree",
        ((F.col("in_degree") + F.col("out_degree")).cast("double") * F.lit(scale)).alias("degree_centrality"),
    )


def top_degree_accounts(edges: DataFrame, scores: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The ``top_degree_k`` vertices with the most counterparties, with their stored level."""
    deg = degree_counts(edges).select(
        "account", (F.col("in_degree") + F.col("out_degree")).cast("long").alias("degree")
    )
    top = deg.orderBy(F.desc("degree"), F.asc("account")).limit(t.top_degree_k)
    return (
        with_stored_risk(top.select("account"), scores)
        .join(top, on="account")
        .select("account", "degree", "risk_level")
        .orderBy(F.desc("degree"), F.asc("account"))
    )


def alerted_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices carrying any stored level (LOW included)."""
    return vertices.where(F.col("risk_level") != F.lit("NO ALERT"))


def store_graph(edges: DataFrame, vertices: DataFrame, location: str) -> tuple[str, str]:
    """Write edges and vertices as new versions under ``location``; return their paths."""
    base = location.rstrip("/")
    return write_version(edges, f"{base}/edges"), write_version(vertices, f"{base}/vertices")


def read_graph(spark, location: str) -> tuple[DataFrame, DataFrame]:
    """The newest stored (edges, vertices) under ``location``."""
    base = location.rstrip("/")
    edges, vertices = read_latest(spark, f"{base}/edges"), read_latest(spark, f"{base}/vertices")
    if edges is None or vertices is None:
        raise FileNotFoundError(f"no stored graph under {location}")
    return edges, vertices


_EDGES_SQL = """
SELECT account_from AS src, account_to AS dst, COUNT(*) AS txn_count, COALESCE(SUM(amount), 0) AS weight,
       CAST(CASE WHEN COUNT(amount) > 0 THEN sign(SUM(amount)) *
            ((2 * abs(CAST(SUM(amount) * 100 AS HUGEINT)) + COUNT(amount)) // (2 * COUNT(amount))) / 100.0
       END AS DECIMAL(18,2)) AS avg_amount
FROM transfers
WHERE account_from IS NOT NULL AND account_to IS NOT NULL AND account_from <> account_to
GROUP BY account_from, account_to
"""

FLOW_EDGES_SQL = _EDGES_SQL
STORE_FLOW_GRAPH_SQL = _EDGES_SQL

_VERTICES_SQL = f"""
WITH e AS ({_EDGES_SQL}), v AS (SELECT src AS account FROM e UNION SELECT dst FROM e)
SELECT v.account, CAST(COALESCE(s.score, 0) AS INTEGER) AS risk_score, COALESCE(s.level, 'NO ALERT') AS risk_level
FROM v LEFT JOIN score_snapshot s ON s.account = v.account
"""

FLOW_VERTICES_SQL = _VERTICES_SQL

ALERTED_VERTICES_SQL = f"SELECT * FROM ({_VERTICES_SQL}) WHERE risk_level <> 'NO ALERT'"

GRAPH_SUMMARY_SQL = f"""
WITH e AS ({_EDGES_SQL}), v AS (SELECT src AS account FROM e UNION SELECT dst FROM e),
c AS (SELECT (SELECT COUNT(*) FROM v) AS nodes, (SELECT COUNT(*) FROM e) AS edges)
SELECT nodes, edges, CASE WHEN nodes >= 2 THEN edges / (nodes * (nodes - 1.0)) ELSE 0.0 END AS density FROM c
"""

BUILD_FLOW_GRAPH_RUN_SQL = f"""
WITH e AS ({_EDGES_SQL}), v AS (SELECT src AS account FROM e UNION SELECT dst FROM e),
c AS (SELECT (SELECT COUNT(*) FROM v) AS nodes, (SELECT COUNT(*) FROM e) AS edges)
SELECT nodes, edges, CASE WHEN nodes >= 2 THEN edges / (nodes * (nodes - 1.0)) ELSE 0.0 END AS density,
       (SELECT COUNT(*) FROM ({ALERTED_VERTICES_SQL})) AS alerted
FROM c
"""

DEGREE_METRICS_SQL = f"""
WITH e AS ({_EDGES_SQL}),
d AS (SELECT account, SUM(i) AS in_degree, SUM(o) AS out_degree FROM (
        SELECT src AS account, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e) GROUP BY account),
n AS (SELECT COUNT(*) AS n FROM d)
SELECT account, CAST(in_degree AS INTEGER) AS in_degree, CAST(out_degree AS INTEGER) AS out_degree,
       CASE WHEN n > 1 THEN (in_degree + out_degree) / (n - 1.0) ELSE 0.0 END AS degree_centrality
FROM d, n
"""

TOP_DEGREE_ACCOUNTS_SQL = f"""
WITH e AS ({_EDGES_SQL}),
d AS (SELECT account, COUNT(*) AS degree FROM (SELECT src AS account FROM e UNION ALL SELECT dst FROM e)
      GROUP BY account)
SELECT d.account, d.degree, COALESCE(s.level, 'NO ALERT') AS risk_level
FROM d LEFT JOIN score_snapshot s ON s.account = d.account
ORDER BY degree DESC, account LIMIT 5
"""
