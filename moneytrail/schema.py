"""Explicit schemas of the stored tables and of the derived tables."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

LEDGER = StructType(
    [
        StructField("txn_id", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("account_from", StringType()),
        StructField("account_to", StringType()),
        StructField("amount", MONEY),
        StructField("currency", StringType()),
        StructField("country", StringType()),
        StructField("channel", StringType()),
        StructField("flagged", BooleanType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

FEED = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("file_name", StringType()),
        StructField("seq", IntegerType()),
        StructField("received_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

RISK_SCORES = StructType(
    [
        StructField("account", StringType()),
        StructField("score", IntegerType()),
        StructField("level", StringType()),
        StructField("signals", StringType()),
    ]
)

GRAPH_METRICS = StructType(
    [
        StructField("account", StringType()),
        StructField("degree_centrality", DoubleType()),
        StructField("in_degree", IntegerType()),
        StructField("out_degree", IntegerType()),
        StructField("pagerank", DoubleType()),
        StructField("betweenness", DoubleType()),
        StructField("community_id", IntegerType()),
        StructField("network_role", StringType()),
        StructField("risk_score", IntegerType()),
        StructField("risk_level", StringType()),
    ]
)

LOOKUP_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("endpoint", StringType()),
        StructField("account_id", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "transfers": LEDGER,
    "transfer_feed": FEED,
    "score_snapshot": RISK_SCORES,
    "metric_snapshot": GRAPH_METRICS,
    "lookup_requests": LOOKUP_REQUESTS,
}
