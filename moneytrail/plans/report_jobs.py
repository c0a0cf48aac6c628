"""Jobs of the analytical reports, and the report run that stores and times them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from moneytrail.config import DEFAULT, Thresholds
from moneytrail.operators import reports
from moneytrail.session import scratch_path
from moneytrail.sources.tables import read_table


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sender: amounts, codes used, active span, segment and pace."""
    return reports.account_profile(read_table(spark, data_dir, "transfers"))


def account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders ranked by total sent with share and cumulative share."""
    return reports.account_ranking(read_table(spark, data_dir, "transfers"))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, change and moving mean; anomalies against the rounded mean."""
    return reports.daily_volume_trend(read_table(spark, data_dir, "transfers"))


def daily_volume_trend_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume trend with anomalies judged against the exact mean."""
    return reports.daily_volume_trend(read_table(spark, data_dir, "transfers"), round_mean=False)


def top_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest pair flows, ties at the last place kept."""
    return reports.top_flows(read_table(spark, data_dir, "transfers"))


def top_flows_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the ten largest pair flows, without dates."""
    return reports.top_flows_limit(read_table(spark, data_dir, "transfers"))


def account_risk_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's activity beside its stored risk score."""
    return reports.account_risk_view(
        read_table(spark, data_dir, "transfers"), read_table(spark, data_dir, "score_snapshot")
    )


RUN_SCHEMA = StructType(
    [StructField("report", StringType()), StructField("row_count", LongType()), StructField("elapsed_ms", LongType())]
)


def run_reports(txns: DataFrame, scores: DataFrame, out_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    """Compute the five reports as the timing run does, write each as a table under
    ``out_dir`` and return one row per report with its row count and wall time."""
    spark = txns.sparkSession
    plans = {
        "account_profile": lambda: reports.account_profile(txns, t),
        "account_ranking": lambda: reports.account_ranking(txns),
        "daily_volume_trend": lambda: reports.daily_volume_trend(txns, t, round_mean=False),
        "top_flows": lambda: reports.top_flows_limit(txns, t),
        "account_risk_view": lambda: reports.account_risk_view(txns, scores, t),
    }
    rows = []
    for name, build in plans.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        start = time.perf_counter()
        build().write.mode("overwrite").parquet(path)
        elapsed = int(round((time.perf_counter() - start) * 1000))
        rows.append((name, spark.read.parquet(path).count(), elapsed))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def analysis_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, store and time the five analytical reports."""
    return run_reports(
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "score_snapshot"),
        scratch_path(spark, "reports"),
    )
