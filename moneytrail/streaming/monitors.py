"""Incremental monitors over a stream of arriving transfers.

Transfers arrive as files in a landing folder; late rows (days or weeks after
their timestamp) must still count, so no watermark drops state.  Each monitor
is a stateful streaming aggregation in update mode: every micro-batch emits
the groups it changed, with their full current values, and ``foreachBatch``
writes them under the batch's epoch number.  Rewriting an epoch after a
failure overwrites the same folder, and the checkpoint records which files
were consumed, so a restart neither loses nor double-counts rows.  The
current table is the newest row of every key across epochs.

Per-key state grows with the number of keys (days, sender-days, senders,
account pairs); for large state use the RocksDB state store provider, which
``rocksdb_session`` sets.  Risk scores need it: see ``signal_state``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneytrail.config import DEFAULT, Thresholds
from moneytrail.functions.columns import mean_cents
from moneytrail.operators.alerts import is_structuring
from moneytrail.operators.scoring import score_signals
from moneytrail.schema import LEDGER
from moneytrail.sources.tables import path_exists


def rocksdb_session(spark: SparkSession) -> SparkSession:
    """A session of its own whose streams keep their state in RocksDB; the caller's settings stay as they are."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return session


def transfer_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LEDGER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


# Incremental aggregations: each returns the per-key state a monitor keeps.

def daily_volume_updates(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("txn_date"))
        .agg(F.count(F.lit(1)).alias("daily_txn"), F.sum("amount").alias("daily_amount"))
    )


def sender_day_updates(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("timestamp").isNotNull() & F.col("account_from").isNotNull())
        .groupBy("account_from", F.to_date("timestamp").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def structuring_updates(stream: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    day = F.to_date("timestamp")
    return (
        stream.where(F.col("account_from").isNotNull() & is_structuring(t))
        .groupBy("account_from")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
    )


def flow_edge_updates(stream: DataFrame) -> DataFrame:
    return (
        stream.where(
            F.col("account_from").isNotNull()
            & F.col("account_to").isNotNull()
            & (F.col("account_from") != F.col("account_to"))
        )
        .groupBy(F.col("account_from").alias("src"), F.col("account_to").alias("dst"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    )


def _epoch_writer(out_dir: str, shape=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = shape(batch) if shape else batch
        rows.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/epoch={epoch_id}"
        )

    return write


def start_monitor(updates: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                  shape=None) -> StreamingQuery:
    """Run a monitor, writing each micro-batch's changed keys under ``out_dir``."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _epoch_writer(out_dir, shape)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshots_dir(out_dir: str) -> str:
    return out_dir.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[int, DataFrame | None]:
    from moneytrail.sources.tables import _fs_and_path

    fs, path = _fs_and_path(spark, _snapshots_dir(out_dir))
    if not fs.exists(path):
        return -1, None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    if not done:
        return -1, None
    upto = max(done)
    return upto, spark.read.parquet(f"{_snapshots_dir(out_dir)}/upto={upto}")


def current(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Newest row of every key: the latest compacted snapshot plus the epochs written after it."""
    upto, snapshot = _latest_snapshot(spark, out_dir)
    epochs = spark.read.parquet(out_dir).where(F.col("epoch") > upto) if path_exists(spark, out_dir) else None
    parts = [p for p in (snapshot, epochs) if p is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    w = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "epoch")


def compact(spark: SparkSession, out_dir: str, keys: list[str]) -> int:
    """Write the current table as a snapshot up to the newest epoch, so later reads skip
    the epochs before it.  Returns that epoch (-1 when nothing was written yet).
    Epoch folders are left in place; removing them is up to the operator."""
    if not path_exists(spark, out_dir):
        return -1
    newest = spark.read.parquet(out_dir).agg(F.max("epoch")).first()[0]
    if newest is None:
        return -1
    state = current(spark, out_dir, keys, "k string")
    state.withColumn("epoch", F.lit(int(newest))).write.mode("overwrite").parquet(
        f"{_snapshots_dir(out_dir)}/upto={int(newest)}"
    )
    return int(newest)


# Final shapes of the monitored tables.

def velocity_alerts_table(state: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    return state.where(F.col("txn_count") > t.velocity_max_per_day).select(
        "account_from", "txn_date", "txn_count", "total_amount", "first_ts", "last_ts"
    )


def structuring_alerts_table(state: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    return state.where(F.col("txn_count") >= t.structuring_min_txn)


def flow_edges_table(state: DataFrame) -> DataFrame:
    return state.select(
        "src",
        "dst",
        "txn_count",
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)").alias("weight"),
        mean_cents(F.col("_sum"), F.col("_n")).cast("decimal(18,2)").alias("avg_amount"),
    )


def risk_scores_table(state: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    return score_signals(state, t)
