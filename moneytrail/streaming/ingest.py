"""Streaming ingest of the raw transfer feed into the ledger.

Feed files land in a folder in batch order; each micro-batch is validated
with the same rules as the batch load, rejected records go to a quarantine
folder, and the first valid copy of every txn_id new to the ledger is
appended.  Everything a micro-batch writes sits under its epoch number and is
overwritten if the epoch is replayed, and ids are checked only against the
base ledger and *earlier* epochs, so a replay after a crash reproduces the same
rows: appends happen exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneytrail.schema import FEED, LEDGER_COLUMNS
from moneytrail.sources import feed as fd
from moneytrail.sources.tables import path_exists


def feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.readStream.schema(FEED).parquet(landing_dir)


def _earlier_appends(spark: SparkSession, appended_dir: str, epoch_id: int) -> DataFrame | None:
    """Transfers appended by epochs before this one; None before the first.  An unreadable table stops the ingest."""
    if epoch_id == 0 or not path_exists(spark, appended_dir):
        return None
    df = spark.read.parquet(appended_dir)
    return df.where(F.col("epoch") < epoch_id).select(*LEDGER_COLUMNS)


def start_feed_ingest(spark: SparkSession, landing_dir: str, base_ledger: DataFrame, out_dir: str,
                      checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting feed files from ``landing_dir``; appends go to ``<out_dir>/appended``."""
    out = out_dir.rstrip("/")

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        conformed = fd.conform_feed_records(batch).persist()
        fd.rejected_feed_records(conformed).withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(
            f"{out}/quarantine/epoch={epoch_id}"
        )
        ledger = base_ledger.select(*LEDGER_COLUMNS)
        earlier = _earlier_appends(spark, f"{out}/appended", epoch_id)
        if earlier is not None:
            ledger = ledger.unionByName(earlier)
        rows = fd.new_transfers(fd.valid_feed_records(conformed), ledger)
        rows.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(f"{out}/appended/epoch={epoch_id}")
        conformed.unpersist()

    writer = feed_stream(spark, landing_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def appended_transfers(spark: SparkSession, out_dir: str) -> DataFrame:
    """All transfers the stream has appended so far."""
    appended = f"{out_dir.rstrip('/')}/appended"
    if not path_exists(spark, appended):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(LEDGER_COLUMNS, [
            "string", "timestamp_ntz", "string", "string", "decimal(18,2)", "string", "string", "string", "boolean"])))
    return spark.read.parquet(appended).select(*LEDGER_COLUMNS)
