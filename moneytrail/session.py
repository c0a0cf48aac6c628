"""Session helpers: shared storage locations and recommended settings.

Iterative jobs (PageRank, community merging, betweenness) cut their lineage
with reliable checkpoints, and jobs that store results write new table
versions.  Both need a folder that every executor can reach.  The folder is
read from the session (``spark.checkpoint.dir``); only a local-mode session
without one gets a private folder, because there the driver's disk is the
whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for; AQE coalesces small shuffles and splits
# skewed join partitions (one payroll sender can hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running iterative jobs"
            )
        configured = tempfile.mkdtemp(prefix="moneytrail-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path on shared storage for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows read back from a new table on shared storage, so that loops start each round from a short plan."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def ship_by_value(module) -> None:
    """Serialise a module's functions by value, so Python workers running them
    need not have this package installed (only NumPy, pandas and PyArrow)."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
