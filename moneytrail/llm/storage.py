"""What operators need of the cluster: shared storage for intermediate rows, and this package on the workers."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_path

#: Rows of one or two ids, so some tens of megabytes.
MOST_BROADCAST_ROWS = 1_000_000
PACKAGE = Path(__file__).resolve().parents[1]


def saved(df: DataFrame) -> DataFrame:
    """The same rows read back from the checkpoint folder, so that later steps don't compute them again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows read back from a new Parquet table in the checkpoint folder: smaller than a checkpoint, and read by column."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """Marks a stored table of ids for broadcasting if it has few enough rows; otherwise Spark picks the join."""
    return F.broadcast(df) if df.count() <= most_rows else df


@lru_cache(maxsize=None)
def _ship(application: str) -> None:
    """Give every Python worker of the running application this package, as ``--py-files`` would."""
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{PACKAGE.name}-{application}", "zip", PACKAGE.parent, PACKAGE.name)
    SparkContext._active_spark_context.addPyFile(archive)


def _releasing(run: Callable) -> Callable:
    """``run``, which gives its memory back at the end: a Python worker stays for later tasks and would keep it from its executor."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim:
                trim(0)

    return mapped


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with functions of this package."""
    _ship(df.sparkSession.sparkContext.applicationId)
    return df.mapInArrow(_releasing(run), schema)
