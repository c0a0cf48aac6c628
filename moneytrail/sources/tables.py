"""Reading stored tables and writing result tables as versions.

Parquet has no MERGE, and a path cannot be overwritten while it is read, so a
stored table is a folder of numbered versions; writers add a new version and
readers take the newest complete one.  One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneytrail.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared column types."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists; storage errors are raised."""
    fs, path = _fs_and_path(spark, location)
    return fs.exists(path)


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions (folders with a _SUCCESS marker) of a stored table."""
    fs, path = _fs_and_path(spark, table_dir)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = list_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={versions[-1]:06d}")


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table in ``table_dir``; return its path."""
    spark = df.sparkSession
    versions = list_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{table_dir.rstrip('/')}/version={nxt:06d}"
    df.write.mode("errorifexists").parquet(target)
    return target


def upsert(existing: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``existing`` with the same key; others are kept.

    Keys absent from the update stay exactly as stored.  Key uniqueness in
    ``updates`` is the caller's job.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = existing.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*existing.columns))
