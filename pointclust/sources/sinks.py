"""Storing results without ever overwriting.

A target is either a catalog table name or a Parquet path (anything with '/' or ':'). The
existence check comes first so a job can stop before computing anything, and the write itself
uses ``errorifexists`` so a table that appears in between is still never replaced.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, using only the public reader API."""
    try:
        spark.read.format("parquet").schema("_probe int").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def table_exists(spark: SparkSession, target: str) -> bool:
    if is_path(target):
        return path_exists(spark, target)
    return spark.catalog.tableExists(target)


def write_new(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Create the target; fails if it already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def write_if_absent(df: DataFrame, target: str) -> bool:
    """Store df as a new table. If the target exists, report it and leave it untouched."""
    spark = df.sparkSession
    if table_exists(spark, target):
        log.warning("table %s already exists; nothing written", target)
        return False
    write_new(df, target)
    return True


def read_target(spark: SparkSession, target: str) -> DataFrame:
    if is_path(target):
        return spark.read.parquet(target)
    return spark.table(target)


def write_snapshot(df: DataFrame, folder: str, partition_by: list[str], snapshot_id: str) -> None:
    """Add a complete new snapshot under folder/snapshot=<id>, partitioned further by partition_by.

    Files become visible only at job commit, so a failed run leaves no partial snapshot, and
    earlier snapshots are never touched. Readers take the newest committed snapshot.
    """
    (df.withColumn("snapshot", F.lit(snapshot_id))
       .write.mode("append").partitionBy("snapshot", *partition_by).parquet(folder))


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the newest snapshot in a folder written by write_snapshot."""
    df = spark.read.parquet(folder)
    latest = df.agg(F.max("snapshot")).first()[0]
    return df.where(F.col("snapshot") == F.lit(latest)).drop("snapshot")


def store_current(df: DataFrame, folder: str) -> DataFrame:
    """Store the rows as the folder's newest version and return them.

    Storing again never fails and never mixes versions, also after a write that was stopped.
    """
    write_snapshot(df, folder, [], f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    return read_latest_snapshot(df.sparkSession, folder)


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Store tables under root as its next version, all or none, and return the folder that holds them.

    A version counts once it is recorded, by one row in one file, after all its tables are written. A run that
    stops before leaves the last version in force. Earlier versions stay, so jobs that read them can finish.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, rows in tables.items():
        write_new(rows, f"{root}/versions/{version}/{name}.parquet")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{root}/published")
    return f"{root}/versions/{version}"


def published_tables(spark: SparkSession, root: str) -> str | None:
    """The folder of the version in force, with a ``<name>.parquet`` for each table; None before the first."""
    if not path_exists(spark, f"{root}/published"):
        return None
    return f"{root}/versions/{spark.read.parquet(f'{root}/published').agg(F.max('version')).first()[0]}"


def replace_folder(df: DataFrame, folder: str, partition_by: list[str]) -> None:
    """Make the rows the whole content of a folder.

    They are written beside it first. Then what the folder held moves to a neighbour whose name starts with
    '_replaced', which Spark's readers skip, and the new files take its place. Nothing is deleted.
    """
    parent, name = folder.rstrip("/").rsplit("/", 1)
    stamp = uuid.uuid4().hex
    new, old = f"{parent}/_new-{name}-{stamp}", f"{parent}/_replaced-{name}-{stamp}"
    df.write.partitionBy(*partition_by).parquet(new)
    context = df.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(path(folder)) and not files.rename(path(folder), path(old)):
        raise OSError(f"{folder} cannot be moved aside; the new rows are in {new}")
    if not files.rename(path(new), path(folder)):
        raise OSError(f"{folder} cannot be replaced; the new rows are in {new}")


def written_flag(spark: SparkSession, written: bool) -> DataFrame:
    return spark.range(1).select(F.lit(bool(written)).alias("written"))
