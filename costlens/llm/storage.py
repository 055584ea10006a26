"""Derived tables that several steps read, kept in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from costlens.session import configured_dir

#: Whether Spark deletes a query's shuffle files when the query ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, deleted when the session's JVM ends.

    A session without that setting gets a temporary folder if it runs on one
    machine; on a cluster the setting is required.
    """
    if configured_dir(spark) is None:
        if not spark.sparkContext.master.startswith(("local[", "local")) or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="costlens-"))
    path = f"{configured_dir(spark)}/costlens-{name}-{uuid.uuid4().hex}"
    held = spark._jvm.org.apache.hadoop.fs.Path(path)
    held.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(held)
    return path


@contextmanager
def _shuffle_files_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files behind each query in the with block, which otherwise stay until the driver collects garbage."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def _written(df: DataFrame, path: str) -> None:
    with _shuffle_files_deleted(df.sparkSession):
        df.write.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and read it from there, so that a lost executor costs no recomputation."""
    path = scratch_path(df.sparkSession, name)
    _written(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like `stored`, for a table that is read only inside the with block and deleted after it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _written(df, path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        held = spark._jvm.org.apache.hadoop.fs.Path(path)
        held.getFileSystem(spark._jsc.hadoopConfiguration()).delete(held, True)


@contextmanager
def stored_by(df: DataFrame, key: str, name: str) -> Iterator[DataFrame]:
    """Like `stored`, for a table that merge joins on `key` read several times inside the with block; they shuffle only the other side."""
    spark = df.sparkSession
    table, buckets = f"{name}_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _shuffle_files_deleted(spark):
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", scratch_path(spark, name)).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")  # its files go with the session
