"""Spark session defaults for running costlens jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "costlens", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    On a cluster leave `master` unset so the launcher's value applies, and
    size ``spark.sql.shuffle.partitions`` to the data (adaptive execution
    coalesces small partitions and splits skewed ones at run time).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def configured_dir(spark: SparkSession) -> str | None:
    """The shared folder the session names, if any.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) comes first;
    a session that names only Spark's default streaming checkpoint root
    (``spark.sql.streaming.checkpointLocation``) uses that.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    )
    return path.rstrip("/") if path else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints and materialised intermediates go there, never to a
    machine-local temporary folder.
    """
    path = configured_dir(spark)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once under the shared checkpoint folder and read it from there.

    For a derived table that a job reads several times (the review view of a
    drill-down, a capped queue, model training rows): it is computed once,
    its lineage is cut, and a lost executor re-reads the files instead of
    recomputing the pipeline.  The copy is deleted when the session's JVM ends.  When the session names no shared folder, the
    plan is returned as it is: every reader recomputes it, which gives the
    same rows, only slower.
    """
    spark = df.sparkSession
    if configured_dir(spark) is None:
        return df
    path = f"{shared_dir(spark)}/costlens/materialized/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
