"""Streaming jobs run to completion over a data folder.

Each run streams the table with an available-now trigger into a fresh folder
under the session's shared checkpoint folder, waits for the stream to drain,
and returns the resulting table.  The same functions, started without the
available-now trigger, keep a long-running table up to date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from costlens.session import shared_dir
from costlens.sources.tables import table_path
from costlens.streaming import jobs


def stream_source(data_dir: str, name: str) -> str:
    """A stream source path for an input table stored as one file or a folder of files."""
    return table_path(data_dir, name) + "*"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a streaming job under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/costlens/{job}/{uuid.uuid4().hex}"


def snapshot_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot loads into a table holding the latest load per key."""
    run = run_folder(spark, "snapshot_merge")
    q = jobs.start_snapshot_merge(
        spark, stream_source(data_dir, "stock_snapshot"), f"{run}/target", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return jobs.read_merged_snapshot(spark, f"{run}/target")


def stream_daily_stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot loads and keep per org and day totals of the current stock."""
    run = run_folder(spark, "stock_totals")
    q = jobs.start_snapshot_merge(
        spark, stream_source(data_dir, "stock_snapshot"), f"{run}/target",
        f"{run}/checkpoint", totals=f"{run}/totals",
    )
    q.awaitTermination()
    return jobs.read_current_totals(spark, f"{run}/totals")


def decision_log_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviewer submissions into the decision log, quarantining invalid ones."""
    run = run_folder(spark, "decision_log")
    queries = jobs.start_decision_stream(
        spark, stream_source(data_dir, "review_decisions"), f"{run}/log",
        f"{run}/quarantine", f"{run}/checkpoint",
    )
    for q in queries:
        q.awaitTermination()
    return jobs.read_decision_log(spark, f"{run}/log")
