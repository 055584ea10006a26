"""Table sinks: full overwrite, replaced days, per-level outputs, appends and the decision log.

Result tables are Parquet folders.  Tables kept by day are partitioned by it and
written by dynamic partition overwrite: Spark completes the new files in a
staging folder and swaps them in at the end, day by day, so a job that stops
while it computes leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import config
from costlens.session import materialize, shared_dir
from costlens.sources.decisions import DECISION_COLUMNS, record_too_long
from costlens.sources.snapshots import SNAPSHOT_COLUMNS, latest_snapshot
from costlens.sources.tables import ddl


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a result table in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def swap_days(df: DataFrame, path: str, column: str) -> None:
    """Put the days that `df` holds in the place of the same days of a table partitioned by `column`.

    Rows are rebalanced by day first: few files for a small day, several tasks for a large one.
    """
    df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(path)


def replace_days(df: DataFrame, path: str, column: str, first: dt.date, last: dt.date) -> None:
    """Replace the days [first, last] of a table partitioned by `column`; all other days stay.

    A day of the range without new rows ends up empty.
    """
    spark, in_range = df.sparkSession, F.col(column).between(F.lit(first), F.lit(last))
    rows = materialize(df.filter(in_range))
    swap_days(rows, path, column)
    held = spark.read.schema(df.schema).parquet(path).filter(in_range).select(column).distinct()
    emptied = held.join(rows.select(column).distinct(), column, "left_anti").collect()  # no more than the range has days
    for (day,) in emptied:
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={day}")


def write_levels(df: DataFrame, path: str) -> None:
    """One output per hierarchy level: the table partitioned by ``level``."""
    overwrite_table(df, path, ["level"])


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class RecordTooLong(ValueError):
    """A decision record exceeds the largest accepted size."""


def check_record_sizes(df: DataFrame, limit: int = config.MAX_RECORD_CHARS) -> None:
    """Raise if any row's JSON record is longer than `limit` characters.

    The check stops at the first offending row.
    """
    if df.filter(record_too_long(df, limit)).limit(1).count() > 0:
        raise RecordTooLong(f"a decision record is longer than {limit} characters")


def append_decisions(
    validated: DataFrame,
    log_path: str,
    quarantine_path: str,
    limit: int = config.MAX_RECORD_CHARS,
) -> None:
    """Append valid submissions to the decision log and rejected ones, with reason, to quarantine.

    `validated` comes from ``decisions.validate_decisions``.  The whole
    submission is refused if any record is too long.
    """
    check_record_sizes(validated.select(*DECISION_COLUMNS), limit)
    append_table(validated.filter(F.col("reason").isNull()).select(*DECISION_COLUMNS), log_path)
    append_table(validated.filter(F.col("reason").isNotNull()), quarantine_path)


def append_json_records(df: DataFrame, path: str, limit: int = config.MAX_RECORD_CHARS) -> None:
    """Append rows as newline-delimited JSON records, creating the table if absent.

    The whole append is refused if any record is longer than `limit`
    characters; NULL fields are written out so every record carries every key.
    """
    check_record_sizes(df, limit)
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def merged_days(loads: DataFrame, path: str) -> DataFrame:
    """The stock days of the snapshot table at `path` that `loads` change, with the latest load per key."""
    held = loads.sparkSession.read.schema(ddl("stock_snapshot")).parquet(path).select(*SNAPSHOT_COLUMNS)
    new = materialize(latest_snapshot(loads).subtract(held))
    touched = held.join(new.select("soh_date").distinct(), "soh_date", "left_semi")
    return latest_snapshot(touched.select(*SNAPSHOT_COLUMNS).unionByName(new))


def upsert_snapshot(loads: DataFrame, path: str, staging: str | None = None, label: str = "merged") -> None:
    """Merge loads into the snapshot table at `path`, which holds one row per key: the latest load wins.

    The table is partitioned by stock day, and only days that the loads change
    are written.  Their merged rows are completed in a new folder
    ``<staging>/<label>-<id>`` before any old file goes, and that folder is
    removed after the swap.  Should a job stop during the swap, the folder is
    left, and :func:`swap_days` with its rows completes the table.
    """
    spark = loads.sparkSession
    if not exists(spark, path):
        swap_days(latest_snapshot(loads), path, "soh_date")
        return
    made = f"{staging or f'{shared_dir(spark)}/costlens/staging'}/{label}-{uuid.uuid4().hex}"
    merged_days(loads, path).write.parquet(made)
    swap_days(spark.read.schema(ddl("stock_snapshot")).parquet(made), path, "soh_date")
    folder = spark._jvm.org.apache.hadoop.fs.Path(made)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
