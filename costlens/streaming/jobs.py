"""Structured Streaming jobs over snapshot loads and reviewer submissions.

Snapshot merge.  Each micro-batch is upserted into the target by snapshot key,
so the target holds one row per key, the latest load, after every batch.  It is
partitioned by stock day and only days that a batch changes are written.  The
merged rows of a batch are completed in a folder of their own, then swapped in.
If the job stops during the swap, the batch runs again after the restart, finds
that folder complete and swaps it in once more, so no row is lost.

Daily totals.  After the merge, the batch recomputes the totals of the days it
touched from the target (partition pruning keeps the read to those days) and
appends them tagged with the batch id; the current total of a day is the one
from the highest batch.

Decision log.  Submissions are validated per micro-batch; valid rows go to the
log and rejected ones to quarantine through file sinks, whose commit log
makes each row land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.sources import sinks
from costlens.sources.decisions import DECISION_COLUMNS, validate_decisions
from costlens.sources.snapshots import SNAPSHOT_COLUMNS
from costlens.sources.tables import ddl

TOTAL_KEY = ["salesorg_id", "soh_date"]


def read_merged_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The current snapshot held by a merge target: one row per key."""
    return spark.read.schema(ddl("stock_snapshot")).parquet(target).select(*SNAPSHOT_COLUMNS)


def day_totals(snapshot: DataFrame) -> DataFrame:
    """Per org and day: stock value, quantity and number of snapshot keys."""
    return snapshot.groupBy(*TOTAL_KEY).agg(
        F.sum("stock_at_map").cast("decimal(28,2)").alias("value"),
        F.sum("stock_on_hand").cast("decimal(28,3)").alias("qty"),
        F.count(F.lit(1)).alias("keys"),
    )


def read_current_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The latest computed totals per org and day."""
    log = spark.read.parquet(totals)
    latest = F.max(F.struct("batch_id", "value", "qty", "keys")).alias("w")
    return log.groupBy(*TOTAL_KEY).agg(latest).select(*TOTAL_KEY, "w.value", "w.qty", "w.keys")


def upsert_batch(target: str, totals: str | None = None, staging: str | None = None):
    """A foreachBatch function that upserts a micro-batch of loads into `target` by snapshot key.

    `staging` is a folder of this stream alone, by default ``<target>_staging``.
    """

    staging = staging or f"{target}_staging"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = complete_attempt(spark, staging, batch_id)
        if staged:
            sinks.swap_days(spark.read.schema(ddl("stock_snapshot")).parquet(staged), target, "soh_date")
        else:
            sinks.upsert_snapshot(batch, target, staging, label=str(batch_id))
        if totals is None:
            return
        days = batch.select("soh_date").distinct()
        touched = read_merged_snapshot(spark, target).join(days, "soh_date", "left_semi")
        day_totals(touched).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(totals)

    return upsert


def complete_attempt(spark: SparkSession, staging: str, batch_id: int) -> str | None:
    """The folder in which an earlier attempt at a batch completed its merged rows, if there is one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{staging}/{batch_id}-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def start_snapshot_merge(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    totals: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream snapshot loads from `source` into the merge target (and daily totals)."""
    reader = spark.readStream.schema(ddl("stock_snapshot"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(upsert_batch(target, totals, f"{checkpoint}/staging"))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_decision_stream(
    spark: SparkSession,
    source: str,
    log: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Stream submissions from `source`: valid rows to `log`, rejected rows to `quarantine`."""
    reader = spark.readStream.schema(ddl("review_decisions"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    validated = validate_decisions(reader.parquet(source))
    outputs = [
        (validated.filter(F.col("reason").isNull()).select(*DECISION_COLUMNS), log, "log"),
        (validated.filter(F.col("reason").isNotNull()), quarantine, "quarantine"),
    ]
    queries = []
    for df, path, name in outputs:
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def read_decision_log(spark: SparkSession, log: str) -> DataFrame:
    """The decision log written by the stream (only committed files are read)."""
    return spark.read.parquet(log).select(*DECISION_COLUMNS)


__all__ = [
    "complete_attempt",
    "day_totals",
    "read_current_totals",
    "read_decision_log",
    "read_merged_snapshot",
    "start_decision_stream",
    "start_snapshot_merge",
    "upsert_batch",
]
