"""Streaming jobs: any batch split, stop and restart, and replayed batches."""

from __future__ import annotations

import tempfile

import pytest
from compare import compare

from costlens.sources import sinks
from costlens.sources.decisions import valid_decisions, validate_decisions
from costlens.sources.snapshots import SNAPSHOT_KEY, latest_snapshot
from costlens.sources.tables import ddl, read_table
from costlens.streaming import jobs


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="costlens-stream-")


def test_snapshot_merge_survives_restart(spark, small_dir, folder):
    stock = read_table(spark, small_dir, "stock_snapshot")
    first, second = stock.randomSplit([0.5, 0.5], seed=7)
    src = f"{folder}/src"
    first.repartition(3).write.parquet(f"{src}/part=1")
    target, ckpt, totals = f"{folder}/target", f"{folder}/ckpt", f"{folder}/totals"
    q = jobs.start_snapshot_merge(spark, f"{src}/*", target, ckpt, totals, max_files_per_trigger=1)
    q.awaitTermination()
    second.repartition(3).write.parquet(f"{src}/part=2")
    q = jobs.start_snapshot_merge(spark, f"{src}/*", target, ckpt, totals, max_files_per_trigger=2)
    q.awaitTermination()
    merged = jobs.read_merged_snapshot(spark, target)
    assert spark.read.parquet(target).groupBy(*SNAPSHOT_KEY).count().filter("count > 1").count() == 0
    expected = latest_snapshot(stock)
    assert compare(merged.columns, rows(merged), expected.columns, rows(expected)) == []
    got_totals = jobs.read_current_totals(spark, totals)
    want_totals = jobs.day_totals(expected)
    assert compare(got_totals.columns, rows(got_totals), want_totals.columns, rows(want_totals)) == []


def test_replayed_batch_changes_nothing(spark, small_dir, folder):
    stock = read_table(spark, small_dir, "stock_snapshot")
    upsert = jobs.upsert_batch(f"{folder}/target", f"{folder}/totals")
    upsert(stock, 0)
    upsert(stock, 0)
    merged = jobs.read_merged_snapshot(spark, f"{folder}/target")
    expected = latest_snapshot(stock)
    assert compare(merged.columns, rows(merged), expected.columns, rows(expected)) == []


def test_batch_cut_off_in_its_swap_is_completed(spark, small_dir, folder):
    """The first attempt loses a day of the target after its merged rows were complete."""
    stock = read_table(spark, small_dir, "stock_snapshot")
    day = stock.selectExpr("max(soh_date)").first()[0]
    first, second = stock.randomSplit([0.5, 0.5], seed=5)
    target, staging = f"{folder}/target", f"{folder}/staging"
    upsert = jobs.upsert_batch(target, staging=staging)
    upsert(first, 0)
    sinks.merged_days(second, target).write.parquet(f"{staging}/1-attempt")
    spark.createDataFrame([], ddl("stock_snapshot")).drop("soh_date").write.mode("overwrite").parquet(f"{target}/soh_date={day}")
    upsert(second, 1)
    merged, expected = jobs.read_merged_snapshot(spark, target), latest_snapshot(stock)
    assert compare(merged.columns, rows(merged), expected.columns, rows(expected)) == []


def test_decision_stream_appends_each_valid_row_once(spark, small_dir, folder):
    raw = read_table(spark, small_dir, "review_decisions")
    first, second = raw.randomSplit([0.6, 0.4], seed=3)
    src = f"{folder}/src"
    first.repartition(2).write.parquet(f"{src}/part=1")
    log, quarantine, ckpt = f"{folder}/log", f"{folder}/quarantine", f"{folder}/ckpt"
    for q in jobs.start_decision_stream(spark, f"{src}/*", log, quarantine, ckpt, 1):
        q.awaitTermination()
    second.repartition(2).write.parquet(f"{src}/part=2")
    for q in jobs.start_decision_stream(spark, f"{src}/*", log, quarantine, ckpt, 1):
        q.awaitTermination()
    got = jobs.read_decision_log(spark, log)
    want = valid_decisions(validate_decisions(raw))
    assert compare(got.columns, rows(got), want.columns, rows(want)) == []
    rejected = validate_decisions(raw).filter("reason is not null").count()
    assert spark.read.parquet(quarantine).count() == rejected
