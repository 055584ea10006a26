"""How often jobs read and shuffle the stock panel, which decides what they cost on large tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costlens.operators import outcomes
from costlens.plans import build, followup, peer


def plan(df) -> list[str]:
    """Lines of the physical plan, from the result down to the scans."""
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def stock_scans(df) -> int:
    return sum("FileScan" in line and "loaded_at" in line for line in plan(df))


def test_backtest_never_gathers_the_ledger(spark, small_dir):
    day = dt.date(2026, 5, 10)
    detected = spark.createDataFrame(
        [("1060", s, "A1", day, z) for s, z in (("1", 3.0), ("2", 0.5), ("3", 2.5))],
        "org string, site string, article string, day date, map_spread_z double",
    )
    posted = [("1060", "1", "A1", day + dt.timedelta(days=14), Decimal("5.00")), ("1060", "1", "A1", day, Decimal("1.00")),
              ("1060", "3", "A1", day + dt.timedelta(days=15), Decimal("5.00")), ("1060", "2", "A1", day, Decimal("0.00"))]
    postings = spark.createDataFrame(posted, "org string, site string, article string, day date, net_posting decimal(28,2)")
    got = outcomes.cutoff_backtest(detected, postings, dt.date(2026, 6, 30), [2.0])
    assert [tuple(r) for r in got.collect()] == [("1060", 2.0, 3, 1, 2, 1, 0.5, 1.0)]
    assert not any("BroadcastHashJoin [org" in line for line in plan(followup.cutoff_backtest(spark, small_dir)))


def test_peer_baseline_reads_the_stock_once(spark, small_dir):
    assert stock_scans(peer.peer_baseline(spark, small_dir)) == 1


def test_peer_totals_meet_their_rows_where_they_lie(spark, small_dir):
    lines = plan(peer.peer_spread_detection(spark, small_dir))
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin [org" in line)
    assert not any("Exchange hashpartitioning(org" in line for line in lines[join:])
    assert not any("Exchange hashpartitioning(org" in line for line in lines[:join])  # series stay together after prices


def test_group_sizes_compare_loads_only_after_they_are_dealt_out(spark, small_dir):
    lines = plan(peer.peer_group_size_profile(spark, small_dir))
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "soh_date" in line)
    dealt = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert not any("Sort" in line or "Aggregate" in line for line in lines[dealt:scan])


def test_flag_revisions_read_the_stock_once(spark, small_dir):
    assert stock_scans(peer.flag_revisions(spark, small_dir)) == 1


def test_more_loads_are_dealt_to_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(build, "TASK_LOADS", 50)
    lines = plan(peer.peer_group_size_profile(spark, small_dir))
    loads = spark.read.parquet(f"{small_dir}/stock_snapshot.parquet").count()
    assert any(f", {loads // 50}), REPARTITION_BY_NUM" in line for line in lines)


@pytest.fixture
def large_masters(spark):
    """Masters are too large to be copied to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_stock_lines_meet_their_totals_without_a_shuffle_by_article(spark, small_dir, large_masters):
    lines = plan(peer.peer_spread_detection(spark, small_dir))
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin [org" in line)
    scan = next(i for i, line in enumerate(lines) if i > join and "FileScan" in line)
    assert sum("Exchange" in line for line in lines[join:scan]) == 1


def test_group_sizes_are_counted_where_loads_were_dealt_to(spark, small_dir, large_masters):
    lines = plan(peer.peer_group_size_profile(spark, small_dir))
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    assert sum("Exchange" in line for line in lines[:scan]) == 2  # the loads, and the finished counts
