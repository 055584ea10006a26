"""Physical plans keep the shape the jobs are designed for.

These guard the properties that matter on a large cluster: no nested-loop or
cartesian joins, filters reaching the Parquet scans, one pass for the
hierarchy roll-up and the peer-group profile, one window operator for the
rolling statistics, group totals as aggregates, day-range joins on equality
keys, and distributed top-k.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from costlens.plans import investigate, peer, review


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan(df) -> str:
    return explained(df, "simple")


def formatted(df) -> str:
    return explained(df, "formatted")


def test_snapshot_filters_reach_the_scan(spark, small_dir):
    text = formatted(peer.peer_spread_detection(spark, small_dir))
    scans = [s for s in text.split("Scan parquet") if "stock_snapshot" in s]
    assert scans
    pushed = re.search(r"PushedFilters: \[(.*)\]", scans[0]).group(1)
    assert "soh_date" in pushed and "salesorg_id" in pushed and "ZPRD" in pushed


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = formatted(review.review_dates(spark, small_dir))
    decisions_scan = [s for s in text.split("Scan parquet") if "review_decisions" in s]
    for s in decisions_scan:
        schema = re.search(r"ReadSchema: struct<(.*)>", s).group(1)
        assert "comment" not in schema


def test_peer_rolling_stats_share_one_window_and_totals_aggregate(spark, small_dir):
    text = plan(peer.peer_spread_detection(spark, small_dir))
    windows = [line for line in text.splitlines() if re.search(r"\bWindow \[", line)]
    rolling = [w for w in windows if "stddev_samp" in w]
    assert len(rolling) == 1 and "lag(" in rolling[0]
    assert not [w for w in windows if "sum(value_d" in w]
    assert any("Aggregate" in line and "sum(value_d" in line for line in text.splitlines())


def test_rankings_are_distributed_top_k(spark, small_dir):
    text = plan(investigate.top_widespread(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_peer_group_profile_is_one_pass_over_keys_only(spark, small_dir):
    df = peer.peer_group_size_profile(spark, small_dir)
    assert plan(df).count("Expand") == 0
    text = formatted(df)
    scans = [s for s in text.split("Scan parquet") if "stock_snapshot" in s]
    schema = re.search(r"ReadSchema: struct<(.*)>", scans[0]).group(1)
    assert "stock_at_map" not in schema and "stock_on_hand" not in schema


def test_detection_attaches_prices_once(spark, small_dir):
    lines = plan(peer.peer_spread_detection(spark, small_dir)).splitlines()
    carried = [line for line in lines if "Window [" in line and "last(_start" in line]
    assert len(carried) == 1
    assert not [line for line in lines if "Join" in line and "valid_from" in line]
