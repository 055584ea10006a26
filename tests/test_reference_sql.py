"""Every job with reference SQL returns what the SQL returns in DuckDB."""

from __future__ import annotations

import pytest
from compare import compare, duckdb_rows

from costlens.cli import JOBS
from costlens.plans.reference_sql import BY_JOB


def test_every_reference_has_a_job():
    assert set(BY_JOB) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(small_dir, BY_JOB[name])
    assert compare(df.columns, rows, cols, expected) == []


@pytest.mark.parametrize(
    "name",
    ["snapshot_latest", "snapshot_quarantine", "price_intervals", "daily_sales_rollup",
     "net_ledger_postings", "peer_baseline", "decision_log_append",
     "latest_decisions", "grid_export_decode", "key_trim_mismatch_audit", "late_snapshot_audit",
     "peer_group_size_profile", "posting_backlog_value", "series_reopen_rate",
     "restatement_value_change", "decision_consistency", "series_gap_report",
     "revaluation_by_user_type", "unit_split_audit", "shared_cost_changes", "margin_at_peer_cost",
     "cutoff_backtest", "adjustment_settlement", "flag_revisions"],
)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(odd_dir, BY_JOB[name])
    assert compare(df.columns, rows, cols, expected) == []
