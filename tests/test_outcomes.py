"""Half-lives against a numpy regression, and cut-offs and settlements on hand-built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from costlens.operators import outcomes

DAY = dt.date(2026, 8, 3)


def test_cutoffs_count_each_corrected_row_once(spark):
    rows = [("1060", "s", "a", DAY + dt.timedelta(days=k), z) for k, z in enumerate((3.0, -2.1, 0.5, None))] + [("1060", "s", "b", DAY, 2.0)]
    rows.append(("1060", "s", "a", DAY + dt.timedelta(days=17), 9.0))  # its follow-up is not over
    detected = spark.createDataFrame(rows, "org string, site string, article string, day date, map_spread_z double")
    posted = [("1060", "s", "a", DAY + dt.timedelta(days=k), v) for k, v in ((1, 5.0), (15, 1.0), (2, 0.0))]
    postings = spark.createDataFrame(posted, "org string, site string, article string, day date, net_posting double")
    found = outcomes.cutoff_backtest(detected, postings, DAY + dt.timedelta(days=30), (2.0, 5.0), 14).collect()
    assert sorted(map(tuple, found)) == [("1060", 2.0, 4, 3, 2, 2, 1.0, 2 / 3), ("1060", 5.0, 4, 3, 0, 0, None, 0.0)]


def test_settlement_needs_the_latest_decision(spark):
    early, late = dt.datetime(2026, 8, 5), dt.datetime(2026, 8, 6)
    asked, done = "Adjustment Required", "No Adjustment Required"
    log = [(DAY, "posted", early, asked), (DAY, "tie", late, asked), (DAY, "tie", late, done), (DAY, "taken back", early, asked), (DAY, "taken back", late, done)]
    log.append((DAY + dt.timedelta(days=9), "new", late, asked))
    log = spark.createDataFrame([(d, a, "s", "1060", at, what) for d, a, at, what in log], "soh_date date, article string, site string, salesorg_id string, posting_dt timestamp, adjustment_description string")
    postings = spark.createDataFrame([("1060", "s", "posted", DAY + dt.timedelta(days=k), 2.0) for k in (14, 15)], "org string, site string, article string, day date, net_posting double")
    detected = spark.createDataFrame([("1060", "s", "tie", DAY, 2.0, 3.0), ("1060", "s", "tie", DAY, None, 3.0)], "org string, site string, article string, day date, qty double, map_diff double")
    found = outcomes.adjustment_settlement(log, postings, detected, DAY + dt.timedelta(days=14)).collect()
    assert sorted((r.article, r.impact, float(r.posted or 0), r.status) for r in found) == [("new", None, 0.0, "waiting"), ("posted", None, 2.0, "posted"), ("tie", 6.0, 0.0, "overdue")]
