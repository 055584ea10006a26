"""Weekly medians and site concentration on hand-built rows, and jobs run for another day."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from costlens.operators import drift, levels
from costlens.plans import review

MONDAY = dt.date(2026, 8, 3)


def test_exact_medians_match_sorted_values(spark):
    pick = random.Random(3)
    groups = {
        "one": [2.5],
        "two bins": [1.0, 7.0],
        "ties": [1.0] * 50 + [1.00001] * 50,
        "close": [1 + pick.random() / 1e6 for _ in range(101)],
        "signs": [pick.uniform(-3, 3) for _ in range(200)],
    }
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    found = drift.exact_medians(spark.createDataFrame(rows, "g string, x double"), ["g"], "x").collect()
    assert {r.g: r.rows for r in found} == {g: len(xs) for g, xs in groups.items()}
    for r in found:
        assert r.median == pytest.approx(statistics.median(groups[r.g]), abs=1e-15)


def test_drift_compares_adjoining_weeks_only(spark):
    day = [MONDAY + dt.timedelta(days=7 * k) for k in (0, 1, 3)]
    rows = [(d, "1060", "A1", cost, 1.0, 2.0) for d, cost in zip(day, (2.0, 3.0, 4.0))]
    rows.append((day[0], "1060", "A1", 9.0, None, 9.0))  # no peers, so no ratio
    lines = spark.createDataFrame(rows, "day date, org string, article string, map double, peer_map double, org_map double")
    labels = spark.createDataFrame([("A1", "1030", "Bakery")], "article string, org string, department string")
    found = sorted(map(tuple, drift.department_cost_drift(lines, labels).collect()))
    assert found == [("1060", "", day[0], 1, 1.0, None), ("1060", "", day[1], 1, 1.5, 0.5), ("1060", "", day[2], 1, 2.0, None)]


def test_site_concentration_rounds_sites_up(spark):
    # 21 sites, so 5% is two sites; site s0 has three anomalous days, s1 two, s2 one
    rows = [("Site", MONDAY + dt.timedelta(days=k), "1060", f"s{s}", 2.0 if k < 3 - s else 0.0) for s in range(21) for k in range(3)]
    rows.append(("State", MONDAY, "1060", "ALL", 9.0))
    rows.append(("Site", MONDAY + dt.timedelta(days=7), "1060", "s0", None))
    scored = spark.createDataFrame(rows, "level string, day date, org string, site string, map_z_score double")
    top = levels.top_anomalous_sites(scored)
    assert sorted((r.site, r.anomalous) for r in top.collect()) == [("s0", 3), ("s1", 2)]
    assert list(map(tuple, levels.site_concentration(top).collect())) == [("1060", MONDAY, 21, 2, 6, 5, 5 / 6)]


def test_review_dates_end_with_the_day_of_the_run(spark, small_dir):
    as_of = dt.date(2026, 8, 20)
    assert max(r.day for r in review.review_dates(spark, small_dir, as_of=as_of).collect()) == as_of
