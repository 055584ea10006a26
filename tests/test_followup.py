"""Follow-up jobs and detector agreement on hand-built rows.

Each scenario puts rows on both sides of every boundary (day ranges, group
sizes, keys that differ in one part) and checks the counts by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from costlens.operators import agreement, followup, investigate, peers

DAY0 = dt.date(2026, 8, 3)  # a Monday
PANEL = (
    "day date, org string, site string, article string, description string, uom string, "
    "value_d decimal(18,2), qty_d decimal(18,3)"
)
SCORED = (
    "level string, series_key string, day date, org string, site string, article string, "
    "uom string, qty double, map_diff double, map_z_score double"
)
POSTINGS = "org string, site string, article string, day date, net_posting decimal(28,2)"
DECISIONS = (
    "soh_date date, article string, site string, salesorg_id string, "
    "resolution_description string"
)
HIERARCHY = (
    "Article string, SalesOrg string, DepartmentDescription string, "
    "CategoryDescription string, Sub_CategoryDescription string"
)


def day(i: int) -> dt.date:
    return DAY0 + dt.timedelta(days=i)


def rows_of(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_peer_group_profile_counts_lone_lines_and_sites(spark):
    one = Decimal("1")
    rows = [
        # A1 on day 0: three sites in EA, site 1 also holds it in KG (alone in KG).
        (day(0), "1060", "1", "A1", "x", "EA", one, one),
        (day(0), "1060", "2", "A1", "x", "EA", one, one),
        (day(0), "1060", "3", "A1", "x", "EA", one, one),
        (day(0), "1060", "1", "A1", "x", "KG", one, one),
        # A1 on day 1: a single site, so its only line is lone.
        (day(1), "1060", "2", "A1", "x", "EA", one, one),
        # Same article and day in another org is another group.
        (day(0), "1030", "9", "A1", "x", "EA", one, one),
        # A NULL site still counts as a stock line but not as a site.
        (day(0), "1060", None, "A2", "y", "", one, one),
        (day(0), "1060", "4", "A2", "y", "", one, one),
    ]
    got = rows_of(peers.peer_group_profile(spark.createDataFrame(rows, PANEL)), ["org", "article", "day"])
    a1 = got[("1060", "A1", day(0))]
    assert (a1["sites"], a1["stock_lines"], a1["units"], a1["lone_lines"], a1["largest_group"]) == (3, 4, 2, 1, 3)
    assert a1["lone_share"] == 0.25
    single = got[("1060", "A1", day(1))]
    assert (single["sites"], single["lone_lines"], single["lone_share"]) == (1, 1, 1.0)
    assert got[("1030", "A1", day(0))]["lone_lines"] == 1
    a2 = got[("1060", "A2", day(0))]
    assert (a2["sites"], a2["stock_lines"], a2["lone_lines"]) == (1, 2, 0)
    assert len(got) == 4


def scored_row(site, i, z, qty=10.0, diff=2.0, level="Site", article="A1"):
    return (level, f"1060|S|{site}|{article}", day(i), "1060", site, article, "EA", qty, diff, z)


def test_posting_backlog_counts_rows_without_a_revaluation_in_time(spark):
    scored = spark.createDataFrame([
        scored_row("1", 0, 3.0),                 # posted on day 14: in time
        scored_row("2", 0, -2.5, diff=-1.0),     # posted on day 15: too late
        scored_row("3", 1, 2.1),                 # posting for another article only
        scored_row("4", 2, 2.0),                 # z not above 2: not anomalous
        scored_row("5", 7, 4.0, qty=None),       # next week; NULL quantity moves nothing
        scored_row("6", 8, 5.0, level="State"),  # rolled-up rows never count
        scored_row("7", 3, 3.0),                 # posted twice in range: counted once
    ], SCORED)
    postings = spark.createDataFrame([
        ("1060", "1", "A1", day(14), Decimal("5")),
        ("1060", "2", "A1", day(15), Decimal("5")),
        ("1060", "3", "A9", day(1), Decimal("5")),
        ("1060", "7", "A1", day(3), Decimal("5")),
        ("1060", "7", "A1", day(4), Decimal("-5")),
    ], POSTINGS)
    out = followup.posting_backlog(followup.anomalous_site_rows(scored), postings)
    got = rows_of(out, ["org", "week"])
    first = got[("1060", day(0))]
    assert (first["anomalous_rows"], first["backlog_rows"]) == (4, 2)
    assert first["anomalous_value"] == 20.0 + 10.0 + 20.0 + 20.0
    assert first["backlog_value"] == 10.0 + 20.0
    assert abs(first["backlog_share"] - 30.0 / 70.0) < 1e-12
    second = got[("1060", day(7))]
    assert (second["anomalous_rows"], second["backlog_rows"], second["backlog_value"]) == (1, 1, 0.0)
    assert second["backlog_share"] is None
    assert len(got) == 2


def test_reopen_rate_looks_a_bounded_number_of_days_ahead(spark):
    scored = spark.createDataFrame([
        scored_row("1", 7, 3.0),    # 7 days after the decision: reopens
        scored_row("2", 8, 3.0),    # 8 days after: too late
        scored_row("3", 0, 3.0),    # same day as the decision: not "again"
        scored_row("4", 3, 1.0),    # not anomalous
        scored_row("5", 2, -3.0, article="B1"),
        scored_row("5", 4, -3.0, article="B1"),  # two relapses, one decision
    ], SCORED)
    current = spark.createDataFrame([
        (day(0), "A1", "1", "1060", "Resolved"),
        (day(0), "A1", "2", "1060", "Resolved"),
        (day(0), "A1", "3", "1060", "Resolved"),
        (day(0), "A1", "4", "1060", "Resolved"),
        (day(1), "B1", "5", "1060", "Resolved"),
        (day(1), "A1", "1", "1060", "Unresolved"),  # not resolved
        (day(25), "A1", "1", "1060", "Resolved"),   # follow-up runs past the horizon
    ], DECISIONS)
    hier = spark.createDataFrame([
        ("A1", "1060", "Fresh", "c", "s"),
        ("A1", "1060", "Fresh", "c", "s"),  # exact repeat
        ("B1", "1030", "Dry", "c", "s"),    # another org only: B1 gets ''
    ], HIERARCHY)
    anomalous = followup.anomalous_site_rows(scored)
    out = followup.reopen_rate(current, anomalous, hier, day(0), day(30))
    got = rows_of(out, ["org", "department"])
    fresh = got[("1060", "Fresh")]
    assert (fresh["resolved_rows"], fresh["reopened_rows"], fresh["reopen_rate"]) == (4, 1, 0.25)
    unlabelled = got[("1060", "")]
    assert (unlabelled["resolved_rows"], unlabelled["reopened_rows"]) == (1, 1)
    assert len(got) == 2


def test_detector_agreement_pairs_flags_per_site_row(spark):
    peer = spark.createDataFrame([
        # site 1: flagged in one of its two units, and by the hierarchy: both
        (day(0), "1060", "1", "A1", "EA", 3.0),
        (day(0), "1060", "1", "A1", "KG", 0.5),
        # site 2: peer only
        (day(0), "1060", "2", "A1", "EA", -2.5),
        # site 3: NULL z is not a flag; hierarchy flags it
        (day(0), "1060", "3", "A1", "EA", None),
        # site 4: only the peer detector saw it, unflagged: neither
        (day(0), "1060", "4", "A1", "EA", 1.0),
        # outside the window
        (day(9), "1060", "1", "A1", "EA", 9.0),
    ], "day date, org string, site string, article string, uom string, map_spread_z double")
    hier = spark.createDataFrame([
        ("Site", day(0), "1060", "1", "A1", 2.5),
        ("Site", day(0), "1060", "2", "A1", 0.0),
        ("Site", day(0), "1060", "3", "A1", -4.0),
        ("Site", day(0), "1060", "5", "A1", 2.0),   # only here, z not above 2: neither
        ("State", day(0), "1060", "ALL", "A1", 5.0),  # rolled-up rows are ignored
    ], "level string, day date, org string, site string, article string, map_z_score double")
    out = agreement.detector_agreement(peer, hier, day(0), day(5)).collect()
    assert [tuple(r) for r in out] == [("1060", day(0), 5, 1, 1, 1, 2)]


def test_unexplained_revaluations_look_back_a_bounded_number_of_days(spark):
    scored = spark.createDataFrame([
        scored_row("1", 6, 3.0),                # 14 days before the posting: explains it
        scored_row("2", 5, 3.0),                # 15 days before: too early
        scored_row("3", 20, -3.0),              # same day: explains it
        scored_row("4", 20, 3.0, article="B1"),  # another article: does not
        scored_row("5", 20, 1.0),               # not anomalous
    ], SCORED)
    postings = spark.createDataFrame([
        ("1060", "1", "A1", day(20), Decimal("10")),
        ("1060", "2", "A1", day(20), Decimal("-20")),
        ("1060", "3", "A1", day(20), Decimal("40")),
        ("1060", "4", "A1", day(20), Decimal("80")),
        ("1060", "5", "A1", day(19), Decimal("-160")),
        ("1060", "6", "A1", day(13), Decimal("1")),   # look-back starts before the horizon
        ("3040", "1", "A1", day(20), Decimal("1")),   # org out of scope
    ], POSTINGS)
    out = followup.unexplained_revaluations(postings, followup.anomalous_site_rows(scored), day(0), day(30))
    got = rows_of(out, ["org", "week"])
    week = got[("1060", day(14))]
    assert (week["posting_rows"], week["unexplained_rows"]) == (5, 3)
    assert week["unexplained_net"] == -20.0 + 80.0 - 160.0
    assert week["unexplained_abs"] == 20.0 + 80.0 + 160.0
    assert len(got) == 1


def test_below_cost_runs_need_consecutive_stocked_days_below_cost(spark):
    def line(i, qty=10.0, cost=5.0, price=4.0, site="1"):
        return (day(i), "1060", site, "A1", "EA", qty, cost, price)

    rows = (
        [line(i) for i in range(0, 7)]            # days 0-6: a run of 7
        + [line(7, price=5.0)]                    # at cost: breaks it
        + [line(i) for i in range(8, 12)]         # days 8-11: only 4
        + [line(12, qty=0.0)]                     # no stock: breaks
        + [line(i) for i in range(13, 20) if i != 16]  # day 16 missing: 3 + 3
        + [line(i, site="2", price=None if i == 3 else 4.0) for i in range(0, 8)]  # NULL price on day 3
        + [line(i, site="3", cost=6.0 if i == 6 else 5.0) for i in range(0, 7)]   # a second run of 7
    )
    df = spark.createDataFrame(
        rows, "day date, org string, site string, article string, uom string, qty double, map double, asp double"
    )
    got = sorted(tuple(r) for r in investigate.below_cost_runs(df, 7).select(
        "site", "first_day", "last_day", "days", "peak_shortfall", "last_shortfall").collect())
    assert got == [("1", day(0), day(6), 7, 10.0, 10.0), ("3", day(0), day(6), 7, 20.0, 20.0)]


def test_price_change_response_counts_changes_followed_by_a_cost_anomaly(spark):
    changes = spark.createDataFrame([
        ("A1", "1", day(2), 1.0),    # anomaly 7 days later: followed
        ("A1", "2", day(2), -1.0),   # anomaly 8 days later: not
        ("A1", "3", day(2), 0.0),    # no change in price: left out
        ("A1", "4", day(2), 2.0),    # site of an out-of-scope org: left out
        ("A1", "5", day(25), 1.0),   # follow-up runs past the horizon: left out
        ("B1", "1", day(3), 1.0),    # anomaly on the same day: followed
    ], "article string, site string, valid_from date, change double")
    scored = spark.createDataFrame([
        scored_row("1", 9, 3.0),
        scored_row("2", 10, 3.0),
        scored_row("3", 2, 3.0),
        scored_row("1", 3, 3.0, article="B1"),
    ], SCORED)
    sites = spark.createDataFrame([
        ("1060", "1", "NSW", "10"), ("1060", "1", "NSW", "30"),  # one site, two channels
        ("1060", "2", "NSW", "10"), ("1060", "3", None, "10"), ("3040", "4", "WA", "10"),
        ("1060", "5", "NSW", "10"),
    ], "SalesOrganisation string, Site string, State string, DistributionChannel string")
    hier = spark.createDataFrame([("A1", "1060", "Fresh", "c", "s")], HIERARCHY)
    out = followup.price_change_response(
        changes, followup.anomalous_site_rows(scored), sites, hier, day(0), day(30)
    )
    got = rows_of(out, ["org", "department"])
    assert (got[("1060", "Fresh")]["price_changes"], got[("1060", "Fresh")]["followed_changes"]) == (2, 1)
    assert (got[("1060", "")]["price_changes"], got[("1060", "")]["response_rate"]) == (1, 1.0)
    assert len(got) == 2


def test_weekday_profile_counts_per_iso_weekday(spark):
    scored = spark.createDataFrame([
        scored_row("1", 0, 3.0),                 # Monday, moves 20
        scored_row("2", 7, -3.0, diff=-1.0),     # next Monday, moves 10
        scored_row("3", 2, 3.0, qty=None),       # Wednesday, moves nothing
        scored_row("4", 2, 1.0),                 # not anomalous
    ], SCORED)
    got = {r["weekday"]: r for r in followup.weekday_profile(followup.anomalous_site_rows(scored)).collect()}
    assert set(got) == {1, 3}
    assert (got[1]["anomalous_rows"], got[1]["money"]) == (2, 30.0)
    assert got[1]["row_share"] == pytest.approx(2 / 3)
    assert (got[3]["anomalous_rows"], got[3]["money"]) == (1, 0.0)
