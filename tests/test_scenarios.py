"""Hand-built scenarios: small panels whose expected scores follow from the formulas.

Base: one article in org 1060, three sites, twelve consecutive days, quantity
100, cost 10 and list price 15 everywhere.  Each test changes one thing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costlens.functions.columns import error_probability
from costlens.operators import detection, hierarchy, investigate, peers, prices, review
from costlens.operators.facts import net_postings
from costlens.sources import decisions

DAY0 = dt.date(2026, 5, 1)
PANEL = (
    "day date, org string, site string, article string, description string, uom string, "
    "value_d decimal(18,2), qty_d decimal(18,3)"
)
SALES = "org string, site string, article string, unit string, day date, sales decimal(28,2), units decimal(28,3)"
INTERVALS = "article string, site string, valid_from date, valid_to date, price double"


def day(i: int) -> dt.date:
    return DAY0 + dt.timedelta(days=i - 1)


def base_rows(cost=lambda site, i: 10.0, qty=lambda site, i: 100.0, sites=("1", "2", "3"), days=range(1, 13)):
    rows = []
    for s in sites:
        for i in days:
            q = qty(s, i)
            rows.append((day(i), "1060", s, "A1", "thing", "EA",
                         Decimal(str(round(cost(s, i) * q, 2))), Decimal(str(q))))
    return rows


def detect(spark, rows, sites=("1", "2", "3")):
    panel = spark.createDataFrame(rows, PANEL)
    sales = spark.createDataFrame([], SALES)
    iv = spark.createDataFrame([("A1", s, day(1), day(40), 15.0) for s in sites], INTERVALS)
    return detection.detect_peer_spreads(peers.peer_baseline(panel, sales, iv))


def row(df, site, i):
    return df.filter((F.col("site") == site) & (F.col("day") == F.lit(day(i)))).first()


def test_one_site_steps_is_flagged_once(spark):
    det = detect(spark, base_rows(cost=lambda s, i: 14.0 if s == "1" and i >= 9 else 10.0))
    r9 = row(det, "1", 9)
    assert r9["map_spread_z"] == pytest.approx(2.474874, abs=1e-6)
    assert r9["map_dollar_impact"] == pytest.approx(350.0)
    assert r9["flag_material"] == "yes" and r9["flag_peer_spread"] == "yes"
    r10 = row(det, "1", 10)
    assert r10["map_spread_z"] == pytest.approx(1.620185, abs=1e-6)
    assert r10["flag_peer_spread"] == "no"


def test_org_wide_rise_is_not_a_peer_departure(spark):
    det = detect(spark, base_rows(cost=lambda s, i: 14.0 if i >= 9 else 10.0))
    r9 = row(det, "1", 9)
    assert r9["map_spread_z"] == 0.0 and r9["flag_peer_spread"] == "no"
    assert r9["flag_material"] == "yes" and r9["flag_margin_spread"] == "yes"


def test_flat_site_is_flagged_when_peers_move(spark):
    det = detect(spark, base_rows(cost=lambda s, i: 14.0 if s != "1" and i >= 9 else 10.0))
    r9 = row(det, "1", 9)
    assert r9["map_spread_z"] == pytest.approx(-2.474874, abs=1e-6)
    assert r9["flag_peer_spread"] == "yes" and r9["flag_material"] == "no"


def test_breadth_balances_one_riser_against_two_fallers(spark):
    det = detect(spark, base_rows(cost=lambda s, i: 14.0 if s == "1" and i >= 9 else 10.0))
    subject = spark.createDataFrame([("1060", "A1")], "org string, article string")
    breadth = investigate.signed_breadth(det, subject).filter(F.col("day") == F.lit(day(9))).first()
    assert breadth["breadth"] == -1
    assert breadth["impact"] == pytest.approx(0.0, abs=1e-9)
    anomalous = det.filter((F.col("day") == F.lit(day(9))) & investigate.is_anomalous()).count()
    assert anomalous == 3


def test_first_day_flags_are_missing_and_score_half_weights(spark):
    scored = detection.posting_score(detect(spark, base_rows()))
    r1 = row(scored, "1", 1)
    assert (r1["flag_material"], r1["flag_peer_spread"], r1["flag_margin_spread"],
            r1["flag_spread_shrinking"]) == ("is_null",) * 4
    assert r1["posting_score"] == pytest.approx(0.165)


def test_lone_site_has_no_peer_figures(spark):
    det = detect(spark, base_rows(sites=("1",)), sites=("1",))
    r = row(det, "1", 5)
    assert r["peer_map"] is None and r["map_spread"] is None and r["map_spread_z"] is None


def test_zero_stock_day_has_no_cost_and_breaks_two_changes(spark):
    det = detect(spark, base_rows(qty=lambda s, i: 0.0 if s == "1" and i == 5 else 100.0))
    assert row(det, "1", 5)["map"] is None
    assert row(det, "1", 5)["map_diff"] is None
    assert row(det, "1", 6)["map_diff"] is None


def test_gap_lags_to_the_previous_row_and_leaves_no_frame(spark):
    keep = [1, 2, 12]
    det = detect(spark, base_rows(days=keep))
    r12 = row(det, "1", 12)
    assert r12["lag_map"] == pytest.approx(10.0)
    assert r12["map_spread_z"] is None
    rolled = spark.createDataFrame(
        [("Site", "k", day(i), 1000.0, 100.0, 10.0, 15.0) for i in keep],
        "level string, series_key string, day date, value double, qty double, map double, asp double",
    )
    scored = hierarchy.score_levels(rolled)
    assert scored.filter(F.col("day") == F.lit(day(12))).first()["map_z_score"] == 0.0


def test_price_history_becomes_daily_prices(spark):
    raw = spark.createDataFrame(
        [("000A1", "S1", str(day(3)), Decimal("5.00")),
         ("A1", "S1", str(day(3)), Decimal("7.00")),
         ("A1", "S1", str(day(6)), Decimal("6.00")),
         ("A1", "S1", "", Decimal("9.00")),
         ("A1", "S1", None, Decimal("9.50"))],
        "Article string, Site string, DateSellPriceStart string, CurrentSellPrice decimal(18,2)",
    )
    iv = prices.price_intervals(raw, day(20))
    daily = {r["day"]: r["price"] for r in prices.daily_prices(iv, day(1), day(8)).collect()}
    assert day(1) not in daily and day(2) not in daily
    assert [daily[day(i)] for i in (3, 4, 5)] == [7.0, 7.0, 7.0]
    assert [daily[day(i)] for i in (6, 7, 8)] == [6.0, 6.0, 6.0]


def test_ledger_nets_debits_and_credits_of_people_only(spark):
    # Made-up ledger lines for the test.
    lines = spark.createDataFrame(
        [(1, "1060", "S1", "A1", day(1), "S", Decimal("100.00"), "0000413160", "PR", "clerk"),
         (2, "1060", "S1", "A1", day(1), "H", Decimal("30.00"), "0000413160", "PR", "clerk"),
         (3, "1060", "S1", "A1", day(1), "S", Decimal("50.00"), "0000413160", "PR", "xBATCHx"),
         (4, "1060", "S1", "A1", day(1), "S", Decimal("5.00"), "0000423240", "PR", None)],
        "doc_line_id bigint, salesorg_id string, D_Site string, D_Article_no string, "
        "H_Posting_Date date, D_SHKZG_Debit_Credit_Ind string, D_Amount_in_LC decimal(18,2), "
        "D_GL string, H_Document_Type string, H_USNAM_User_name string",
    )
    assert net_postings(lines).first()["net_posting"] == Decimal("70.00")


def test_error_model(spark):
    df = spark.createDataFrame(
        [(10.0, 10.0), (30.0, 10.0), (5.0, 0.04)], "map double, lag_map double"
    ).withColumn("map_diff", F.col("map") - F.col("lag_map"))
    p = [r["p"] for r in df.select(error_probability().alias("p")).collect()]
    assert p[0] == 1.0 and p[2] == 1.0
    assert p[1] == pytest.approx(0.465194, abs=1e-6)


VIEW = (
    "level string, series_key string, day date, org string, site string, article string, "
    "channel string, map double, lag_map double, map_diff double, map_ma double, map_std double, "
    "map_z_score double, qty double"
)


def test_queue_keeps_the_boundary_row(spark):
    view = spark.createDataFrame(
        [("Site", "k1", day(1), "1060", "S1", "A1", None, 11.0, 10.0, 1.0, 10.0, 0.5, 2.0, 100.0),
         ("Site", "k2", day(1), "1060", "S2", "A1", None, 11.0, 10.0, 1.0, 10.0, 0.5, 1.99, 100.0),
         ("Site", "k3", day(1), "1060", "S3", "A1", None, 10.99, 10.0, 0.99, 10.0, 0.5, 2.5, 100.0)],
        VIEW,
    ).withColumn("asp_z_score", F.lit(0.0))
    queue = review.review_queue(view, day(1)).collect()
    assert [r["series_key"] for r in queue] == ["k1"]
    assert queue[0]["band_excess"] == 0.0


def test_queue_cap_follows_the_chosen_order(spark):
    # qty 100 and cost changes of -3, +5, -1 and +2: impacts -300, +500, -100, +200.
    rows = [("Site", f"k{i}", day(1), "1060", f"S{i}", "A1", None, 10.0 + d, 10.0, d, 10.0, 0.5, 2.5, 100.0)
            for i, d in enumerate([-3.0, 5.0, -1.0, 2.0])]
    view = spark.createDataFrame(rows, VIEW).withColumn("asp_z_score", F.lit(0.0))
    signed = review.review_queue(view, day(1), n=2).collect()
    assert [r["movement_impact"] for r in signed] == [-300.0, -100.0]
    absolute = review.review_queue(view, day(1), n=2, order="absolute").collect()
    assert [r["movement_impact"] for r in absolute] == [500.0, -300.0]
    with pytest.raises(ValueError):
        review.review_queue(view, day(1), order="largest")


def test_latest_decision_wins_and_resolved_rows_leave_the_view(spark):
    # Made-up reviewer submissions for the test.
    raw = spark.createDataFrame(
        [("2026-05-01", "A1", "S1", "1060", "2026-05-02T10:00:00.000Z", "Unresolved", "Do not know", "looked"),
         ("5/1/2026", "A1", "S1", "1060", "2026-05-03T10:00:00.000Z", "Resolved", "No Adjustment Required", "fixed"),
         ("2026-05-01", "A1", "S1", "1060", "2026-05-04T10:00:00.000Z", "resolved ", "Do not know", "typo"),
         ("2026-05-01", "A1", "S1", "1060", "2026-05-05T10:00:00.000Z", "Resolved", "Do not know", "")],
        "soh_date string, article string, site string, salesorg_id string, posting_dt string, "
        "resolution_description string, adjustment_description string, comment string",
    )
    validated = decisions.validate_decisions(raw)
    reasons = [r["reason"] for r in validated.collect()]
    assert reasons == [None, None, "bad_resolution", "empty_comment"]
    latest = decisions.latest_decisions(decisions.valid_decisions(validated)).collect()
    assert len(latest) == 1
    assert latest[0]["resolution_description"] == "Resolved" and latest[0]["decisions"] == 2
    view = spark.createDataFrame([(day(1), "A1", "S1", "1060")], "day date, article string, site string, org string")
    annotated = view.join(
        decisions.latest_decisions(decisions.valid_decisions(validated)).select(
            F.col("soh_date").alias("day"), "article", "site", F.col("salesorg_id").alias("org"),
            "resolution_description",
        ),
        ["day", "article", "site", "org"], "left",
    )
    assert review.suppress_reviewed(annotated).count() == 0


def test_decision_consistency_counts_sites_outside_the_majority(spark):
    # Made-up current decisions for the test.
    rows = [
        # A1 on day 1: two Resolved, one Unresolved; adjustments all differ.
        (day(1), "A1", "S1", "1060", "Resolved", "Adjustment Required"),
        (day(1), "A1", "S2", "1060", "Resolved", "No Adjustment Required"),
        (day(1), "A1", "S3", "1060", "Unresolved", "Do not know"),
        # A1 on day 2: a tie, one each way.
        (day(2), "A1", "S1", "1060", "Resolved", "Do not know"),
        (day(2), "A1", "S2", "1060", "Unresolved", "Do not know"),
        # A2: a single decided site, left out.
        (day(1), "A2", "S1", "1060", "Resolved", "Do not know"),
    ]
    latest = spark.createDataFrame(
        rows, "soh_date date, article string, site string, salesorg_id string, "
        "resolution_description string, adjustment_description string",
    )
    got = {(r["article"], r["day"]): tuple(r)[3:] for r in decisions.decision_consistency(latest).collect()}
    assert got == {("A1", day(1)): (3, 1, 2, 1 / 3), ("A1", day(2)): (2, 1, 0, 0.5)}


def test_price_in_force_is_attached_to_each_stock_day(spark):
    iv = [("A1", "1", day(2), day(4), 15.0), ("A1", "1", day(5), day(5), None), ("A1", "1", day(6), day(8), 18.0),
          ("A2", "1", day(1), day(9), 7.0), ("A1", None, day(1), day(9), 1.0)]
    stock = [(day(k), site, "A1", f"row {k}") for site in ("1", "2") for k in range(1, 11)] + [(day(3), "1", "A1", "again")]
    panel = spark.createDataFrame(stock, "day date, site string, article string, price string")
    got = prices.attach_price(panel, spark.createDataFrame(iv, INTERVALS), "asp")
    assert got.columns == ["day", "site", "article", "price", "asp"]
    want = {2: 15.0, 3: 15.0, 4: 15.0, 6: 18.0, 7: 18.0, 8: 18.0}
    rows = got.collect()
    assert len(rows) == len(stock) and sorted(r["price"] for r in rows) == sorted(r[3] for r in stock)
    for r in rows:
        assert r["asp"] == (want.get((r["day"] - day(1)).days + 1) if r["site"] == "1" else None)
