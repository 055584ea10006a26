"""Input audits on hand-built rows: restatements, series gaps, revaluations by user, unit splits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from costlens.operators.facts import revaluations_by_user_type
from costlens.operators.investigate import series_gaps
from costlens.operators.peers import unit_split_audit
from costlens.sources.snapshots import restatement_value_change

STOCK = (
    "soh_date date, salesorg_id string, site string, article string, article_uom string, "
    "stock_at_map decimal(18,2), stock_on_hand decimal(18,3), loaded_at timestamp"
)
DAY = dt.date(2026, 6, 1)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 6, 2, hour)


def test_restatements_compare_first_and_latest_load(spark):
    d = Decimal
    rows = [
        # S1: restated to 150, then back to 100: reloaded, not changed.
        (DAY, "1060", "S1", "A1", "EA", d("100"), d("10"), at(1)),
        (DAY, "1060", "S1", "A1", "EA", d("150"), d("10"), at(2)),
        (DAY, "1060", "S1", "A1", "EA", d("100"), d("10"), at(3)),
        # S2: NULL value restated to 30: +30.
        (DAY, "1060", "S2", "A1", "EA", None, d("3"), at(1)),
        (DAY, "1060", "S2", "A1", "EA", d("30"), d("3"), at(2)),
        # S3: two loads at the same time; the larger value wins as latest, the smaller is first.
        (DAY, "1060", "S3", "A1", "EA", d("70"), d("7"), at(1)),
        (DAY, "1060", "S3", "A1", "EA", d("50"), d("7"), at(1)),
        # S4: quantity restated only: changed, no money moved.
        (DAY, "1060", "S4", "A1", "EA", d("20"), d("2"), at(1)),
        (DAY, "1060", "S4", "A1", "EA", d("20"), d("4"), at(5)),
        # S5: loaded once; an exact repeat elsewhere is a reload without change.
        (DAY, "1060", "S5", "A1", "EA", d("-40"), d("-4"), at(1)),
        (DAY, "1060", "S6", "A1", "EA", d("5"), d("1"), at(1)),
        (DAY, "1060", "S6", "A1", "EA", d("5"), d("1"), at(1)),
        # Another org and day are other groups.
        (DAY, "1030", "S1", "A1", "EA", d("1"), d("1"), at(1)),
    ]
    out = {(r["salesorg_id"], r["soh_date"]): r for r in restatement_value_change(spark.createDataFrame(rows, STOCK)).collect()}
    r = out[("1060", DAY)]
    assert (r["keys"], r["reloaded_keys"], r["changed_keys"]) == (6, 5, 3)
    assert r["value_change"] == 30.0 + 20.0
    assert r["abs_value_change"] == 30.0 + 20.0
    other = out[("1030", DAY)]
    assert (other["keys"], other["reloaded_keys"], other["changed_keys"], other["value_change"]) == (1, 0, 0, 0.0)
    assert len(out) == 2


def test_series_gaps_count_missing_days_inside_each_span(spark):
    def line(site, i, article="A1"):
        return (DAY + dt.timedelta(days=i), "1060", site, article, "EA")

    rows = (
        [line("1", i) for i in (0, 1, 2, 5, 6, 10)]   # gaps of 2 and 3 days
        + [line("2", i) for i in range(0, 5)]          # no gap
        + [line("3", i, article="B1") for i in (0, 2)]  # one gap of 1 day
    )
    panel = spark.createDataFrame(rows, "day date, org string, site string, article string, uom string")
    got = [tuple(r) for r in series_gaps(panel).collect()]
    assert got == [("1060", 3, 2, 3, 6, 3)]


def test_revaluations_split_by_user_type(spark):
    # Made-up ledger lines for the test.
    rows = [
        (1, "1060", "1", "A1", DAY, "S", Decimal("10"), "0000413160", "PR", "jsmith"),
        (2, "1060", "1", "A1", DAY, "H", Decimal("4"), "0000423240", "PR", "jsmith"),
        (3, "1060", "1", "A1", DAY, "S", Decimal("7"), "0000413160", "PR", "NIGHTLY_BATCH"),
        (4, "1060", "1", "A1", DAY, "H", Decimal("2"), "0000413160", "PR", None),
        (5, "1060", "1", "A1", DAY, "S", Decimal("99"), "0000999999", "PR", "jsmith"),  # other account
        (6, "1060", "1", "A1", DAY, "S", Decimal("99"), "0000413160", "SA", "jsmith"),  # other type
    ]
    ledger = spark.createDataFrame(
        rows, "doc_line_id bigint, salesorg_id string, D_Site string, D_Article_no string, "
        "H_Posting_Date date, D_SHKZG_Debit_Credit_Ind string, D_Amount_in_LC decimal(18,2), "
        "D_GL string, H_Document_Type string, H_USNAM_User_name string",
    )
    got = [tuple(r) for r in revaluations_by_user_type(ledger).collect()]
    monday = DAY - dt.timedelta(days=DAY.weekday())
    assert got == [("1060", monday, 2, 6.0, 1, 7.0, 1, -2.0)]


def test_unit_split_audit_counts_lines_off_the_master_unit(spark):
    d = Decimal
    stock = spark.createDataFrame([
        (DAY, "1060", "S1", "A1", "EA", d("10"), d("1"), at(1)),
        (DAY, "1060", "S1", "A1", "CAR", d("120"), d("1"), at(1)),   # second unit, off master
        (DAY, "1060", "S2", "A1", "EA", d("10"), d("1"), at(1)),
        (DAY, "1060", "S3", "A2", None, None, d("1"), at(1)),         # '' against master '': on
        (DAY, "1060", "S4", "A3", "EA", d("5"), d("1"), at(1)),       # master unit NULL reads '': off
        (DAY, "1060", "S5", "ZZ", "EA", d("5"), d("1"), at(1)),       # not in the master
    ], STOCK)
    articles = spark.createDataFrame(
        [("A1", "one", "EA"), ("A2", "two", None), ("A3", "three", None)],
        "Article string, ArticleDescription string, SalesUoM string",
    )
    got = [tuple(r) for r in unit_split_audit(stock, articles).collect()]
    assert got == [("1060", DAY, 5, 2, 125.0, 1)]
