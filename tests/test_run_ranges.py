"""Jobs over a range of run days, chosen levels, and tables of which a run replaces some days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import compare
from pyspark.sql import functions as F

from costlens import cli
from costlens.operators import hierarchy, revisions
from costlens.plans import peer, review
from costlens.sources import sinks
from costlens.sources.tables import ddl

RUN_DAY = dt.date(2026, 8, 10)
ARTICLES = "Article string, ArticleDescription string, SalesUoM string"


def loaded(day: dt.date, days_later: float) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(days=days_later)


def loads(cost, sites=("1", "2", "3"), late=None):
    """Twelve days up to the run day, 100 pieces each, loaded the next morning; `late` adds loads."""
    days = [RUN_DAY - dt.timedelta(days=k) for k in range(11, -1, -1)]
    rows = [(d, "1060", s, "A1", "EA", Decimal(cost(s, d) * 100), Decimal(100), loaded(d, 1.2)) for s in sites for d in days]
    return rows + (late or [])


def revised(spark, rows, first=RUN_DAY, last=RUN_DAY):
    stock = spark.createDataFrame(rows, ddl("stock_snapshot"))
    articles = spark.createDataFrame([("A1", None, None)], ARTICLES)
    lines = revisions.lines_then_and_now(revisions.loads_by_run_day(stock, first, last), articles)
    return [r.asDict() for r in revisions.flag_revisions(revisions.scores_then_and_now(lines)).orderBy("site").collect()]


def restated(site: str, cost: int, days_later: float):
    return [(RUN_DAY, "1060", site, "A1", "EA", Decimal(cost * 100), Decimal(100), loaded(RUN_DAY, days_later))]


def test_restated_cost_withdraws_a_flag(spark):
    def cost(site, day):
        return 14 if site == "1" and day == RUN_DAY else 10

    found = revised(spark, loads(cost, late=restated("1", 10, 5)))
    # Eight spreads, seven of 0 and one of 4: mean 0.5, deviation sqrt(2).  The two peers move by half as much the other way.
    assert [(r["site"], r["change"]) for r in found] == [("1", "withdrawn"), ("2", "withdrawn"), ("3", "withdrawn")]
    assert found[0]["z_then"] == pytest.approx(3.5 / 2**0.5) and found[0]["z_now"] == 0.0
    assert found[0]["impact_then"] == pytest.approx(350) and found[0]["impact_now"] == 0.0


def test_restated_peer_adds_a_flag_to_the_others(spark):
    found = revised(spark, loads(lambda s, d: 10, late=restated("2", 14, 2)))
    assert [(r["site"], r["change"]) for r in found] == [("1", "appeared"), ("2", "appeared"), ("3", "appeared")]
    assert found[0]["z_now"] == pytest.approx(-(3.5 / 2**0.5)) and found[0]["z_then"] == 0.0


def test_line_loaded_late_has_no_figures_then(spark):
    rows = [r for r in loads(lambda s, d: 14 if s == "1" and d == RUN_DAY else 10) if (r[0], r[2]) != (RUN_DAY, "1")]
    found = revised(spark, rows + restated("1", 14, 3))
    assert [r["site"] for r in found] == ["1", "2", "3"]
    assert found[0]["z_then"] is None and found[0]["impact_then"] is None and found[0]["z_now"] > 2


def test_loads_in_time_change_nothing(spark):
    def cost(site, day):
        return 14 if site == "1" and day == RUN_DAY else 10

    assert revised(spark, loads(cost, late=restated("1", 10, 1.9))) == []
    assert revised(spark, loads(cost), RUN_DAY - dt.timedelta(days=5), RUN_DAY + dt.timedelta(days=3)) == []
    with pytest.raises(ValueError):
        revised(spark, loads(cost), RUN_DAY, RUN_DAY - dt.timedelta(days=1))


def test_revisions_now_are_the_flags_of_the_detection(spark, odd_dir):
    found = peer.flag_revisions(spark, odd_dir).filter("change = 'appeared'")
    detected = peer.peer_spread_detection(spark, odd_dir).select("day", "org", "site", "article", "uom", "map_spread_z", "map_dollar_impact")
    both = found.join(detected, ["day", "org", "site", "article", "uom"]).collect()
    assert len(both) >= found.count() > 0
    for r in both:
        assert r["z_now"] == pytest.approx(r["map_spread_z"]) and r["impact_now"] == pytest.approx(r["map_dollar_impact"])


def queue_of(spark, folder, day):
    """The review queue of a day from the run of that day, without a cap."""
    df = review.review_queue(spark, folder, day=day, as_of=day, n=1_000_000)
    return df.withColumn("run_day", F.lit(day)).select("run_day", *[c for c in df.columns if c != "day"])


def test_backfill_gives_each_day_its_own_run(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first, last = dt.date(2026, 8, 26), dt.date(2026, 8, 27)
    got = review.queue_backfill(spark, folder, first, last)
    want = queue_of(spark, folder, first).unionByName(queue_of(spark, folder, last))
    rows = [tuple(r) for r in want.collect()]
    assert rows
    assert compare(got.columns, [tuple(r) for r in got.collect()], want.columns, rows) == []


def test_backfill_of_a_short_window_scores_from_its_start(spark, small_dir):
    """Series whose previous row lies before the window have no change to queue."""
    day = dt.date(2026, 8, 27)
    with pytest.raises(ValueError):
        review.queue_backfill(spark, small_dir, day, day, lookback=3)
    assert review.queue_backfill(spark, small_dir, day, day, orgs=["none"]).count() == 0


def table_rows(spark, path):
    return sorted((r["run_day"].day, r["x"]) for r in spark.read.parquet(path).collect())


def test_replaced_days_leave_all_others(spark, tmp_path):
    path = str(tmp_path / "queue")

    def run(rows, first, last):
        df = spark.createDataFrame([(dt.date(2026, 8, d), x) for d, x in rows], "run_day date, x int")
        sinks.replace_days(df, path, "run_day", dt.date(2026, 8, first), dt.date(2026, 8, last))

    run([(1, 1), (2, 2), (3, 3), (9, 9)], 1, 3)  # the row outside the range is not written
    assert table_rows(spark, path) == [(1, 1), (2, 2), (3, 3)]
    run([(2, 20), (2, 21), (4, 40)], 2, 4)  # the third has no rows any more
    assert table_rows(spark, path) == [(1, 1), (2, 20), (2, 21), (4, 40)]
    run([], 1, 1)
    assert table_rows(spark, path) == [(2, 20), (2, 21), (4, 40)]


def test_scored_table_keeps_days_before_the_window(spark, small_dir, tmp_path):
    out = str(tmp_path / "scored")
    for as_of in (dt.date(2026, 7, 1), dt.date(2026, 8, 28)):
        options = {"as_of": as_of}
        cli.write_result("scored_detection", peer.scored_detection(spark, small_dir, as_of), out, options)
    days = spark.read.parquet(out).agg(F.min("day"), F.max("day"), F.count_distinct("day")).first()
    assert days[0] < dt.date(2026, 6, 29) and days[1] == dt.date(2026, 8, 28)
    last = peer.scored_detection(spark, small_dir)
    assert spark.read.parquet(out).filter("day >= '2026-06-29'").count() == last.count()


def test_chosen_levels_are_named_by_their_columns():
    levels = hierarchy.chosen_levels([["department", "org"], ("org", "department"), ["site"]])
    assert levels == {"org,department": ["org", "department"], "site": ["site"]}
    for wrong in ([["org", "colour"]], [[]]):
        with pytest.raises(ValueError):
            hierarchy.chosen_levels(wrong)
