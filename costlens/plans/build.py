"""Assembly of the shared pipelines from the input tables.

Each builder returns a lazy DataFrame; Catalyst sees the whole chain from the
Parquet scans to the result, so filters on day and org reach the scans and
unused columns are pruned.  Prices are the exception: stock days and price
starts are sorted together even when no price is read.  Jobs that read none pass ``priced=False``, and their price columns are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import config
from costlens.operators import detection, hierarchy, peers, prices, review
from costlens.operators.facts import daily_sales, net_postings
from costlens.sources.decisions import latest_decisions, valid_decisions, validate_decisions
from costlens.sources.snapshots import latest_snapshot
from costlens.sources.tables import Tables

ONE_DAY = dt.timedelta(days=1)
# Stock loads that one task compares, about.
TASK_LOADS = 250_000


def intervals(t: Tables, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Price intervals as seen on the day after `as_of`."""
    return prices.price_intervals(t.prices(), as_of + ONE_DAY)


def stock_tasks(t: Tables) -> int:
    """Tasks to deal the stock out to: more, the more loads there are."""
    return max(int(t.spark.conf.get("spark.sql.shuffle.partitions")), t.stock().count() // TASK_LOADS)


def latest_lines(t: Tables, as_of: dt.date, lookback: int, priced: bool, by_unit: bool = True) -> DataFrame:
    """Latest in-scope stock lines of [as_of - lookback, as_of], with their list price (asp) if `priced`.

    All loads of a stock line share its site, article and day.  They are dealt
    out once, by keys that also serve the next step, before any is compared:
    the scans then sort nothing, however many rows their files hold.  Loads
    without prices are dealt out by peer group, to more tasks the more there are;
    without `by_unit` all units of an article, org and day stay together.
    """
    loads = peers.scope_filter(t.stock(), config.window_start(as_of, lookback), as_of, t.orgs, t.excluded)
    if not priced:
        loads = loads.withColumn("uom", F.coalesce("article_uom", F.lit("")))
        return latest_snapshot(loads.repartition(stock_tasks(t), "salesorg_id", *["uom"] * by_unit, "article", "soh_date"), kept=["uom"])
    loads = prices.attach_price(loads.withColumn("day", F.col("soh_date")), intervals(t, as_of), "asp")
    return latest_snapshot(loads, kept=["asp"])


def stock_panel(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
    priced: bool = False,
) -> DataFrame:
    """Latest in-scope stock lines of [as_of - lookback, as_of] with article labels."""
    return peers.stock_panel(latest_lines(t, as_of, lookback, priced), t.articles())


def baseline(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
    priced: bool = True,
    mean_price: bool = False,
) -> DataFrame:
    """Peer baseline over [as_of - lookback, as_of]; `mean_price` suits jobs that read org_asp."""
    start = config.window_start(as_of, lookback)
    panel = peers.stock_panel(latest_lines(t, as_of, lookback, mean_price), t.articles() if mean_price else None)
    sales = daily_sales(t.sales(), start, as_of, t.orgs)
    if mean_price:
        return peers.peer_baseline(panel, sales, intervals(t, as_of), mean_price=True)
    return peers.peer_baseline(panel, sales, intervals(t, as_of) if priced else None, articles=t.articles(), tasks=stock_tasks(t))


def detected(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
    priced: bool = True,
    mean_price: bool = False,
) -> DataFrame:
    """Peer-spread detection, keeping every baseline column."""
    return detection.detect_peer_spreads(baseline(t, as_of, lookback, priced, mean_price))


def hierarchy_panel(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    priced: bool = True,
) -> DataFrame:
    """Enriched panel with exact decimal measures."""
    start = config.window_start(as_of, lookback)
    return hierarchy.enriched_panel(
        latest_lines(t, as_of, lookback, priced), t.articles(), t.hierarchy(), t.sites(),
        None, start, as_of, t.orgs, t.excluded,
    )


def hierarchy_rollup(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    priced: bool = True,
) -> DataFrame:
    return hierarchy.rollup_levels(hierarchy_panel(t, as_of, lookback, priced))


def hierarchy_scored(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    priced: bool = True,
) -> DataFrame:
    """Scored levels, one row per series and day (before channels are attached)."""
    return hierarchy.score_levels(hierarchy_rollup(t, as_of, lookback, priced))


def hierarchy_detected(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    priced: bool = True,
) -> DataFrame:
    """Scored levels with postings and channels (all columns, lag_asp included)."""
    scored = hierarchy_scored(t, as_of, lookback, priced)
    return hierarchy.attach_postings_and_channels(scored, net_postings(t.ledger()), t.sites())


def significant(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
) -> DataFrame:
    return hierarchy.significant_series(hierarchy_detected(t, as_of, lookback))


def decisions_log(t: Tables) -> DataFrame:
    """Valid reviewer submissions, typed."""
    return valid_decisions(validate_decisions(t.decisions()))


def current_decisions(t: Tables) -> DataFrame:
    return latest_decisions(decisions_log(t))


def view(
    t: Tables,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
) -> DataFrame:
    """Review view: significant series with attributes and current decision."""
    return review.review_view(significant(t, as_of, lookback), t.attributes(), current_decisions(t))


def queue(
    t: Tables,
    day: dt.date | None = None,
    pattern: str = "%",
    min_impact: float = config.REVIEW_MIN_IMPACT,
    n: int = config.REVIEW_QUEUE_ROWS,
    as_of: dt.date = config.DEFAULT_AS_OF,
    order: str = "signed",
) -> DataFrame:
    """Review queue of `day` (by default the one before `as_of`), with the review measures."""
    day = as_of - ONE_DAY if day is None else day
    return review.review_queue(view(t, as_of), day, pattern, min_impact, n, order=order)
