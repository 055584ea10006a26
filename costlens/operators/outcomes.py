"""What unit-cost departures cost, how many sites share them, and what the ledger did about them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import ratio
from costlens.operators.followup import SITE_KEY
from costlens.operators.investigate import count_if
from costlens.sources.decisions import DECISION_KEY


def shared_cost_changes(detected: DataFrame, factor: float = config.COST_JUMP_FACTOR) -> DataFrame:
    """Per org, article, unit and day: sites whose cost rose or fell by more than `factor`.

    Costs are compared with the previous row of the series; rows without two
    positive costs are not comparable.  A direction without a move has no row.
    """
    moves = {"up": F.col("map") / F.col("lag_map") > factor, "down": F.col("lag_map") / F.col("map") > factor}
    money = F.col("qty") * F.col("map_diff")
    sides = [
        F.struct(F.lit(name).alias("direction"), count_if(moved).alias("moved"), F.sum(F.when(moved, money)).alias("impact"))
        for name, moved in moves.items()
    ]
    return (
        detected.filter((F.col("map") > 0) & (F.col("lag_map") > 0))
        .groupBy("day", "org", "article", "uom")
        .agg(F.count(F.lit(1)).alias("comparable"), F.array(*sides).alias("sides"))
        .select("*", F.inline("sides"))
        .filter(F.col("moved") > 0)
        .select("day", "org", "article", "uom", "direction", "moved", "comparable", ratio("moved", "comparable").alias("share"), "impact")
    )


def margin_at_peer_cost(baseline: DataFrame, departments: DataFrame) -> DataFrame:
    """Per org, department and week (Monday start): margin of the units sold at each site's own
    cost and at the cost of its peers.

    `misstated` adds up the differences line by line, so costs that are too
    high at one site do not hide those that are too low at another.
    """
    cost, peer_cost = F.col("units") * F.col("map"), F.col("units") * F.col("peer_map")
    sold = baseline.filter((F.col("units") != 0) & F.col("map").isNotNull() & F.col("peer_map").isNotNull())
    return (
        sold.join(departments, ["article", "org"], "left")
        .groupBy("org", F.coalesce("department", F.lit("")).alias("department"), F.date_trunc("week", "day").cast("date").alias("week"))
        .agg(
            F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum(cost).alias("cost"),
            F.sum(peer_cost).alias("peer_cost"), F.sum(F.abs(cost - peer_cost)).alias("misstated"),
        )
        .select(
            "org", "department", "week", "sales", "units", "cost", "peer_cost",
            ratio(F.col("sales") - F.col("cost"), "sales").alias("margin"),
            ratio(F.col("sales") - F.col("peer_cost"), "sales").alias("peer_margin"), "misstated",
        )
    )


def cutoff_backtest(
    detected: DataFrame,
    postings: DataFrame,
    as_of: dt.date,
    cutoffs: Sequence[float] = config.BACKTEST_CUTOFFS,
    days: int = config.POSTING_FOLLOW_UP_DAYS,
) -> DataFrame:
    """Per org and z-score cut-off: how well flags predict a manual revaluation within `days` days.

    Only days whose whole follow-up lies before `as_of` count.  Rows meet the
    posting days of their org, site and article as one sorted-merge row, so the
    ledger is never held in one place, however long it is.
    """
    posted = postings.filter(F.col("net_posting") != 0).groupBy(*SITE_KEY).agg(F.collect_set("day").alias("posted"))
    hit = F.exists("posted", lambda d: d.between(F.col("day"), F.date_add("day", days)))
    rows = detected.filter(F.col("map_spread_z").isNotNull() & (F.col("day") <= F.lit(as_of - dt.timedelta(days=days))))
    rows = rows.select(*SITE_KEY, "day", F.abs("map_spread_z").alias("z")).join(posted.hint("merge"), SITE_KEY, "left").withColumn("hit", hit)
    sides = [
        F.struct(
            F.lit(float(c)).alias("cutoff"), count_if(F.col("z") > c).alias("flagged"),
            count_if((F.col("z") > c) & F.col("hit")).alias("hits"),
        )
        for c in sorted(set(cutoffs))
    ]
    return (
        rows.groupBy("org")
        .agg(F.count(F.lit(1)).alias("rows"), count_if(F.col("hit")).alias("corrected"), F.array(*sides).alias("sides"))
        .select("*", F.inline("sides"))
        .select(
            "org", "cutoff", "rows", "corrected", "flagged", "hits",
            ratio("hits", "flagged").alias("precision"), ratio("hits", "corrected").alias("recall"),
        )
    )


def adjustment_settlement(
    log: DataFrame,
    postings: DataFrame,
    detected: DataFrame,
    as_of: dt.date,
    days: int = config.POSTING_FOLLOW_UP_DAYS,
) -> DataFrame:
    """Each reviewed row whose latest decision requires an adjustment, with its postings.

    Status is posted when a non-zero revaluation of the same org, site and
    article is dated on the stock day or within `days` days, otherwise waiting
    until those days are over and overdue from then on.  If decisions share
    the latest time, one that requires an adjustment is enough.
    """
    required = F.when(F.col("adjustment_description") == "Adjustment Required", F.col("posting_dt"))
    asked = (
        log.groupBy(*DECISION_KEY).agg(F.max("posting_dt").alias("decided_at"), F.max(required).alias("_required"))
        .filter(F.col("_required") == F.col("decided_at"))
        .select(F.col("soh_date").alias("day"), F.col("salesorg_id").alias("org"), "site", "article", "decided_at")
    )
    posted = postings.filter(F.col("net_posting") != 0).select(*SITE_KEY, F.col("day").alias("posted_on"), "net_posting")
    posted = (
        asked.join(posted, SITE_KEY).filter(F.col("posted_on").between(F.col("day"), F.date_add("day", days)))
        .groupBy(*SITE_KEY, "day").agg(F.sum("net_posting").cast("decimal(28,2)").alias("posted"), F.min("posted_on").alias("first_posted"))
    )
    impact = detected.groupBy(*SITE_KEY, "day").agg(F.sum(F.col("qty") * F.col("map_diff")).alias("impact"))
    over = F.date_add("day", days) <= F.lit(as_of)
    status = F.when(F.col("first_posted").isNotNull(), "posted").when(over, "overdue").otherwise("waiting")
    return asked.join(posted, [*SITE_KEY, "day"], "left").join(impact, [*SITE_KEY, "day"], "left").select(
        F.col("day").alias("soh_date"), F.col("org").alias("salesorg_id"), "site", "article",
        "decided_at", "impact", "posted", "first_posted", status.alias("status"),
    )
