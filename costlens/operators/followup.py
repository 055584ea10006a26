"""What happens around an anomaly: revaluations, relapses and price changes.

Each job relates anomalous site rows of the hierarchy detection to other
events on the same (org, site, article): a manual revaluation in the ledger
after it (backlog) or before it (unexplained revaluations), another anomalous
day after a resolved decision (reopen rate), or a sell-price change just
before it (price response).  Each is an equi-join on those three keys with a
bounded day range as an extra condition, so Spark partitions both sides by
the keys (or broadcasts one side when its estimated size is under the
broadcast threshold) and a key never pairs more rows than its own events.
The aggregates after the join group by a superset of the join keys, so they
reuse its partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import movement_impact, ratio
from costlens.operators.dims import site_states
from costlens.operators.investigate import count_if

SITE_KEY = ["org", "site", "article"]


def anomalous_site_rows(scored: DataFrame, k: float = config.Z_LIMIT) -> DataFrame:
    """Site-level series days with abs(cost z-score) > k and the stock value they moved."""
    return scored.filter(
        (F.col("level") == "Site") & (F.abs(F.col("map_z_score")) > k)
    ).select(
        "level", "series_key", "day", *SITE_KEY, "uom",
        movement_impact().alias("movement_impact"),
    )


def posting_backlog(
    anomalous: DataFrame, postings: DataFrame, days: int = config.POSTING_FOLLOW_UP_DAYS
) -> DataFrame:
    """Per org and week (Monday start): anomalous site rows and the money still unposted.

    A row counts as posted when a manual revaluation for its org, site and
    article is dated on its day or in the `days` days after it.  Money is the
    absolute stock value moved by the cost change (quantity times cost change).
    """
    posted_days = postings.select(
        F.col("org").alias("_p_org"), F.col("site").alias("_p_site"),
        F.col("article").alias("_p_article"), F.col("day").alias("_p_day"),
    )
    cond = (
        (anomalous["org"] == posted_days["_p_org"])
        & (anomalous["site"] == posted_days["_p_site"])
        & (anomalous["article"] == posted_days["_p_article"])
        & posted_days["_p_day"].between(anomalous["day"], F.date_add(anomalous["day"], days))
    )
    per_row = (
        anomalous.join(posted_days, cond, "left")
        .groupBy(*SITE_KEY, "level", "series_key", "day")
        .agg(
            F.max(F.col("_p_day").isNotNull()).alias("posted"),
            F.max(F.abs(F.col("movement_impact"))).alias("money"),
        )
    )
    unposted = ~F.col("posted")
    backlog_value = F.sum(F.when(unposted, F.col("money")).otherwise(F.lit(0.0)))
    return (
        per_row.groupBy("org", F.date_trunc("week", "day").cast("date").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("anomalous_rows"),
            count_if(unposted).alias("backlog_rows"),
            backlog_value.alias("backlog_value"),
            F.sum("money").alias("anomalous_value"),
        )
        .withColumn("backlog_share", ratio("backlog_value", "anomalous_value"))
    )


def department_of(hierarchy: DataFrame) -> DataFrame:
    """One department per (article, org); a missing label reads ''.

    Should the master list an article twice in one org with different
    departments, the greatest label wins, so a decision is never counted twice.
    """
    return hierarchy.groupBy(
        F.col("Article").alias("article"), F.col("SalesOrg").alias("org")
    ).agg(F.max(F.coalesce(F.col("DepartmentDescription"), F.lit(""))).alias("department"))


def reopen_rate(
    current: DataFrame,
    anomalous: DataFrame,
    hierarchy: DataFrame,
    start: dt.date,
    end: dt.date,
    days: int = config.REOPEN_DAYS,
    resolution: str = "Resolved",
) -> DataFrame:
    """Per org and department: rows whose current decision is `resolution`, and the share
    whose series (same org, site and article) is anomalous again within `days` days.

    Only decisions on days in [start, end - days] count, so every follow-up day
    lies inside the scored horizon [start, end].
    """
    resolved = current.filter(
        (F.col("resolution_description") == resolution)
        & F.col("soh_date").between(F.lit(start), F.lit(end - dt.timedelta(days=days)))
    ).select(
        F.col("soh_date").alias("day"), F.col("salesorg_id").alias("org"), "site", "article"
    )
    again = anomalous.select(
        F.col("org").alias("_a_org"), F.col("site").alias("_a_site"),
        F.col("article").alias("_a_article"), F.col("day").alias("_a_day"),
    ).distinct()
    cond = (
        (resolved["org"] == again["_a_org"])
        & (resolved["site"] == again["_a_site"])
        & (resolved["article"] == again["_a_article"])
        & (again["_a_day"] > resolved["day"])
        & (again["_a_day"] <= F.date_add(resolved["day"], days))
    )
    per_decision = (
        resolved.join(again, cond, "left")
        .groupBy(*SITE_KEY, "day")
        .agg(F.max(F.col("_a_day").isNotNull()).alias("reopened"))
    )
    labelled = per_decision.join(department_of(hierarchy), ["article", "org"], "left").withColumn(
        "department", F.coalesce(F.col("department"), F.lit(""))
    )
    return (
        labelled.groupBy("org", "department")
        .agg(
            F.count(F.lit(1)).alias("resolved_rows"),
            count_if(F.col("reopened")).alias("reopened_rows"),
        )
        .withColumn("reopen_rate", ratio("reopened_rows", "resolved_rows"))
    )


def unexplained_revaluations(
    postings: DataFrame,
    anomalous: DataFrame,
    start: dt.date,
    end: dt.date,
    days: int = config.POSTING_FOLLOW_UP_DAYS,
    orgs=config.ORGS_IN_SCOPE,
) -> DataFrame:
    """Per org and week (Monday start): manual revaluations, and those with no anomalous
    site row of the same org, site and article on their day or the `days` days before.

    Only postings dated in [start + days, end] of in-scope orgs count, so the
    whole look-back of each lies inside the scored horizon [start, end].
    Amounts are the net posting per (org, site, article, day).
    """
    posted = postings.filter(
        F.col("day").between(F.lit(start + dt.timedelta(days=days)), F.lit(end))
        & F.col("org").isin(*orgs)
    )
    causes = anomalous.select(
        F.col("org").alias("_a_org"), F.col("site").alias("_a_site"),
        F.col("article").alias("_a_article"), F.col("day").alias("_a_day"),
    ).distinct()
    cond = (
        (posted["org"] == causes["_a_org"])
        & (posted["site"] == causes["_a_site"])
        & (posted["article"] == causes["_a_article"])
        & causes["_a_day"].between(F.date_sub(posted["day"], days), posted["day"])
    )
    per_posting = (
        posted.join(causes, cond, "left")
        .groupBy(*SITE_KEY, "day")
        .agg(
            F.max(F.col("_a_day").isNotNull()).alias("explained"),
            F.max(F.col("net_posting").cast("double")).alias("net"),
        )
    )
    unexplained = ~F.col("explained")
    return per_posting.groupBy("org", F.date_trunc("week", "day").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("posting_rows"),
        count_if(unexplained).alias("unexplained_rows"),
        F.sum(F.when(unexplained, F.col("net")).otherwise(F.lit(0.0))).alias("unexplained_net"),
        F.sum(F.when(unexplained, F.abs(F.col("net"))).otherwise(F.lit(0.0))).alias("unexplained_abs"),
    )


def price_change_response(
    changes: DataFrame,
    anomalous: DataFrame,
    sites: DataFrame,
    hierarchy: DataFrame,
    start: dt.date,
    end: dt.date,
    days: int = config.REOPEN_DAYS,
    orgs=config.ORGS_IN_SCOPE,
) -> DataFrame:
    """Per org and department: sell-price changes, and how many are followed by an
    anomalous unit cost at the same site and article on their day or within `days` days.

    A price change should not move the moving average cost; a cost anomaly
    right after one often means a price was entered where a cost belongs.
    Only changes of a non-zero amount dated in [start, end - days] count, so
    every follow-up day lies inside the scored horizon; the org of a change
    is the org of its site in the site master (in-scope orgs only).
    """
    org_sites = site_states(sites).filter(F.col("org").isin(*orgs)).select("org", "site")
    changed = (
        changes.filter(
            (F.col("change") != 0)
            & F.col("valid_from").between(F.lit(start), F.lit(end - dt.timedelta(days=days)))
        )
        .select("article", "site", "valid_from")
        .join(org_sites, "site")
    )
    again = anomalous.select(
        F.col("org").alias("_a_org"), F.col("site").alias("_a_site"),
        F.col("article").alias("_a_article"), F.col("day").alias("_a_day"),
    ).distinct()
    cond = (
        (changed["org"] == again["_a_org"])
        & (changed["site"] == again["_a_site"])
        & (changed["article"] == again["_a_article"])
        & again["_a_day"].between(changed["valid_from"], F.date_add(changed["valid_from"], days))
    )
    per_change = (
        changed.join(again, cond, "left")
        .groupBy(*SITE_KEY, "valid_from")
        .agg(F.max(F.col("_a_day").isNotNull()).alias("followed"))
    )
    labelled = per_change.join(department_of(hierarchy), ["article", "org"], "left").withColumn(
        "department", F.coalesce(F.col("department"), F.lit(""))
    )
    return (
        labelled.groupBy("org", "department")
        .agg(
            F.count(F.lit(1)).alias("price_changes"),
            count_if(F.col("followed")).alias("followed_changes"),
        )
        .withColumn("response_rate", ratio("followed_changes", "price_changes"))
    )


def weekday_profile(anomalous: DataFrame) -> DataFrame:
    """Per org and ISO weekday (1 = Monday): anomalous site rows, the money they move
    (absolute quantity times cost change) and their share of the org's anomalous rows.

    The share divides by a per-org total over the aggregated rows (at most
    seven per org), so no row-level window is needed.
    """
    per_day = anomalous.groupBy("org", (F.weekday("day") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("anomalous_rows"),
        F.sum(F.abs(F.col("movement_impact"))).alias("money"),
    )
    org_rows = F.sum("anomalous_rows").over(Window.partitionBy("org"))
    return per_day.withColumn("row_share", ratio("anomalous_rows", org_rows))
