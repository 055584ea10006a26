"""Peer baseline: each site's stock line beside the rest of its organisation.

A peer group is (org, unit, article, day), so it holds a few lines per site at
most.  By default group totals come from an aggregate joined back to the rows on
the group key, before the list price is attached: a panel that is dealt out by
peer group is not shuffled again for that, and prices leave the rows of a series
together for its statistics.  The mean list price is then its own aggregate,
left-joined on the group key, which a job that never reads it loses in the
optimizer.  Jobs that read it take all totals as window sums after the prices,
so that the panel is built once.  The leave-one-out peer figures are total minus own row.  Sums and
differences are exact decimals, so a group of one has peer quantity exactly 0
and a NULL peer cost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import ratio
from costlens.operators.dims import article_labels
from costlens.operators.prices import attach_price

PEER_GROUP = ["org", "uom", "article", "day"]
PANEL_KEY = ["day", "org", "site", "article", "uom"]


def dbl(c: str):
    """A column cast to double."""
    return F.col(c).cast("double")


BASELINE_COLUMNS = [
    "day", "org", "site", "article", "description", "uom",
    "value", "qty", "map", "sales", "units", "asp",
    "org_value", "org_qty", "org_sales", "org_units", "org_map", "org_asp",
    "peer_value", "peer_qty", "peer_map", "peer_price",
]

PROFILE_COLUMNS = ["org", "article", "day", "sites", "stock_lines", "units", "lone_lines", "largest_group", "lone_share"]


def scope_filter(
    stock: DataFrame,
    start: dt.date,
    end: dt.date,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES,
) -> DataFrame:
    """Snapshot rows of [start, end], in-scope orgs, analysed articles (NULLs drop)."""
    return stock.filter(
        F.col("soh_date").between(F.lit(start), F.lit(end))
        & F.col("salesorg_id").isin(*orgs)
        & ~F.col("article").isin(*excluded)
    )


def stock_panel(latest: DataFrame, articles: DataFrame | None) -> DataFrame:
    """Daily stock lines with description, unit, decimal measures and unit cost.

    The article must match the master exactly (padded keys drop out).  NULL
    measures read as 0; cost is NULL when the quantity is 0.  A unit without
    NULLs (uom) and a list price (asp) that `latest` carries are used.  Without
    articles all lines stay, without a description.
    """
    if articles is not None:
        latest = latest.join(article_labels(articles).select("article", "description"), "article")
    value = F.coalesce(F.col("stock_at_map"), F.lit(0).cast("decimal(18,2)"))
    qty = F.coalesce(F.col("stock_on_hand"), F.lit(0).cast("decimal(18,3)"))
    return latest.select(
        F.col("soh_date").alias("day"),
        F.col("salesorg_id").alias("org"),
        "site",
        "article",
        *[c for c in latest.columns if c == "description"],
        F.col("uom") if "uom" in latest.columns else F.coalesce("article_uom", F.lit("")).alias("uom"),
        value.alias("value_d"),
        qty.alias("qty_d"),
        *[c for c in latest.columns if c == "asp"],
    )


def peer_baseline(
    panel: DataFrame,
    sales_daily: DataFrame,
    intervals: DataFrame | None,
    mean_price: bool = False,
    articles: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Attach sales, list price, org totals and leave-one-out peer figures.

    `panel` comes from :func:`stock_panel`, `sales_daily` from
    ``facts.daily_sales`` and `intervals` from ``prices.price_intervals``.
    Without intervals no price is joined, and asp and org_asp are NULL.
    `mean_price` deals stock and sales out by peer group once for org_asp and
    all totals, which is cheaper for jobs that read it; the values are the same
    either way.  An asp that `panel` carries is then used.  Otherwise the
    article master may be given here instead of to :func:`stock_panel`: it then
    meets one row per peer group, and the panel is not shuffled by article.
    `tasks` share the rows when prices are attached, and keep them for their series.
    """
    sold = sales_daily.select(
        "org", "site", "article", F.col("unit").alias("uom"), "day",
        F.col("sales").alias("sales_d"), F.col("units").alias("units_d"),
    )
    zero2 = F.lit(0).cast("decimal(28,2)")
    zero3 = F.lit(0).cast("decimal(28,3)")
    if mean_price:
        panel = panel if "asp" in panel.columns else attach_price(panel, intervals, "asp")
        both = panel.withColumn("_stock", F.lit(True)).unionByName(sold, allowMissingColumns=True).repartition(*PEER_GROUP)
        line, group = Window.partitionBy(*PANEL_KEY), Window.partitionBy(*PEER_GROUP)
        df = both.withColumns({
            "sales_d": F.coalesce(F.max("sales_d").over(line), zero2),  # one row of sales per line
            "units_d": F.coalesce(F.max("units_d").over(line), zero3),
        }).filter("_stock").drop("_stock")
        sums = {f"org_{c}_d": F.sum(f"{c}_d").over(group) for c in ("value", "qty", "sales", "units")}
        return baseline_measures(df.withColumns({**sums, "org_asp": F.avg("asp").over(group)}))
    df = (
        panel.join(sold, ["org", "site", "article", "uom", "day"], "left")
        .withColumns({
            "sales_d": F.coalesce("sales_d", zero2),
            "units_d": F.coalesce("units_d", zero3),
        })
    )
    totals = [F.sum(f"{c}_d").alias(f"org_{c}_d") for c in ("value", "qty", "sales", "units")]
    grouped = df.groupBy(*PEER_GROUP).agg(*totals)
    if articles is not None:
        grouped = grouped.join(article_labels(articles).select("article", "description"), "article")
    df = df.join(grouped.hint("merge"), PEER_GROUP)  # as many as there are peer groups, too many to copy to every task
    if intervals is None:
        none = F.lit(None).cast("double")
        df = df.withColumns({"asp": none, "org_asp": none})
    else:
        priced = attach_price(df, intervals, "asp", tasks)
        df = priced.join(priced.groupBy(*PEER_GROUP).agg(F.avg("asp").alias("org_asp")), PEER_GROUP, "left")
    return baseline_measures(df)


def baseline_measures(df: DataFrame) -> DataFrame:
    """Leave-one-out peer figures and unit costs of stock lines that carry their group's totals."""
    df = df.withColumns({
        "peer_value_d": F.col("org_value_d") - F.col("value_d"),
        "peer_qty_d": F.col("org_qty_d") - F.col("qty_d"),
        "peer_sales_d": F.col("org_sales_d") - F.col("sales_d"),
        "peer_units_d": F.col("org_units_d") - F.col("units_d"),
    })
    return df.select(
        "day", "org", "site", "article", "description", "uom",
        dbl("value_d").alias("value"),
        dbl("qty_d").alias("qty"),
        ratio("value_d", "qty_d").alias("map"),
        dbl("sales_d").alias("sales"),
        dbl("units_d").alias("units"),
        "asp",
        dbl("org_value_d").alias("org_value"),
        dbl("org_qty_d").alias("org_qty"),
        dbl("org_sales_d").alias("org_sales"),
        dbl("org_units_d").alias("org_units"),
        ratio("org_value_d", "org_qty_d").alias("org_map"),
        "org_asp",
        dbl("peer_value_d").alias("peer_value"),
        dbl("peer_qty_d").alias("peer_qty"),
        ratio("peer_value_d", "peer_qty_d").alias("peer_map"),
        dbl("peer_sales_d").alias("peer_sales"),
        dbl("peer_units_d").alias("peer_units"),
        ratio("peer_sales_d", "peer_units_d").alias("peer_price"),
    )


def peer_group_profile(panel: DataFrame) -> DataFrame:
    """Per org, article and day: how many sites stock it and how many stand alone.

    A stock line is lone when it is the only one of its peer group (org,
    unit, article, day): it has no peers, so it can never be scored against
    them.  The first line of each site is marked, then lines and marks are
    counted per unit and summed per article.  All steps keep the lines of an
    org, article and day together, so a panel that is dealt out by these keys
    is not shuffled again, in as many tasks as it was dealt to.
    """
    keys = ["org", "article", "day"]
    in_site = Window.partitionBy(*keys, "site").orderBy("uom")
    marked = panel.withColumn("_first", F.col("site").isNotNull() & (F.row_number().over(in_site) == 1))
    per_unit = marked.groupBy(*keys, "uom").agg(F.count(F.lit(1)).alias("n"), F.count_if("_first").alias("_sites"))
    return (
        per_unit.groupBy(*keys)
        .agg(
            F.sum("_sites").alias("sites"),
            F.sum("n").alias("stock_lines"),
            F.count(F.lit(1)).alias("units"),
            F.count_if(F.col("n") == 1).alias("lone_lines"),
            F.max("n").alias("largest_group"),
        )
        .withColumn("lone_share", ratio("lone_lines", "stock_lines"))
    )


def unit_split_audit(latest_in_scope: DataFrame, articles: DataFrame) -> DataFrame:
    """Per org and day: stock lines, lines whose snapshot unit differs from the article
    master's sales unit (and their stock value), and (site, article) pairs held in two or
    more units.

    Peer scoring groups by the snapshot unit and hierarchy scoring takes the
    master's unit, so these lines are scored differently by the two.  Missing
    units read as ''; only articles in the master count.
    """
    labels = article_labels(articles).select("article", "sales_uom")
    lines = latest_in_scope.join(labels, "article", "inner").select(
        F.col("salesorg_id").alias("org"),
        F.col("soh_date").alias("day"),
        "site",
        "article",
        F.coalesce(F.col("article_uom"), F.lit("")).alias("uom"),
        F.coalesce(F.col("stock_at_map"), F.lit(0).cast("decimal(18,2)")).alias("value_d"),
        "sales_uom",
    )
    off = F.col("uom") != F.col("sales_uom")
    per_pair = lines.groupBy("org", "day", "site", "article").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(off, 1).otherwise(0)).alias("_off"),
        F.sum(F.when(off, F.col("value_d"))).alias("_off_value"),
    )
    return per_pair.groupBy("org", "day").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_off").cast("long").alias("off_master_lines"),
        F.coalesce(F.sum("_off_value"), F.lit(0)).cast("double").alias("off_master_value"),
        F.sum(F.when(F.col("_lines") >= 2, 1).otherwise(0)).cast("long").alias("split_pairs"),
    )
