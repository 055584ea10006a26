"""Effective-dated sell prices.

A price holds from its start date until the day before the next start of the
same article and site.  Days are attached either by exploding each interval
over the reporting window (the daily price table) or by carrying the last start
forward over a daily panel, which avoids materialising unsold days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import ratio, trim_zeros

INTERVAL_KEY = ["article", "site"]


def price_intervals(
    prices: DataFrame, today: dt.date, open_days: int = config.OPEN_PRICE_DAYS
) -> DataFrame:
    """Non-overlapping validity intervals per (article, site).

    Rows without a start date (NULL or '') are dropped; articles lose their
    leading zeros; the highest price per (article, site, start) wins; an
    interval ends the day before the next start, the last one ``open_days``
    after ``today``.  NULL sites form their own group.
    """
    start = F.try_to_date(F.nullif(F.col("DateSellPriceStart"), F.lit("")), "yyyy-MM-dd")
    starts = (
        prices.select(
            trim_zeros("Article").alias("article"),
            F.col("Site").alias("site"),
            start.alias("valid_from"),
            F.col("CurrentSellPrice").alias("price"),
        )
        .filter(F.col("valid_from").isNotNull())
        .groupBy("article", "site", "valid_from")
        .agg(F.max("price").cast("double").alias("price"))
    )
    nxt = F.lead("valid_from").over(Window.partitionBy(*INTERVAL_KEY).orderBy("valid_from"))
    last_day = F.date_add(F.lit(today), open_days)
    return starts.select(
        "article",
        "site",
        "valid_from",
        F.coalesce(F.date_sub(nxt, 1), last_day).alias("valid_to"),
        "price",
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of [start, end], both ends included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )


def daily_prices(intervals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The price in force for every day of [start, end] covered by an interval.

    A range join written as an explode: each interval is clipped to the window
    and expanded to its days, so no nested-loop join is planned.  Intervals
    that miss the window are dropped before the explode.
    """
    lo = F.greatest(F.col("valid_from"), F.lit(start))
    hi = F.least(F.col("valid_to"), F.lit(end))
    return intervals.filter(lo <= hi).select(
        F.explode(F.sequence(lo, hi)).alias("day"), "article", "site", "price"
    )


def attach_price(panel: DataFrame, intervals: DataFrame, out: str = "asp", tasks: int | None = None) -> DataFrame:
    """Backward as-of join: each panel row gets the price whose interval holds its day.

    Stock days and interval starts of a (site, article) are sorted together
    once, and the last start is carried forward, so no stock day is paired with
    more than one interval.  Rows without a price in force get NULL.  `tasks` sets
    how many tasks share the work, instead of the session's shuffle partitions.
    """
    starts = intervals.filter(F.col("site").isNotNull() & F.col("article").isNotNull()).select(
        "site", "article", F.col("valid_from").alias("day"), F.struct("valid_to", "price").alias("_start")
    )
    both = panel.withColumn("_stock", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    if tasks:
        both = both.repartition(tasks, "site", "article")
    so_far = Window.partitionBy("site", "article").orderBy("day", F.asc_nulls_first("_stock")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = both.withColumn("_start", F.last("_start", ignorenulls=True).over(so_far)).filter("_stock")
    in_force = F.when(F.col("_start.valid_to") >= F.col("day"), F.col("_start.price"))
    return carried.withColumn(out, in_force).drop("_stock", "_start")


def price_changes(intervals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Price changes that take effect in [start, end], against the previous interval."""
    w = Window.partitionBy(*INTERVAL_KEY).orderBy("valid_from")
    prev = F.lag("price").over(w)
    return (
        intervals.select("article", "site", "valid_from", "price", prev.alias("prev_price"),
                         F.lag("valid_from").over(w).alias("_prev_from"))
        .filter(F.col("_prev_from").isNotNull() & F.col("valid_from").between(F.lit(start), F.lit(end)))
        .select(
            "article",
            "site",
            "valid_from",
            "prev_price",
            "price",
            (F.col("price") - F.col("prev_price")).alias("change"),
            (ratio("price", "prev_price") - 1).alias("pct"),
        )
    )
