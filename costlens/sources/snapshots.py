"""Stock snapshot loads: merge restatements, validate rows, audit lateness.

A snapshot key (day, org, site, article, unit) can be loaded several times:
exact repeats, and restatements with a later ``loaded_at``.  The current
snapshot keeps the latest load per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import utc_date

SNAPSHOT_KEY = ["soh_date", "salesorg_id", "site", "article", "article_uom"]
SNAPSHOT_COLUMNS = SNAPSHOT_KEY + ["stock_at_map", "stock_on_hand", "loaded_at"]


def latest_snapshot(stock: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """One row per snapshot key: the load with the greatest ``loaded_at``.

    NULL key parts group together, as GROUP BY does.  Ties at the greatest
    ``loaded_at`` go to the larger value, then quantity, so the result is
    deterministic and every output row is an input row.  The winner is picked
    by an aggregate (partial per task, final after the shuffle), so a key with
    many loads never has to be gathered in one place.  `kept` names further
    columns to keep, which are equal in all loads of a key.
    """
    winner = F.max(F.struct("loaded_at", "stock_at_map", "stock_on_hand")).alias("w")
    by_series = ["site", "article", "soh_date", "salesorg_id", "article_uom"]  # neighbours alike, which packs well in later shuffles
    return stock.groupBy(*by_series, *kept).agg(winner).select(
        *SNAPSHOT_KEY, "w.stock_at_map", "w.stock_on_hand", "w.loaded_at", *kept
    )


def snapshot_rejects(
    stock: DataFrame,
    articles: DataFrame,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES,
) -> DataFrame:
    """Every raw snapshot row that fails validation, with the first rule broken.

    Rules in order: null_key, out_of_scope_org, excluded_article,
    unknown_article (no exact match in the article master), null_measure.
    """
    known = articles.select(F.col("Article").alias("_known")).distinct()
    tagged = stock.join(known, stock["article"] == known["_known"], "left")
    reason = (
        F.when(
            F.col("salesorg_id").isNull() | F.col("article").isNull() | F.col("article_uom").isNull(),
            F.lit("null_key"),
        )
        .when(~F.col("salesorg_id").isin(*orgs), F.lit("out_of_scope_org"))
        .when(F.col("article").isin(*excluded), F.lit("excluded_article"))
        .when(F.col("_known").isNull(), F.lit("unknown_article"))
        .when(F.col("stock_at_map").isNull() | F.col("stock_on_hand").isNull(), F.lit("null_measure"))
    )
    return (
        tagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*SNAPSHOT_COLUMNS, "reason")
    )


def late_load_audit(stock: DataFrame) -> DataFrame:
    """Per org and day: loads, keys, late loads, worst delay and restated keys.

    The delay is counted in whole days from the stock day to the UTC date of
    the load.  A key is restated when it carries more than one distinct
    (value, quantity) pair.
    """
    delay = F.datediff(utc_date("loaded_at"), F.col("soh_date"))
    per_key = stock.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum(F.when(delay > 1, 1).otherwise(0)).alias("late"),
        F.max(delay).alias("max_delay"),
        F.count_distinct(
            F.struct(F.col("stock_at_map"), F.col("stock_on_hand"))
        ).alias("versions"),
    )
    return per_key.groupBy("salesorg_id", "soh_date").agg(
        F.sum("loads").alias("loads"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("late").alias("late"),
        F.max("max_delay").cast("int").alias("max_delay"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).cast("long").alias("restated"),
    )


def restatement_value_change(stock: DataFrame) -> DataFrame:
    """Per org and day: stock value moved by reloads, from each key's first load to its latest.

    The first load has the smallest ``loaded_at`` (ties to the smaller value,
    then quantity, NULL first); the latest is the one :func:`latest_snapshot`
    keeps.  A key changed when value or quantity differs between the two,
    NULLs compared as values.  NULL values read as 0 in the money columns.
    Both ends are aggregates (partial, then final), so a key with many loads
    never sits whole in one task.
    """
    load = F.struct("loaded_at", "stock_at_map", "stock_on_hand")
    per_key = stock.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("loads"), F.min(load).alias("first"), F.max(load).alias("last")
    )
    first_value = F.coalesce(F.col("first.stock_at_map"), F.lit(0).cast("decimal(18,2)"))
    last_value = F.coalesce(F.col("last.stock_at_map"), F.lit(0).cast("decimal(18,2)"))
    change = last_value - first_value
    changed = ~(
        F.col("first.stock_at_map").eqNullSafe(F.col("last.stock_at_map"))
        & F.col("first.stock_on_hand").eqNullSafe(F.col("last.stock_on_hand"))
    )
    return per_key.groupBy("salesorg_id", "soh_date").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum(F.when(F.col("loads") > 1, 1).otherwise(0)).cast("long").alias("reloaded_keys"),
        F.sum(F.when(changed, 1).otherwise(0)).cast("long").alias("changed_keys"),
        F.sum(change).cast("double").alias("value_change"),
        F.sum(F.abs(change)).cast("double").alias("abs_value_change"),
    )
