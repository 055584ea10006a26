"""Jobs over the raw inputs: snapshot merge and checks, prices, sales, ledger.

Every job takes (spark, data_dir) plus keyword parameters and returns a lazy
DataFrame; ``costlens.sources.sinks`` writes results.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import trim_zeros
from costlens.operators import prices
from costlens.operators.facts import daily_sales, net_postings, revaluations_by_user_type
from costlens.plans.build import ONE_DAY
from costlens.sources import snapshots
from costlens.sources.tables import Tables


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock snapshot: the latest load per snapshot key."""
    return snapshots.latest_snapshot(Tables(spark, data_dir).stock())


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot rows that fail validation, with the first rule broken."""
    t = Tables(spark, data_dir)
    return snapshots.snapshot_rejects(t.stock(), t.articles())


def late_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late loads and restatements arrive, per org and day."""
    return snapshots.late_load_audit(Tables(spark, data_dir).stock())


def price_intervals(
    spark: SparkSession, data_dir: str, today: dt.date = config.DEFAULT_AS_OF + ONE_DAY
) -> DataFrame:
    """Non-overlapping sell-price validity intervals per article and site."""
    return prices.price_intervals(Tables(spark, data_dir).prices(), today)


def daily_sell_price(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Sell price in force for every article, site and day of the window."""
    iv = prices.price_intervals(Tables(spark, data_dir).prices(), as_of + ONE_DAY)
    return prices.daily_prices(iv, config.window_start(as_of, lookback), as_of)


def price_change_events(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Sell-price changes taking effect in the window, with their size."""
    iv = prices.price_intervals(Tables(spark, data_dir).prices(), as_of + ONE_DAY)
    return prices.price_changes(iv, config.window_start(as_of, lookback), as_of)


def daily_sales_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Sales amount and units per org, site, article, unit and day."""
    return daily_sales(
        Tables(spark, data_dir).sales(), config.window_start(as_of, lookback), as_of
    )


def net_ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net manual stock revaluations per org, site, article and posting date."""
    return net_postings(Tables(spark, data_dir).ledger())


def flag_match(df: DataFrame, keys: DataFrame, pairs: dict[str, str], flag: str) -> DataFrame:
    """Add boolean `flag`: true when df's columns (values of `pairs`) meet a key row.

    `keys` must be distinct on the compared columns, so the left join never
    multiplies rows.
    """
    renamed = keys.select(*[F.col(k).alias(f"_{flag}_{k}") for k in pairs]).withColumn(
        flag, F.lit(True)
    )
    cond = reduce(and_, [df[s] == renamed[f"_{flag}_{k}"] for k, s in pairs.items()])
    return df.join(renamed, cond, "left").select(*df.columns, flag)


def key_trim_mismatch_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org: stock rows whose article meets price or sales keys only once zeros are trimmed.

    Each lookup is a left semi/anti test expressed as a left join to the
    distinct keys of the other side, flagged before one aggregation.
    """
    t = Tables(spark, data_dir)
    stock = snapshots.latest_snapshot(t.stock()).select(
        "salesorg_id", "site", "article", trim_zeros("article").alias("_trimmed")
    )
    iv = prices.price_intervals(t.prices(), as_of + ONE_DAY)
    price_keys = iv.select("site", "article").distinct()
    sales = daily_sales(t.sales(), config.window_start(as_of, lookback), as_of)
    sale_keys = sales.select("org", "site", "article").distinct()

    df = stock
    lookups = [
        ("p_exact", price_keys, {"site": "site", "article": "article"}),
        ("p_trim", price_keys, {"site": "site", "article": "_trimmed"}),
        ("s_exact", sale_keys, {"org": "salesorg_id", "site": "site", "article": "article"}),
        ("s_trim", sale_keys, {"org": "salesorg_id", "site": "site", "article": "_trimmed"}),
    ]
    for flag, keys, pairs in lookups:
        df = flag_match(df, keys, pairs, flag)

    def missing(flag: str):
        return F.sum(F.when(F.col(flag).isNull(), 1).otherwise(0)).cast("long")

    return df.groupBy("salesorg_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("article").startswith("0"), 1).otherwise(0)).cast("long").alias("padded"),
        missing("p_exact").alias("no_price_exact"),
        missing("p_trim").alias("no_price_trimmed"),
        missing("s_exact").alias("no_sales_exact"),
        missing("s_trim").alias("no_sales_trimmed"),
    )


def restatement_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per org and day: keys, reloaded keys, keys whose value or quantity changed between
    first and latest load, and the stock value that moved (signed and absolute).

    Restatements change the stock the detectors score after the fact; this
    shows how much money they move and on which days.
    """
    return snapshots.restatement_value_change(Tables(spark, data_dir).stock())


def revaluation_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per org and week: revaluation lines and net amounts by named users, batch users and
    lines with no user, on the revaluation accounts and document type."""
    return revaluations_by_user_type(Tables(spark, data_dir).ledger())
