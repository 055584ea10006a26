"""Additive facts: daily sales and net manual ledger postings.

Both are aggregated to the panel grain before any join, so the join sees one
row per key and the partial aggregation shrinks the data before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import trim_zeros

SALES_KEY = ["org", "site", "article", "unit", "day"]
POSTING_KEY = ["org", "site", "article", "day"]


def daily_sales(
    sales: DataFrame,
    start: dt.date,
    end: dt.date,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    carton_units: Sequence[str] = config.CARTON_UNITS,
    carton_unit: str = config.CARTON_UNIT,
) -> DataFrame:
    """Sales amount and units per org, site, article, unit and day.

    Keeps days in [start, end] and in-scope orgs; articles lose leading zeros;
    carton units collapse to one; missing site, article or unit become ''.
    Every line counts, repeats included; NULL amounts add nothing.
    """
    unit = (
        F.when(F.col("Sales_Unit").isin(*carton_units), F.lit(carton_unit))
        .otherwise(F.coalesce(F.col("Sales_Unit"), F.lit("")))
    )
    return (
        sales.filter(
            F.col("Calendar_Day").between(F.lit(start), F.lit(end)) & F.col("SalesOrg").isin(*orgs)
        )
        .select(
            F.col("SalesOrg").alias("org"),
            F.coalesce(F.col("Site"), F.lit("")).alias("site"),
            F.coalesce(trim_zeros("Article"), F.lit("")).alias("article"),
            unit.alias("unit"),
            F.col("Calendar_Day").alias("day"),
            F.col("Sales_ExclTax"),
            F.col("Sales_Qty_SUoM"),
        )
        .groupBy(*SALES_KEY)
        .agg(
            F.coalesce(F.sum("Sales_ExclTax"), F.lit(0).cast("decimal(28,2)")).alias("sales"),
            F.coalesce(F.sum("Sales_Qty_SUoM"), F.lit(0).cast("decimal(28,3)")).alias("units"),
        )
    )


def net_postings(
    ledger: DataFrame,
    accounts: Sequence[str] = config.REVALUATION_ACCOUNTS,
    doc_type: str = config.REVALUATION_DOC_TYPE,
    batch_mark: str = config.BATCH_USER_MARK,
) -> DataFrame:
    """Debits minus credits of manual stock revaluations per org, site, article and date.

    Only lines on the revaluation accounts with the given document type,
    posted by a named user whose name does not contain the batch mark in any
    case.  Keys are used as stored.
    """
    signed = (
        F.when(F.col("D_SHKZG_Debit_Credit_Ind") == "S", F.col("D_Amount_in_LC"))
        .when(F.col("D_SHKZG_Debit_Credit_Ind") == "H", -F.col("D_Amount_in_LC"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
    )
    user = F.col("H_USNAM_User_name")
    return (
        ledger.filter(
            F.col("D_GL").isin(*accounts)
            & (F.col("H_Document_Type") == doc_type)
            & user.isNotNull()
            & ~F.lower(user).contains(batch_mark.lower())
        )
        .select(
            F.col("salesorg_id").alias("org"),
            F.col("D_Site").alias("site"),
            F.col("D_Article_no").alias("article"),
            F.col("H_Posting_Date").alias("day"),
            signed.alias("amount"),
        )
        .groupBy(*POSTING_KEY)
        .agg(F.sum("amount").cast("decimal(28,2)").alias("net_posting"))
    )


def revaluations_by_user_type(
    ledger: DataFrame,
    accounts: Sequence[str] = config.REVALUATION_ACCOUNTS,
    doc_type: str = config.REVALUATION_DOC_TYPE,
    batch_mark: str = config.BATCH_USER_MARK,
) -> DataFrame:
    """Per org and week (Monday start): revaluation lines and net amounts (debits minus
    credits) posted by named users, by batch users and with no user.

    Manual-posting jobs keep only the named users; this sizes what they leave out.
    """
    signed = (
        F.when(F.col("D_SHKZG_Debit_Credit_Ind") == "S", F.col("D_Amount_in_LC"))
        .when(F.col("D_SHKZG_Debit_Credit_Ind") == "H", -F.col("D_Amount_in_LC"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
    )
    user = F.col("H_USNAM_User_name")
    kind = (
        F.when(user.isNull(), F.lit("none"))
        .when(F.lower(user).contains(batch_mark.lower()), F.lit("batch"))
        .otherwise(F.lit("named"))
    )
    lines = ledger.filter(
        F.col("D_GL").isin(*accounts) & (F.col("H_Document_Type") == doc_type)
    ).select(
        F.col("salesorg_id").alias("org"),
        F.date_trunc("week", "H_Posting_Date").cast("date").alias("week"),
        kind.alias("_kind"),
        signed.alias("_amount"),
    )
    aggs = []
    for k in ("named", "batch", "none"):
        mine = F.col("_kind") == k
        aggs += [
            F.sum(F.when(mine, 1).otherwise(0)).cast("long").alias(f"{k}_lines"),
            F.sum(F.when(mine, F.col("_amount")).otherwise(F.lit(0))).cast("double").alias(f"{k}_net"),
        ]
    return lines.groupBy("org", "week").agg(*aggs)
