"""Dimension lookups: article master, hierarchy, site master and attributes.

Dimensions are joined to much larger panels without join hints: Spark
broadcasts a side only when its size is below
``spark.sql.autoBroadcastJoinThreshold`` (estimated from file statistics at
planning time, or measured from the shuffle by adaptive execution) and
sort-merge joins it otherwise, so a dimension that outgrows the threshold
never has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def article_labels(articles: DataFrame) -> DataFrame:
    """Article key with description and sales unit; NULL labels become ''."""
    return articles.select(
        F.col("Article").alias("article"),
        F.coalesce(F.col("ArticleDescription"), F.lit("")).alias("description"),
        F.coalesce(F.col("SalesUoM"), F.lit("")).alias("sales_uom"),
    )


def hierarchy_labels(hierarchy: DataFrame) -> DataFrame:
    """Department, category and sub-category, one row per (article, org).

    Should the master label an article in one org twice, the greatest row of
    labels wins, so that a join never repeats a stock row.
    """
    labels = F.struct(
        F.coalesce(F.col("DepartmentDescription"), F.lit("")).alias("department"),
        F.coalesce(F.col("CategoryDescription"), F.lit("")).alias("category"),
        F.coalesce(F.col("Sub_CategoryDescription"), F.lit("")).alias("sub_category"),
    )
    return (
        hierarchy.groupBy(F.col("Article").alias("article"), F.col("SalesOrg").alias("org"))
        .agg(F.max(labels).alias("labels"))
        .select("article", "org", "labels.*")
    )


def site_states(sites: DataFrame) -> DataFrame:
    """One state per (org, site); sites listed once per channel share it."""
    return sites.groupBy(
        F.col("SalesOrganisation").alias("org"), F.col("Site").alias("site")
    ).agg(F.coalesce(F.max("State"), F.lit("")).alias("state"))


def site_channels(sites: DataFrame) -> DataFrame:
    """Distinct (org, site, channel) rows of the site master."""
    return sites.select(
        F.col("SalesOrganisation").alias("org"),
        F.col("Site").alias("site"),
        F.col("DistributionChannel").alias("channel"),
    ).distinct()


def article_flags(attributes: DataFrame) -> DataFrame:
    """Article status and indent flag, one row per article."""
    return attributes.select(
        F.col("article"),
        F.col("ALCStatus").alias("alc_status"),
        F.col("is_indent"),
    )
