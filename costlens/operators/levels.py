"""Summaries of hierarchy detection: level anomalies, departments, postings, error weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import error_probability, movement_impact, ratio
from costlens.operators.review import anomalous_site_rows, once_per_series_day
from costlens.operators.subjects import restrict


def rolled_level_anomalies(detected: DataFrame, k: float = config.Z_LIMIT) -> DataFrame:
    """State and org series days whose cost departs from their own history."""
    return detected.filter(
        F.col("level").isin("State", "SalesOrg") & (F.abs(F.col("map_z_score")) > k)
    ).select(
        "level", "series_key", "day", "org", "state", "article", "uom", "map", "map_z_score",
        movement_impact().alias("movement_impact"),
    )


def level_anomaly_counts(detected: DataFrame, k: float = config.Z_LIMIT) -> DataFrame:
    """Per day, level and org: distinct series, and those above k and below -k.

    The rows of a series are merged first, where they lie, so only counts are shuffled.
    """
    z = F.col("map_z_score")
    per_series = detected.groupBy("day", "level", "org", "series_key").agg(F.max(z > k).alias("high"), F.max(z < -k).alias("low"))
    return per_series.groupBy("day", "level", "org").agg(
        F.count("series_key").alias("series"), F.count_if("high").alias("high"), F.count_if("low").alias("low")
    )


def department_impact(detected: DataFrame) -> DataFrame:
    """Signed and absolute movement impact of anomalous site rows per org, department and day."""
    rows = once_per_series_day(anomalous_site_rows(detected)).withColumn(
        "movement_impact", movement_impact()
    )
    return rows.groupBy("org", "department", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("movement_impact").alias("net_impact"),
        F.sum(F.abs(F.col("movement_impact"))).alias("abs_impact"),
    )


def error_weighted_impact(detected: DataFrame) -> DataFrame:
    """Per org and day: impact of anomalous site rows, weighted by the error model."""
    rows = once_per_series_day(anomalous_site_rows(detected)).withColumns({
        "movement_impact": movement_impact(),
        "p_error": error_probability(),
    })
    return rows.groupBy("org", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("movement_impact").alias("impact"),
        F.sum(F.col("p_error") * F.col("movement_impact")).alias("weighted"),
        F.sum(F.when(F.col("p_error") == 1, 1).otherwise(0)).cast("long").alias("certain"),
    )


def posting_vs_movement(detected: DataFrame, postings: DataFrame) -> DataFrame:
    """Manual revaluations beside stock value movement per org, site, article and day.

    A full outer join: postings outside the panel keep a NULL movement, panel
    rows without a posting get posting 0.
    """
    keys = ["org", "site", "article", "day"]
    moved = (
        once_per_series_day(detected.filter(F.col("level") == "Site"))
        .groupBy(*keys)
        .agg(F.sum(movement_impact()).alias("movement_impact"))
    )
    posted = postings.filter(F.col("net_posting") != 0).select(
        *keys, F.col("net_posting").cast("double").alias("_posting")
    )
    df = moved.join(posted, keys, "full_outer")
    return df.select(
        *keys,
        F.coalesce(F.col("_posting"), F.lit(0.0)).alias("net_posting"),
        "movement_impact",
    ).withColumn("gap", F.col("net_posting") - F.coalesce(F.col("movement_impact"), F.lit(0.0)))


HISTORY_COLUMNS = [
    "day", "channel", "value", "qty", "map", "map_ma", "map_std", "map_z_score", "asp", "asp_z_score",
    "net_posting",
]


def level_history(detected: DataFrame, subject: DataFrame) -> DataFrame:
    """The subject series' scored history by day, then channel with NULL first."""
    return (
        restrict(detected, subject, ["series_key"])
        .select(*HISTORY_COLUMNS)
        .orderBy(F.asc("day"), F.asc_nulls_first("channel"))
    )


def top_anomalous_sites(
    scored: DataFrame, share: float = 0.05, k: float = config.Z_LIMIT
) -> DataFrame:
    """The `share` of sites (rounded up) with the most anomalous rows, per org and week.

    Every row also carries the week's number of sites and of anomalous rows of
    the org.  Rows are counted per site first, so the ranking holds one row per
    site of an org.  Weeks without an anomalous row have no top sites.
    """
    anomalous = F.coalesce(F.abs(F.col("map_z_score")) >= k, F.lit(False))
    per_site = (
        scored.filter(F.col("level") == "Site")
        .groupBy("org", F.date_trunc("week", "day").cast("date").alias("week"), "site")
        .agg(F.sum(anomalous.cast("long")).alias("anomalous"))
    )
    week = Window.partitionBy("org", "week")
    return (
        per_site.withColumns({
            "sites": F.count(F.lit(1)).over(week),
            "org_anomalous": F.sum("anomalous").over(week),
            "rank": F.row_number().over(week.orderBy(F.desc("anomalous"), "site")),
        })
        .filter((F.col("rank") <= F.ceil(F.round(F.col("sites") * share, 6))) & (F.col("org_anomalous") > 0))
    )


def site_concentration(top_sites: DataFrame) -> DataFrame:
    """Per org and week: how many anomalous rows the sites of :func:`top_anomalous_sites` hold."""
    return (
        top_sites.groupBy("org", "week", "sites", F.col("org_anomalous").alias("_all"))
        .agg(F.count(F.lit(1)).alias("top_sites"), F.sum("anomalous").alias("top_anomalous"))
        .select("org", "week", "sites", "top_sites", F.col("_all").alias("anomalous"), "top_anomalous")
        .withColumn("share", ratio("top_anomalous", "anomalous"))
    )
