"""Review layer: the annotated view, the daily queue, drill-downs and summaries.

The view is the significant hierarchy series with article attributes and the
current reviewer decision.  The queue is one day of it above an impact floor,
priced with the error-probability model; the drill-down shows one article's
flagged sites next to the pooled figures of its other sites.  Summaries feed
the dashboard's worksheets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import (
    band_excess,
    clamp,
    error_probability,
    movement_impact,
    ratio,
    sign_label,
)
from costlens.operators.dims import article_flags
from costlens.operators.subjects import restrict


def with_review_measures(df: DataFrame) -> DataFrame:
    """Add movement impact, band excess, error probability, weighted impact and clipped z."""
    df = df.withColumn("movement_impact", movement_impact())
    return df.withColumns({
        "band_excess": band_excess(),
        "p_error": error_probability(),
        "z_clean": clamp("map_z_score"),
        "asp_z_clean": clamp("asp_z_score"),
    }).withColumn("dollar_impact_ev", F.col("p_error") * F.col("movement_impact"))


def review_view(significant: DataFrame, attributes: DataFrame, latest: DataFrame) -> DataFrame:
    """Significant series with article status, indent flag and current decision."""
    return with_decisions(significant.join(article_flags(attributes), "article", "left"), latest)


def with_decisions(df: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows with the current reviewer decision of their stock line and day, if any."""
    dec = latest.select(
        F.col("soh_date").alias("_d_day"),
        F.col("article").alias("_d_article"),
        F.col("site").alias("_d_site"),
        F.col("salesorg_id").alias("_d_org"),
        "resolution_description",
        "adjustment_description",
        "comment",
    )
    cond = (
        (df["day"] == dec["_d_day"])
        & (df["article"] == dec["_d_article"])
        & (df["site"] == dec["_d_site"])
        & (df["org"] == dec["_d_org"])
    )
    return df.join(dec, cond, "left").drop("_d_day", "_d_article", "_d_site", "_d_org")


def suppress_reviewed(view: DataFrame, statuses: Sequence[str] = ("Resolved",)) -> DataFrame:
    """Drop rows whose current resolution is in `statuses`; undecided rows stay."""
    res = F.col("resolution_description")
    return view.filter(res.isNull() | ~res.isin(*statuses))


def anomalous_site_rows(df: DataFrame, k: float = config.Z_LIMIT) -> DataFrame:
    """Site-level rows with abs(z) >= k."""
    return df.filter((F.col("level") == "Site") & (F.abs(F.col("map_z_score")) >= k))


def once_per_series_day(df: DataFrame) -> DataFrame:
    """One row per (series, day): a site listed under two channels counts once.

    Channel copies of a row carry the same measures, so any copy will do.
    """
    return df.dropDuplicates(["series_key", "day"])


def reviewer_backlog(view: DataFrame) -> DataFrame:
    """Per org and day: undecided anomalous site rows and their absolute impact."""
    open_rows = anomalous_site_rows(view).filter(F.col("resolution_description").isNull())
    return open_rows.groupBy("org", "day").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count_distinct("article").alias("open_articles"),
        F.sum(F.abs(movement_impact())).alias("open_abs_impact"),
    )


def decision_coverage(view: DataFrame) -> DataFrame:
    """Share of anomalous site rows carrying a reviewer decision, per org."""
    rows = once_per_series_day(anomalous_site_rows(view))
    res = F.col("resolution_description")
    return rows.groupBy("org").agg(
        F.count(F.lit(1)).alias("anomalous"),
        F.count(res).alias("decided"),
        F.sum(F.when(res == "Resolved", 1).otherwise(0)).cast("long").alias("resolved"),
    ).withColumn("coverage", ratio("decided", "anomalous"))


def queue_rows(
    view: DataFrame,
    pattern: str = "%",
    min_impact: float = config.REVIEW_MIN_IMPACT,
    k: float = config.Z_LIMIT,
) -> DataFrame:
    """Anomalous rows above an impact floor whose ``org|site|article`` is like `pattern`, with the review measures."""
    key = F.concat(F.col("org"), F.lit("|"), F.col("site"), F.lit("|"), F.col("article"))
    rows = view.filter(key.like(pattern) & (F.abs(F.col("map_z_score")) >= k))
    return with_review_measures(rows).filter(F.abs(F.col("movement_impact")) >= min_impact)


def review_queue(
    view: DataFrame,
    day: dt.date = config.REVIEW_DAY,
    pattern: str = "%",
    min_impact: float = config.REVIEW_MIN_IMPACT,
    n: int = config.REVIEW_QUEUE_ROWS,
    k: float = config.Z_LIMIT,
    order: str = "signed",
) -> DataFrame:
    """One day's anomalous rows above an impact floor, capped at n rows.

    With ``order="signed"`` the sort is on signed impact, ascending, and the
    cap applies to it, so a full queue drops the largest increases first.
    ``order="absolute"`` sorts by absolute impact, largest first, so the cap
    keeps the largest movements in either direction.
    """
    if order not in ("signed", "absolute"):
        raise ValueError(f"order must be 'signed' or 'absolute', not {order!r}")
    rows = queue_rows(view.filter(F.col("day") == F.lit(day)), pattern, min_impact, k)
    first = (
        F.asc("movement_impact") if order == "signed" else F.desc(F.abs(F.col("movement_impact")))
    )
    return rows.orderBy(first, F.asc("series_key"), F.asc_nulls_first("channel")).limit(n)


def facet_filter(
    queue: DataFrame,
    channel: Sequence[str] | None = None,
    department: Sequence[str] | None = None,
    sub_category: Sequence[str] | None = None,
    level: Sequence[str] | None = None,
    series_key: Sequence[str] | None = None,
    site: Sequence[str] | None = None,
    pairs: Sequence[tuple[str, dt.date]] | None = None,
    mode: str = "keep",
    k: float = config.Z_LIMIT,
) -> DataFrame:
    """Member filters on the queue; optionally keep or drop chosen (site, day) pairs."""
    cond = F.abs(F.col("map_z_score")) >= k
    for name, members in [
        ("channel", channel), ("department", department), ("sub_category", sub_category),
        ("level", level), ("series_key", series_key), ("site", site),
    ]:
        if members is not None:
            cond = cond & F.coalesce(F.col(name).isin(*members), F.lit(False))
    df = queue.filter(cond)
    if pairs is not None:
        spark = queue.sparkSession
        chosen = spark.createDataFrame(list(pairs), "site string, day date")
        how = "left_semi" if mode == "keep" else "left_anti"
        df = df.join(chosen, ["site", "day"], how)
    return df


def flagged_row(min_impact: float = config.REVIEW_MIN_IMPACT, k: float = config.Z_LIMIT) -> Column:
    """A site row the drill-down flags: abs(z) >= k and abs(movement impact) >= min_impact."""
    return (
        (F.col("level") == "Site")
        & (F.abs(F.col("map_z_score")) >= k)
        & (F.abs(movement_impact()) >= min_impact)
    )


def article_drilldown(
    view: DataFrame,
    subject: DataFrame,
    min_impact: float = config.REVIEW_MIN_IMPACT,
    k: float = config.Z_LIMIT,
) -> DataFrame:
    """History of the subject article's flagged sites beside its other sites' pooled figures.

    `subject` holds one (org, article, day).  Flagged sites have a row on that
    day with abs(z) >= k and abs(impact) >= `min_impact`.  The pooled cost and
    price cover every day of the other sites and are scalar subqueries, so no
    row is paired with another.
    """
    rows = restrict(view.filter(F.col("level") == "Site"), subject, ["org", "article"])
    flagged = restrict(rows.filter(flagged_row(min_impact, k)), subject, ["day"]).select(
        "site"
    ).distinct()
    others = rows.join(flagged, "site", "left_anti")
    pooled = others.agg(
        F.avg("asp").alias("others_asp"),
        ratio(F.sum("value"), F.sum("qty")).alias("others_map"),
    )
    hist = rows.join(flagged, "site", "left_semi")
    return with_review_measures(hist).withColumns({
        "others_asp": pooled.select("others_asp").scalar(),
        "others_map": pooled.select("others_map").scalar(),
    })


def site_timeseries(drill: DataFrame) -> DataFrame:
    """Per site and day of a drill-down: cost, price, impact, postings and stock."""
    return drill.groupBy("site", "day").agg(
        F.sum("map").alias("map_sum"),
        F.avg("asp").alias("asp_mean"),
        F.sum("movement_impact").alias("impact"),
        F.sum("net_posting").alias("postings"),
        F.sum("qty").alias("qty"),
        F.sum("value").alias("value"),
    )


def net_impact_by_site(drill: DataFrame, subject: DataFrame) -> DataFrame:
    """Net movement impact per flagged site on the subject day."""
    return restrict(drill, subject, ["day"]).groupBy("site").agg(
        F.sum("movement_impact").alias("impact")
    )


# Histogram bin widths of the drill-down measures.
HISTOGRAM_WIDTHS: dict[str, float] = {
    "map_diff": 0.26,
    "z_clean": 0.116,
    "movement_impact": 1231.0,
    "band_excess": 362.0,
}


def impact_histogram(drill: DataFrame, subject: DataFrame, measure: str = "movement_impact") -> DataFrame:
    """Counts per fixed-width bin, sign and site of one measure on the subject day."""
    width = HISTOGRAM_WIDTHS[measure]
    x = F.col(measure)
    sign = sign_label(x, "$0", ">$0", "<$0") if measure == "map_diff" else sign_label(x)
    return (
        restrict(drill.filter(x.isNotNull()), subject, ["day"])
        .groupBy(F.floor(x / width).cast("long").alias("bin"), sign.alias("sign"), "site")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sign_label_counts(queue: DataFrame) -> DataFrame:
    """Queue rows per combination of cost-change, z-score and impact sign labels."""
    return queue.groupBy(
        sign_label("map_diff", "$0", ">$0", "<$0").alias("diff_sign"),
        sign_label("z_clean").alias("z_sign"),
        sign_label("movement_impact").alias("impact_sign"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def only_value(c: str) -> Column:
    """A group's value if every row carries it (NULLs equal), else '*'; NULL if all NULL."""
    every = F.count(F.lit(1))
    filled = F.count(F.col(c))
    same = (F.min(c) == F.max(c)) & (filled == every)
    return F.when(filled == 0, F.lit(None).cast("string")).when(same, F.min(c)).otherwise(F.lit("*"))


def single_value_attributes(queue: DataFrame) -> DataFrame:
    """Per article and org of the queue: each label if it has one value, else '*'."""
    labels = ["description", "department", "sub_category", "uom", "alc_status"]
    return queue.groupBy("article", "org").agg(*[only_value(c).alias(c) for c in labels])


def impact_by_article(queue: DataFrame) -> DataFrame:
    """Queue impact per article, org, resolution and level, with articles ranked by abs impact.

    The queue is capped, so the global rank runs over a bounded number of rows.
    """
    grouped = queue.groupBy("article", "org", "resolution_description", "level").agg(
        F.sum("movement_impact").alias("impact"),
        F.count_distinct("site").alias("sites"),
        F.sum(F.abs(F.col("movement_impact"))).alias("_abs"),
    )
    per_article = grouped.groupBy("article").agg(F.sum("_abs").alias("article_abs_impact"))
    ranked = per_article.withColumn(
        "article_rank",
        F.dense_rank().over(Window.orderBy(F.desc("article_abs_impact"), F.asc("article"))).cast("int"),
    )
    return grouped.drop("_abs").join(ranked, "article")


def anomaly_population(queue: DataFrame) -> DataFrame:
    """Distinct anomalous articles per org and resolution, orgs ranked by their count."""
    per_res = queue.groupBy("org", "resolution_description").agg(
        F.count_distinct("article").alias("articles")
    )
    per_org = queue.groupBy("org").agg(F.count_distinct("article").alias("org_articles"))
    ranked = per_org.withColumn(
        "org_rank",
        F.dense_rank().over(Window.orderBy(F.desc("org_articles"), F.asc("org"))).cast("int"),
    )
    return per_res.join(ranked, "org")


def anomaly_points(queue: DataFrame) -> DataFrame:
    """Per series and day, sums of scores and cost movements over the queue's rows."""
    sums = {
        "z_clean": F.col("z_clean"),
        "asp_z_score": F.col("asp_z_score"),
        "movement_impact": F.col("movement_impact"),
        "dollar_impact_ev": F.col("dollar_impact_ev"),
        "map": F.col("map"),
        "lag_map": F.col("lag_map"),
        "map_diff": F.col("map_diff"),
        "qty": F.col("qty"),
        "lag_qty": F.col("lag_qty"),
        "qty_diff": F.col("qty") - F.col("lag_qty"),
        "value": F.col("value"),
        "lag_value": F.col("lag_value"),
        "value_diff": F.col("value") - F.col("lag_value"),
    }
    return queue.groupBy("series_key", "day").agg(*[F.sum(v).alias(k) for k, v in sums.items()])


def review_dates(view: DataFrame) -> DataFrame:
    """Distinct days available for review, in order."""
    return view.select("day").distinct().orderBy("day")
