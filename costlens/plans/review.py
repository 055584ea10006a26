"""Review jobs: the annotated view, the daily queue, its summaries and the drill-down."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from costlens import config
from costlens.operators import backfill, hierarchy, review, subjects
from costlens.plans import build
from costlens.session import materialize
from costlens.sources.snapshots import latest_snapshot
from costlens.sources.tables import Tables


VIEW_COLUMNS = [
    "level", "series_key", "day", "org", "state", "site", "department", "category",
    "sub_category", "article", "description", "uom", "channel", "value", "qty", "map",
    "lag_map", "map_diff", "map_ma", "map_std", "map_z_score", "asp", "asp_z_score",
    "net_posting", "alc_status", "is_indent", "resolution_description",
    "adjustment_description", "comment",
]
QUEUE_COLUMNS = [
    "series_key", "channel", "day", "org", "site", "article", "map", "map_z_score",
    "movement_impact", "band_excess", "p_error", "dollar_impact_ev", "z_clean",
    "resolution_description",
]
DRILL_COLUMNS = [
    "org", "site", "day", "channel", "map", "map_z_score", "z_clean", "asp_z_clean",
    "band_excess", "movement_impact", "others_asp", "others_map",
]


def review_view(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Significant series with article attributes and the current reviewer decision."""
    return build.view(Tables(spark, data_dir), as_of).select(*VIEW_COLUMNS)


def suppress_reviewed(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = ("Resolved",),
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """The review view without rows a reviewer has already resolved."""
    df = review.suppress_reviewed(build.view(Tables(spark, data_dir), as_of), statuses)
    return df.select(
        "day", "org", "site", "article", "uom", "channel", "map_z_score", "resolution_description"
    )


def reviewer_backlog(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Undecided anomalous site rows and their absolute impact, per org and day."""
    return review.reviewer_backlog(build.view(Tables(spark, data_dir), as_of))


def decision_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Share of anomalous site rows carrying a reviewer decision, per org."""
    return review.decision_coverage(build.view(Tables(spark, data_dir), as_of))


def review_queue(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | None = None,
    pattern: str = "%",
    min_impact: float = config.REVIEW_MIN_IMPACT,
    n: int = config.REVIEW_QUEUE_ROWS,
    order: str = "signed",
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """The day's review queue with band excess, error probability and weighted impact.

    Left unset, the day is the one before `as_of`.
    ``order="absolute"`` caps by absolute impact instead of signed impact.
    """
    q = build.queue(Tables(spark, data_dir), day, pattern, min_impact, n, as_of, order)
    return q.select(*QUEUE_COLUMNS)


def queue_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = config.BACKFILL_FROM,
    last_day: dt.date = config.DEFAULT_AS_OF,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES,
    pattern: str = "%",
    min_impact: float = config.REVIEW_MIN_IMPACT,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
) -> DataFrame:
    """The review queue of every day in a range, each from the run of its own day.

    For days whose run failed, or after a change of orgs or excluded articles.
    A day's rows don't depend on the range.  All loads and decisions count, also
    later ones, and no queue is capped.
    """
    t = Tables(spark, data_dir)
    start = first_day - dt.timedelta(days=lookback)
    panel = hierarchy.enriched_panel(
        latest_snapshot(t.stock()), t.articles(), t.hierarchy(), t.sites(), None, start, last_day, orgs, excluded
    )
    rolled = materialize(hierarchy.rollup_levels(panel, {"Site": hierarchy.LEVELS["Site"]}))
    windows = backfill.run_windows(rolled, first_day, last_day, lookback, pattern, min_impact)
    queues = backfill.queues_of_runs(windows, t.sites(), build.current_decisions(t), pattern, min_impact)
    return queues.select("run_day", *[c for c in QUEUE_COLUMNS if c != "day"])


def review_dates(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Distinct days available for review, in order."""
    return review.review_dates(build.view(Tables(spark, data_dir), as_of))


def review_facet_filter(
    spark: SparkSession,
    data_dir: str,
    channel: Sequence[str] | None = None,
    department: Sequence[str] | None = None,
    sub_category: Sequence[str] | None = None,
    level: Sequence[str] | None = None,
    series_key: Sequence[str] | None = None,
    site: Sequence[str] | None = None,
    pairs: Sequence[tuple[str, dt.date]] | None = None,
    mode: str = "keep",
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """The review queue narrowed by dashboard facets and chosen site-day pairs."""
    q = build.queue(Tables(spark, data_dir), as_of=as_of)
    df = review.facet_filter(
        q, channel, department, sub_category, level, series_key, site, pairs, mode
    )
    return df.select("series_key", "channel", "day", "site", "movement_impact")


def impact_by_article(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Queue impact per article, org, resolution and level, articles ranked by abs impact."""
    queue = materialize(build.queue(Tables(spark, data_dir), as_of=as_of))
    return review.impact_by_article(queue).select(
        "article", "org", "resolution_description", "level", "impact", "sites",
        "article_abs_impact", "article_rank",
    )


def anomaly_population(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Distinct anomalous articles per org and resolution, orgs ranked by count."""
    queue = materialize(build.queue(Tables(spark, data_dir), as_of=as_of))
    return review.anomaly_population(queue).select(
        "org", "resolution_description", "articles", "org_articles", "org_rank"
    )


def anomaly_points(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Per series and day, summed scores and cost movements of queue rows."""
    return review.anomaly_points(build.queue(Tables(spark, data_dir), as_of=as_of))


def sign_label_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Queue rows by the sign labels of cost change, clipped z and impact."""
    return review.sign_label_counts(build.queue(Tables(spark, data_dir), as_of=as_of))


def single_value_attributes(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Per article and org of the queue, each label if single-valued, else '*'."""
    return review.single_value_attributes(build.queue(Tables(spark, data_dir), as_of=as_of))


def drill_subject(
    view: DataFrame,
    org: str | None,
    article: str | None,
    day: dt.date | None,
    min_impact: float,
) -> DataFrame:
    """The drill-down subject: the given (org, article, day), else the one with most flagged sites."""
    if org is not None and article is not None and day is not None:
        return subjects.named(
            view.sparkSession, {"org": org, "article": article, "day": day},
            "org string, article string, day date",
        )
    agreeing = subjects.given(view, {"org": org, "article": article, "day": day})
    return subjects.busiest(agreeing, ["org", "article", "day"], review.flagged_row(min_impact))


def drilldown(
    t: Tables,
    org: str | None = None,
    article: str | None = None,
    day: dt.date | None = None,
    min_impact: float = config.REVIEW_MIN_IMPACT,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """The drill-down rows and their subject; the view is materialised once for its four reads."""
    v = materialize(subjects.given(build.view(t, as_of), {"org": org, "article": article}))
    subject = drill_subject(v, org, article, day, min_impact)
    return review.article_drilldown(v, subject, min_impact), subject


def article_drilldown(
    spark: SparkSession,
    data_dir: str,
    org: str | None = None,
    article: str | None = None,
    day: dt.date | None = None,
    min_impact: float = config.REVIEW_MIN_IMPACT,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """History of an article's flagged sites beside its other sites' pooled cost and price.

    Left unset, the subject is the (org, article, day) with the most flagged
    site rows, ties to the smallest key.
    """
    df, _ = drilldown(Tables(spark, data_dir), org, article, day, min_impact, as_of=as_of)
    return df.select(*DRILL_COLUMNS).orderBy("org", "site", "day")


def site_timeseries(
    spark: SparkSession,
    data_dir: str,
    org: str | None = None,
    article: str | None = None,
    day: dt.date | None = None,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Per site and day of the drill-down: cost, price, impact, postings, stock."""
    df, _ = drilldown(Tables(spark, data_dir), org, article, day, as_of=as_of)
    return review.site_timeseries(df)


def net_impact_by_site(
    spark: SparkSession,
    data_dir: str,
    org: str | None = None,
    article: str | None = None,
    day: dt.date | None = None,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Net movement impact per flagged site on the selected day."""
    df, subject = drilldown(Tables(spark, data_dir), org, article, day, as_of=as_of)
    return review.net_impact_by_site(df, subject)


def impact_histogram(
    spark: SparkSession,
    data_dir: str,
    measure: str = "movement_impact",
    org: str | None = None,
    article: str | None = None,
    day: dt.date | None = None,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Histogram of one drill-down measure on the selected day, by sign and site."""
    df, subject = drilldown(Tables(spark, data_dir), org, article, day, as_of=as_of)
    return review.impact_histogram(df, subject, measure)
