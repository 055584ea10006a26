"""Investigation jobs over the peer-spread run.

The single-subject reports take the org, article, site or day to look at as
parameters.  What is left unset is taken from the busiest subject among the
rows that agree with the rest: the one with the most anomalous rows, ties to the smallest key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costlens import config
from costlens.functions.columns import trim_zeros
from costlens.operators import agreement, investigate, subjects
from costlens.plans import build
from costlens.session import materialize
from costlens.sources.tables import Tables

DAY_DDL = "day date"
SCORES = ["map_spread_z", "map_dollar_impact"]


def detection_subject(
    detected: DataFrame, keys: list[str], ddl: str, values: dict, cond=None
) -> tuple[DataFrame, DataFrame]:
    """The detection and the report's subject: the given values, and for those left out the
    busiest key among the rows that agree.

    A subject that has to be found reads the detection once more than the
    report does, so the detection is then written once and both read the copy.
    """
    if all(v is not None for v in values.values()):
        return detected, subjects.named(detected.sparkSession, values, ddl)
    detected = materialize(subjects.given(detected, values))
    return detected, subjects.busiest(detected, keys, investigate.is_anomalous() if cond is None else cond)


def widespread_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_impact: float = 10_000.0,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Article-days where many sites depart from their peers and the impact is large."""
    df = investigate.widespread_anomalies(build.detected(Tables(spark, data_dir), as_of, priced=False), min_impact)
    return df.select(
        "day", "org", "article", "description", "uom", "total_qty", "anomalies",
        "anomaly_impact", "anomaly_qty", "impact_per_unit",
    )


def top_widespread(
    spark: SparkSession,
    data_dir: str,
    n: int = 1000,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """The article-days with the most anomalous sites."""
    wide = investigate.widespread_anomalies(build.detected(Tables(spark, data_dir), as_of, priced=False))
    return investigate.top_widespread(wide, n).select(
        "day", "org", "article", "uom", "anomalies", "anomaly_impact", "impact_per_unit"
    )


def systemic_candidates(
    spark: SparkSession,
    data_dir: str,
    min_sites: int = 200,
    min_unit: float = 1.0,
    n: int = 5,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Widespread anomalies over many sites with a per-unit impact above a floor."""
    wide = investigate.widespread_anomalies(build.detected(Tables(spark, data_dir), as_of, priced=False))
    top = investigate.top_widespread(wide)
    return investigate.systemic_candidates(top, min_sites, min_unit, n).select(
        "day", "org", "article", "uom", "anomalies", "anomaly_impact", "impact_per_unit"
    )


def site_breakdown(
    spark: SparkSession,
    data_dir: str,
    org: str | None = None,
    article: str | None = None,
    day: dt.date | None = None,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Anomalous sites of one org, article and day, largest stock first."""
    det = subjects.given(build.detected(Tables(spark, data_dir), as_of, priced=False), {"org": org, "article": article, "day": day})
    det, subject = detection_subject(
        det.filter(investigate.is_anomalous()).select("org", "article", "day", "site", "qty", *SCORES),
        ["org", "article", "day"], "org string, article string, day date",
        {"org": org, "article": article, "day": day},
    )
    df = investigate.site_breakdown(det, subject)
    return df.orderBy(df["qty"].desc(), df["site"].asc())


def ranked_site_ends(
    spark: SparkSession,
    data_dir: str,
    org: str | None = None,
    article: str | None = None,
    day: dt.date | None = None,
    n: int = 5,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """First and last n sites of the site breakdown."""
    det = subjects.given(build.detected(Tables(spark, data_dir), as_of, priced=False), {"org": org, "article": article, "day": day})
    det, subject = detection_subject(
        det.filter(investigate.is_anomalous()).select("org", "article", "day", "site", "qty", *SCORES),
        ["org", "article", "day"], "org string, article string, day date",
        {"org": org, "article": article, "day": day},
    )
    breakdown = materialize(investigate.site_breakdown(det, subject))
    return investigate.ranked_ends(breakdown, n)


def signed_breadth(
    spark: SparkSession,
    data_dir: str,
    org: str | None = None,
    article: str | None = None,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Daily balance of sites above versus below their peers, with total impact."""
    det = subjects.given(build.detected(Tables(spark, data_dir), as_of, priced=False), {"org": org, "article": article})
    det, subject = detection_subject(
        det.select("org", "article", "description", "day", *SCORES),
        ["org", "article"], "org string, article string", {"org": org, "article": article},
    )
    return investigate.signed_breadth(det, subject)


def series_history(
    spark: SparkSession,
    data_dir: str,
    site: str | None = None,
    article: str | None = None,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """One site's history of one article with an anomaly marker."""
    det = subjects.given(build.detected(Tables(spark, data_dir), as_of, priced=False), {"site": site})
    if article is not None:  # leading zeros do not count
        det = det.filter(trim_zeros("article") == article.lstrip("0"))
    values = {"site": site, "article": article if site is not None else None}
    det = det.select(
        "site", "article", "day", "org", "uom", "map", "peer_map", "map_spread", "spread_ma", "spread_std", *SCORES
    )
    det, subject = detection_subject(det, ["site", "article"], "site string, article string", values)
    return investigate.series_history(det, subject)


def top_cost_jumps(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | None = None,
    ratio: float = 1.1,
    n: int = 100,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """The day's largest departures where cost rose over a ratio on a selling article.

    Left unset, the day is the one with the most such jumps.
    """
    det = build.detected(Tables(spark, data_dir), as_of, priced=False)
    jumps = det.filter(investigate.cost_jump(ratio)).select(
        "day", "org", "site", "article", "uom", "map", "lag_map", "org_sales", *SCORES
    )
    det, subject = detection_subject(jumps, ["day"], DAY_DDL, {"day": day}, investigate.cost_jump(ratio))
    return investigate.top_cost_jumps(det, subject, ratio, n)


def approx_anomalous_sites(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Approximate distinct anomalous sites per org, article and week."""
    return investigate.approx_anomalous_sites(build.detected(Tables(spark, data_dir), as_of, priced=False))


def impact_quantiles(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Approximate quantiles of absolute dollar impact per org."""
    return investigate.impact_quantiles(build.detected(Tables(spark, data_dir), as_of, priced=False))


def detector_agreement(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org and day of the hierarchy horizon: site rows flagged by the peer-spread
    detector, the hierarchy detector, both or neither.

    Shows how far the two detectors overlap, so reviewers can see what one
    finds that the other misses.
    """
    t = Tables(spark, data_dir)
    start = config.window_start(as_of, lookback)
    # rolling statistics of the first reported day reach back ROLLING_DAYS more
    return agreement.detector_agreement(
        build.detected(t, as_of, lookback + config.ROLLING_DAYS, priced=False),
        build.hierarchy_scored(t, as_of, lookback, priced=False),
        start,
        as_of,
    )
