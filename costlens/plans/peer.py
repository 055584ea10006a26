"""Peer-spread jobs: baseline, detection, scored run and their summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import config
from costlens.operators import detection, drift, followup, investigate, outcomes, peers, revisions
from costlens.operators.dims import article_labels
from costlens.operators.peers import BASELINE_COLUMNS
from costlens.plans import build
from costlens.sources.snapshots import latest_snapshot
from costlens.sources.tables import Tables


def peer_baseline(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Site stock panel with sales, list price, org totals and leave-one-out peers."""
    return build.baseline(Tables(spark, data_dir), as_of, lookback, mean_price=True).select(*BASELINE_COLUMNS)


def peer_spread_detection(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
    trim_keys: bool = False,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES,
) -> DataFrame:
    """Each site's daily cost scored against its peers and its own recent spread.

    ``trim_keys=True`` also strips leading zeros from stock article keys, so
    padded stock lines find their description and price.
    """
    return build.detected(Tables(spark, data_dir, trim_keys, orgs, excluded), as_of, lookback).select(
        *detection.DETECTION_COLUMNS
    )


def scored_detection(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.SCHEDULED_LOOKBACK_DAYS,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES,
) -> DataFrame:
    """The daily 60-day run with posting score and expected dollar value."""
    det = build.detected(Tables(spark, data_dir, orgs=orgs, excluded=excluded), as_of, lookback)
    return detection.posting_score(det).select(*detection.SCORED_COLUMNS)


def flag_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Review flag counts per org and day."""
    return investigate.flag_counts(build.detected(Tables(spark, data_dir), as_of))


def top_expected_value(
    spark: SparkSession,
    data_dir: str,
    n: int = 20,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Per org and day, the scored rows with the largest expected dollar value."""
    det = build.detected(Tables(spark, data_dir), as_of, lookback=config.SCHEDULED_LOOKBACK_DAYS)
    scored = detection.posting_score(det).filter(F.col("dollar_ev").isNotNull())
    order = [F.desc("dollar_ev"), F.asc("site"), F.asc("article"), F.asc("uom")]
    return investigate.top_per_group(scored, ["org", "day"], order, n).select(
        "org", "day", "rank", "site", "article", "uom", "posting_score", "dollar_ev"
    )


def price_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Share of panel rows with a list price and a sale, per org and day."""
    return investigate.price_coverage(build.baseline(Tables(spark, data_dir), as_of))


def below_cost_selling(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Stocked rows whose list price is below unit cost, per org and day."""
    return investigate.below_cost_selling(build.baseline(Tables(spark, data_dir), as_of))


def org_cost_index(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Daily org unit cost per article and unit, with change on the previous day present."""
    return investigate.org_cost_index(build.baseline(Tables(spark, data_dir), as_of, priced=False)).select(
        "org", "article", "uom", "day", "org_map", "sites", "prev_org_map", "change"
    )


def inclusive_spread(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Spread statistics against the org cost with the site left in."""
    df = detection.inclusive_spread(build.baseline(Tables(spark, data_dir), as_of, priced=False))
    return df.select(
        "day", "org", "site", "article", "uom",
        "org_spread", "org_spread_ma", "org_spread_std", "org_spread_z",
    )


def realised_price_baseline(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Org realised selling price per peer group beside the mean list price."""
    df = investigate.realised_price(build.baseline(Tables(spark, data_dir), as_of, mean_price=True))
    return df.select(
        "day", "org", "article", "uom", "org_sales", "org_units", "realised_price",
        "list_price", "sites",
    )


def relative_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Each row's spread relative to its recent mean, scaled by stock value."""
    return investigate.relative_impact(build.detected(Tables(spark, data_dir), as_of, priced=False))


def spread_differences(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Series mean and differences of the spread and of cost against org cost."""
    return investigate.spread_differences(build.detected(Tables(spark, data_dir), as_of, priced=False))


def adaptive_cutoff_flags(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.05,
    floor: float = 1.0,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Anomalies whose impact beats a cut-off scaled to the series' mean stock value."""
    df = investigate.adaptive_cutoff(build.detected(Tables(spark, data_dir), as_of, priced=False), share, floor)
    return df.select("day", "org", "site", "article", "uom", "cutoff", "anomaly")


def anomaly_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Runs of consecutive anomalous days per site series, with length and impact."""
    return investigate.anomaly_runs(build.detected(Tables(spark, data_dir), as_of, priced=False))


def peer_spread_history(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """The wide peer-spread table kept for investigation: scores, bands, lags and changes."""
    return detection.spread_history(build.detected(Tables(spark, data_dir), as_of, lookback, mean_price=True))


def peer_group_size_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org, article and day: sites stocking the article, stock lines, units, lone
    lines (sole member of their peer group) and the lone share.

    Peer scores of an article mean little when most of its sites have no
    peers; this profile shows where the peer-spread detector can be trusted.
    """
    t = Tables(spark, data_dir)
    lines = build.latest_lines(t, as_of, lookback, priced=False, by_unit=False)
    lines = lines.select(F.col("soh_date").alias("day"), F.col("salesorg_id").alias("org"), "site", "article", "uom")
    known = article_labels(t.articles()).select("article").repartition(build.stock_tasks(t), "article")
    return peers.peer_group_profile(lines).join(known, "article", "left_semi").select(*peers.PROFILE_COLUMNS)


def persistent_below_cost(
    spark: SparkSession,
    data_dir: str,
    min_days: int = config.BELOW_COST_MIN_DAYS,
    as_of: dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Runs of at least `min_days` consecutive days on which a stocked site line's list
    price is below its unit cost, with its department and the shortfall at risk.

    A day below cost can be a pricing lag; a run of a week or more is a margin
    leak or a wrong cost, and the department shows who owns it.
    """
    t = Tables(spark, data_dir)
    runs = investigate.below_cost_runs(build.baseline(t, as_of), min_days)
    labelled = runs.join(followup.department_of(t.hierarchy()), ["article", "org"], "left")
    return labelled.select(
        "org", F.coalesce(F.col("department"), F.lit("")).alias("department"),
        "site", "article", "uom", "first_day", "last_day", "days", "peak_shortfall", "last_shortfall",
    )


def series_gap_report(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org: stock series of the peer window, those with missing days inside their span,
    gaps, missing days and the longest gap.

    Lags take the previous row, across gaps, so a series with long gaps
    compares costs that are weeks apart; this shows how often that happens.
    """
    return investigate.series_gaps(build.stock_panel(Tables(spark, data_dir), as_of, lookback))


def unit_split_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org and day: stock lines, lines off the master's sales unit with their value,
    and site-article pairs held in two or more units.

    The peer detector groups by the snapshot's unit, the hierarchy detector
    by the master's, so these lines are where the two can disagree for
    reasons of bookkeeping rather than cost.
    """
    t = Tables(spark, data_dir)
    start = config.window_start(as_of, lookback)
    latest = peers.scope_filter(latest_snapshot(t.stock()), start, as_of)
    return peers.unit_split_audit(latest, t.articles())


def department_cost_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org, department and week: the median of site cost over org cost and its change.

    Shows slow drifts that daily z-scores miss, as those compare a cost with
    its own last days.
    """
    t = Tables(spark, data_dir)
    baseline = build.baseline(t, as_of, lookback, priced=False)
    return drift.department_cost_drift(baseline, followup.department_of(t.hierarchy()))


def shared_cost_changes(
    spark: SparkSession,
    data_dir: str,
    factor: float = config.COST_JUMP_FACTOR,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Days on which an article's unit cost jumped, with the share of an org's sites that moved.

    A jump at most sites is a supplier's change; one at a few is a local error.
    """
    return outcomes.shared_cost_changes(build.detected(Tables(spark, data_dir), as_of, lookback, priced=False), factor)


def margin_at_peer_cost(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    lookback: int = config.PEER_LOOKBACK_DAYS,
) -> DataFrame:
    """Per org, department and week: gross margin at each site's own cost and at its peers' cost.

    Shows how far wrong stock costs shift the margin that is reported.
    """
    t = Tables(spark, data_dir)
    baseline = build.baseline(t, as_of, lookback, priced=False)
    return outcomes.margin_at_peer_cost(baseline, followup.department_of(t.hierarchy()))


def flag_revisions(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = config.REVISIONS_FROM,
    last_day: dt.date = config.DEFAULT_AS_OF,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES,
) -> DataFrame:
    """Peer-spread flags that late or restated loads added or withdrew after the daily run.

    Each day of the range is scored twice: with the loads its own run could
    know, those before the second midnight (UTC) after the day began, and with
    all loads.  Shows reviewers why a list they worked on no longer holds.
    """
    t = Tables(spark, data_dir)
    first_stock_day = first_day - dt.timedelta(days=config.ROLLING_DAYS)
    stock = peers.scope_filter(t.stock(), first_stock_day, last_day, orgs, excluded)
    loads = revisions.loads_by_run_day(stock, first_day, last_day)
    return revisions.flag_revisions(revisions.scores_then_and_now(revisions.lines_then_and_now(loads, t.articles())))
