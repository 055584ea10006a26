"""Hierarchy detection: site, state and org series scored against their own history.

The enriched panel is rolled up with grouping sets in one pass: one scan, one
Expand, one aggregate, whatever the number of levels.  Each rolled-up series
is then scored over a calendar-day frame of its own recent days, and site rows
get manual ledger postings and distribution channels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import (
    day_number,
    jittered,
    ratio,
    snap,
    zscore_zero_std,
)
from costlens.operators.dims import (
    article_labels,
    hierarchy_labels,
    site_channels,
    site_states,
)
from costlens.operators.peers import scope_filter
from costlens.operators.prices import attach_price

PRODUCT = ["department", "category", "sub_category", "article", "description", "uom"]
SERIES_LABELS = ["org", "state", "site"] + PRODUCT

# Hierarchy levels and the label columns each one keeps; the others read 'ALL'.
LEVELS: dict[str, list[str]] = {
    "Site": ["org", "state", "site"] + PRODUCT,
    "State": ["org", "state"] + PRODUCT,
    "SalesOrg": ["org"] + PRODUCT,
}
ROLLED_UP = "ALL"

PANEL_COLUMNS = [
    "day", "org", "state", "site", "department", "category", "sub_category", "article",
    "description", "uom", "snapshot_uom", "value", "qty", "map", "asp",
]
ROLLUP_COLUMNS = ["level", "series_key", "day"] + SERIES_LABELS + ["value", "qty", "map", "asp"]
DETECTION_COLUMNS = [
    "level", "series_key", "day", "org", "state", "site", "department", "category",
    "sub_category", "article", "description", "uom", "channel", "value", "qty", "lag_value",
    "lag_qty", "map", "lag_map", "map_diff", "map_perc_diff", "map_ma", "map_std",
    "map_z_score", "asp", "asp_z_score", "net_posting",
]

# What the investigation table holds beyond the detection.
HISTORY_COLUMNS = [
    *DETECTION_COLUMNS, "lag_asp", "asp_ma", "asp_std", "value_diff", "qty_diff", "asp_diff",
    "asp_perc_diff",
]


def enriched_panel(
    latest: DataFrame,
    articles: DataFrame,
    hierarchy: DataFrame,
    sites: DataFrame,
    intervals: DataFrame | None,
    start: dt.date,
    end: dt.date,
    orgs: Sequence[str] = config.ORGS_IN_SCOPE,
    excluded: Sequence[str] = config.EXCLUDED_ARTICLES,
) -> DataFrame:
    """Snapshot rows with article, hierarchy, state, list price and exact measures.

    Star join: the article master is inner (unknown articles drop), hierarchy
    and state are left joins whose missing labels read ''.  The measures stay
    decimal (``value_d``, ``qty_d``) so that roll-ups sum exactly.  Without
    `intervals` the asp that `latest` carries is used, NULL if it has none.
    """
    stock = scope_filter(latest, start, end, orgs, excluded).select(
        F.col("soh_date").alias("day"),
        F.col("salesorg_id").alias("org"),
        "site",
        "article",
        F.coalesce(F.col("article_uom"), F.lit("")).alias("snapshot_uom"),
        F.coalesce(F.col("stock_at_map"), F.lit(0).cast("decimal(18,2)")).alias("value_d"),
        F.coalesce(F.col("stock_on_hand"), F.lit(0).cast("decimal(18,3)")).alias("qty_d"),
        *[c for c in latest.columns if c == "asp"],
    )
    labels = article_labels(articles)
    levels = hierarchy_labels(hierarchy)
    states = site_states(sites)
    df = (
        stock.join(labels, "article", "inner")
        .join(levels, ["article", "org"], "left")
        .join(states, ["org", "site"], "left")
    )
    if intervals is not None:
        df = attach_price(df, intervals, "asp")
    elif "asp" not in df.columns:
        df = df.withColumn("asp", F.lit(None).cast("double"))
    blank = F.lit("")
    return df.select(
        "day",
        "org",
        F.coalesce("state", blank).alias("state"),
        "site",
        F.coalesce("department", blank).alias("department"),
        F.coalesce("category", blank).alias("category"),
        F.coalesce("sub_category", blank).alias("sub_category"),
        "article",
        "description",
        F.col("sales_uom").alias("uom"),
        "snapshot_uom",
        "value_d",
        "qty_d",
        "asp",
    )


def panel_measures(panel: DataFrame) -> DataFrame:
    """The enriched panel with double measures and unit cost."""
    return panel.select(
        *PANEL_COLUMNS[:11],
        F.col("value_d").cast("double").alias("value"),
        F.col("qty_d").cast("double").alias("qty"),
        ratio("value_d", "qty_d").alias("map"),
        "asp",
    )


def chosen_levels(column_sets: Sequence[Sequence[str]]) -> dict[str, list[str]]:
    """Levels for :func:`rollup_levels` from sets of label columns, named by their columns.

    Neither order within a set nor a repeated set matters.  Raises ValueError
    for an empty set and for a column that is no label.
    """
    levels = {}
    for columns in column_sets:
        unknown = sorted(set(columns) - set(SERIES_LABELS))
        if unknown or not columns:
            raise ValueError(f"a level needs columns out of {', '.join(SERIES_LABELS)}; got {', '.join(unknown) or 'none'}")
        kept = [c for c in SERIES_LABELS if c in columns]
        levels[",".join(kept)] = kept
    return levels


def rollup_levels(panel: DataFrame, levels: dict[str, list[str]] = LEVELS) -> DataFrame:
    """Sum stock per level, series and day with grouping sets.

    Dropped label columns read 'ALL'; ``series_key`` joins the nine labels by
    '|'.  Any subset of the label columns is a valid level.
    """
    sets = [[*cols, "day"] for cols in levels.values()]
    grouped = panel.groupingSets(sets, *SERIES_LABELS, "day").agg(
        F.sum("value_d").alias("value_d"),
        F.sum("qty_d").alias("qty_d"),
        F.avg("asp").alias("asp"),
        *[F.grouping(c).alias(f"_g_{c}") for c in SERIES_LABELS],
    )
    level = None
    for name, cols in levels.items():
        kept = [F.col(f"_g_{c}") == (0 if c in cols else 1) for c in SERIES_LABELS]
        cond = kept[0]
        for k in kept[1:]:
            cond = cond & k
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    labels = {
        c: F.when(F.col(f"_g_{c}") == 1, F.lit(ROLLED_UP)).otherwise(F.col(c)) for c in SERIES_LABELS
    }
    df = grouped.withColumns(labels).withColumn("level", level)
    return df.select(
        "level",
        F.concat_ws("|", *SERIES_LABELS).alias("series_key"),
        "day",
        *SERIES_LABELS,
        F.col("value_d").cast("double").alias("value"),
        F.col("qty_d").cast("double").alias("qty"),
        ratio("value_d", "qty_d").alias("map"),
        "asp",
    )


def score_levels(
    rolled: DataFrame,
    days: int = config.ROLLING_DAYS,
    seed: int = config.JITTER_SEED,
    rate: float = config.JITTER_RATE,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Rolling mean, jittered std, z-scores, lags and changes per series.

    `runs` names columns that tell apart several runs over the same series.

    The std is taken over jittered values, so a flat series keeps a spread of
    about ``rate`` of its level and tiny moves do not score high.  A missing
    std scores 0.  Statistics take values snapped to 1e-9 (see ``snap``).
    """
    series = [*runs, "level", *SERIES_LABELS]
    if set(series) <= set(rolled.columns):  # the labels say it all, so rows travel without the long key made of them
        columns = rolled.columns
        rolled = rolled.drop("series_key").repartition(*series).withColumn("series_key", F.concat_ws("|", *SERIES_LABELS)).select(*columns)
    else:
        series = [*runs, "level"]
    w = Window.partitionBy(*series, "series_key").orderBy(day_number("day"))
    frame = w.rangeBetween(-days, 0)
    df = rolled.withColumns({
        "_jmap": snap(jittered("map", "series_key", "day", "map", seed, rate)),
        "_jasp": snap(jittered("asp", "series_key", "day", "asp", seed, rate)),
    })
    df = df.withColumns({
        "map_ma": F.avg(snap("map")).over(frame),
        "map_std": F.stddev_samp("_jmap").over(frame),
        "asp_ma": F.avg(snap("asp")).over(frame),
        "asp_std": F.stddev_samp("_jasp").over(frame),
        "lag_value": F.lag("value").over(w),
        "lag_qty": F.lag("qty").over(w),
        "lag_map": F.lag("map").over(w),
        "lag_asp": F.lag("asp").over(w),
    })
    return df.drop("_jmap", "_jasp").withColumns({
        "map_z_score": zscore_zero_std("map", "map_ma", "map_std"),
        "asp_z_score": zscore_zero_std("asp", "asp_ma", "asp_std"),
        "map_diff": F.col("map") - F.col("lag_map"),
        "map_perc_diff": ratio("map", "lag_map") - 1,
        "value_diff": F.col("value") - F.col("lag_value"),
        "qty_diff": F.col("qty") - F.col("lag_qty"),
        "asp_diff": F.col("asp") - F.col("lag_asp"),
        "asp_perc_diff": ratio("asp", "lag_asp") - 1,
    })


def attach_postings_and_channels(
    scored: DataFrame, postings: DataFrame, sites: DataFrame
) -> DataFrame:
    """Site rows get their net manual posting (else 0) and one row per channel.

    Rolled-up rows get posting 0 and a NULL channel.
    """
    post = postings.select(
        F.col("org").alias("_l_org"), F.col("site").alias("_l_site"),
        F.col("article").alias("_l_article"), F.col("day").alias("_l_day"),
        F.col("net_posting").cast("double").alias("_posting"),
    )
    cond = (
        (F.col("level") == "Site")
        & (scored["org"] == post["_l_org"])
        & (scored["site"] == post["_l_site"])
        & (scored["article"] == post["_l_article"])
        & (scored["day"] == post["_l_day"])
    )
    df = scored.join(post, cond, "left").withColumn(
        "net_posting", F.coalesce(F.col("_posting"), F.lit(0.0))
    ).drop("_l_org", "_l_site", "_l_article", "_l_day", "_posting")
    return attach_channels(df, sites)


def attach_channels(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Site rows once per distribution channel of their site; NULL for other levels.

    A site listed under two channels doubles its rows, as the review dashboard
    expects.
    """
    chan = site_channels(sites).select(
        F.col("org").alias("_c_org"), F.col("site").alias("_c_site"), "channel"
    )
    cond = (F.col("level") == "Site") & (df["org"] == chan["_c_org"]) & (df["site"] == chan["_c_site"])
    return df.join(chan, cond, "left").drop("_c_org", "_c_site")


def significant_series(
    detected: DataFrame, k: float = config.Z_LIMIT, floor: float = 1.0, runs: Sequence[str] = ()
) -> DataFrame:
    """Whole history of each site series with a material anomalous day.

    A (org, site, article, unit) qualifies when, on some day, its site rows
    with abs(z) > k move abs(sum(qty * map_diff)) > floor.  Only site rows are
    kept; the level filter reaches the roll-up, so state and org levels are
    never aggregated or scored for this job.  Both sums are windows over the
    qualifying key, which holds one horizon of days at most, so the detection
    below runs once.  `runs` names columns that tell apart several runs.
    """
    keys = [*runs, "org", "site", "article", "uom"]
    moved = F.when(F.abs(F.col("map_z_score")) > k, F.col("qty") * F.col("map_diff"))
    per_day = F.abs(F.sum(moved).over(Window.partitionBy(*keys).orderBy("day").rangeBetween(0, 0)))
    return (
        detected.filter(F.col("level") == "Site")
        .dropna(subset=keys)
        .withColumn("_moved", per_day)
        .withColumn("_most", F.max("_moved").over(Window.partitionBy(*keys)))
        .filter(F.col("_most") > floor)
        .drop("_moved", "_most")
    )
