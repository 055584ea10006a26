"""Peer-spread detection: a site's cost against its peers and its own recent spread.

The peer spread is cost minus leave-one-out peer cost.  Over each series
(org, site, article, unit) a calendar-day frame of the last ``days`` days plus
the day itself gives the spread's mean and sample standard deviation; the
z-score measures how far today's spread sits from them.  Spreads are rounded to
9 decimals, so equal costs have equal spreads and a flat series has a standard
deviation of exactly zero, whatever the floating-point summation order.  All rolling frames
and lags share one window specification, so Spark evaluates them in a single
Window operator after one shuffle on the series key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import day_number, lookup, snap, three_state, zscore_null_std

SERIES = ["org", "site", "article", "uom"]

DETECTION_COLUMNS = [
    "day", "org", "site", "article", "uom", "qty", "map", "peer_map",
    "map_spread", "spread_ma", "spread_std", "map_spread_z",
    "asp_spread", "asp_spread_z", "map_dollar_impact", "lag_map", "map_diff",
    "flag_material", "flag_peer_spread", "flag_margin_spread", "flag_spread_shrinking",
]

SCORED_COLUMNS = [
    "day", "org", "site", "article", "uom", "map_spread_z", "map_diff", "flag_material",
    "posting_score", "change_impact", "dollar_ev",
]


def series_window(keys=SERIES) -> Window:
    """Rows of one series in day order (day numbers, so range frames count days)."""
    return Window.partitionBy(*keys).orderBy(day_number("day"))


def detect_peer_spreads(
    baseline: DataFrame,
    days: int = config.ROLLING_DAYS,
    k: float = config.Z_LIMIT,
    materiality: Mapping[str, float] = config.MATERIALITY,
) -> DataFrame:
    """Spreads, rolling bands, z-scores, dollar impact, lags and review flags.

    Keeps every baseline column and adds the detection columns.
    """
    w = series_window()
    frame = w.rangeBetween(-days, 0)
    df = baseline.withColumns({
        "map_spread": snap(F.col("map") - F.col("peer_map")),
        "asp_spread": snap(F.col("asp") - F.col("map")),
    })
    df = df.withColumns({
        "spread_ma": F.avg("map_spread").over(frame),
        "spread_std": F.stddev_samp("map_spread").over(frame),
        "asp_spread_ma": F.avg("asp_spread").over(frame),
        "asp_spread_std": F.stddev_samp("asp_spread").over(frame),
        "lag_map": F.lag("map").over(w),
        "lag_map_spread": F.lag("map_spread").over(w),
    })
    df = df.withColumns({
        "map_spread_z": zscore_null_std("map_spread", "spread_ma", "spread_std"),
        "asp_spread_z": zscore_null_std("asp_spread", "asp_spread_ma", "asp_spread_std"),
        "map_dollar_impact": (F.col("map_spread") - F.col("spread_ma")) * F.col("qty"),
        "map_diff": F.col("map") - F.col("lag_map"),
    })
    threshold = lookup(materiality, "org")
    return df.withColumns({
        "flag_material": three_state(
            F.col("map_diff").isNull(),
            F.abs(F.col("map_diff")) * F.col("qty") > threshold,
        ),
        "flag_peer_spread": three_state(
            F.col("map_spread_z").isNull(), F.abs(F.col("map_spread_z")) > k
        ),
        "flag_margin_spread": three_state(
            F.col("asp_spread_z").isNull(), F.abs(F.col("asp_spread_z")) > k
        ),
        "flag_spread_shrinking": three_state(
            F.col("map_spread").isNull() | F.col("lag_map_spread").isNull(),
            F.abs(F.col("map_spread")) < F.abs(F.col("lag_map_spread")),
        ),
    })


def flag_points(flag: str, yes: float, no: float, missing: float) -> Column:
    """Points for a three-state flag."""
    return (
        F.when(F.col(flag) == "yes", F.lit(yes))
        .when(F.col(flag) == "no", F.lit(no))
        .otherwise(F.lit(missing))
    )


def posting_score(detected: DataFrame, weight: float = config.POSTING_WEIGHT) -> DataFrame:
    """Score how likely a row needs a posting, and its expected dollar value.

    Peer and margin flags add `weight` for 'yes' and half of it for 'is_null';
    a shrinking spread subtracts `weight`, a growing one adds it, and a
    missing one adds half.  Materiality does not enter the score.
    """
    half = weight / 2
    score = (
        flag_points("flag_peer_spread", weight, 0.0, half)
        + flag_points("flag_margin_spread", weight, 0.0, half)
        + flag_points("flag_spread_shrinking", -weight, weight, half)
    )
    change = F.abs(F.col("map_diff")) * F.col("qty")
    return detected.withColumns({
        "posting_score": score,
        "change_impact": change,
    }).withColumn("dollar_ev", F.col("posting_score") * F.col("change_impact"))


def inclusive_spread(baseline: DataFrame, days: int = config.ROLLING_DAYS) -> DataFrame:
    """Spread against the org cost with the site itself left in, with its rolling z."""
    frame = series_window().rangeBetween(-days, 0)
    df = baseline.withColumn("org_spread", F.col("map") - F.col("org_map"))
    df = df.withColumns({
        "org_spread_ma": F.avg(snap("org_spread")).over(frame),
        "org_spread_std": F.stddev_samp(snap("org_spread")).over(frame),
    })
    return df.withColumn(
        "org_spread_z", zscore_null_std("org_spread", "org_spread_ma", "org_spread_std")
    )


def control_bands(
    detected: DataFrame, k: float = config.Z_LIMIT, symmetric: bool = False
) -> DataFrame:
    """Mean +/- k std bands of both spreads.

    By default the upper band of the margin spread uses the peer spread's
    std, as the stored run does; ``symmetric=True`` uses its own std.
    """
    asp_upper_std = F.col("asp_spread_std") if symmetric else F.col("spread_std")
    return detected.withColumns({
        "spread_upper": F.col("spread_ma") + k * F.col("spread_std"),
        "spread_lower": F.col("spread_ma") - k * F.col("spread_std"),
        "asp_spread_upper": F.col("asp_spread_ma") + k * asp_upper_std,
        "asp_spread_lower": F.col("asp_spread_ma") - k * F.col("asp_spread_std"),
    })


# Columns lagged by one row of the series in the stored peer-spread run.
HISTORY_LAGS = [
    "value", "qty", "map", "sales", "units", "asp",
    "org_value", "org_qty", "org_map", "org_sales", "org_units", "org_asp",
    "peer_value", "peer_qty", "peer_map", "peer_sales", "peer_units", "peer_price",
    "map_spread", "spread_ma", "spread_std", "spread_upper", "spread_lower", "map_spread_z",
    "asp_spread", "asp_spread_ma", "asp_spread_std", "asp_spread_upper", "asp_spread_lower",
    "asp_spread_z", "map_dollar_impact",
]


def lag_features(df: DataFrame, cols, keys=SERIES) -> DataFrame:
    """Previous row of the series (across gaps) for each column, as lag_<col>."""
    w = series_window(keys)
    return df.withColumns({f"lag_{c}": F.lag(c).over(w) for c in cols})


def period_changes(df: DataFrame, diff_cols, pct_cols) -> DataFrame:
    """<col>_diff = col - lag_<col>; <col>_perc_diff = col / lag_<col> - 1 (NULL on 0)."""
    out = {f"{c}_diff": F.col(c) - F.col(f"lag_{c}") for c in diff_cols}
    out.update({
        f"{c}_perc_diff": F.try_divide(F.col(c), F.col(f"lag_{c}")) - 1 for c in pct_cols
    })
    return df.withColumns(out)


def spread_history(detected: DataFrame, k: float = config.Z_LIMIT) -> DataFrame:
    """The wide scored table: bands, one-row lags of every measure and period changes."""
    banded = control_bands(detected, k)
    lagged = lag_features(banded, [c for c in HISTORY_LAGS if c != "map"])
    return period_changes(
        lagged,
        diff_cols=["asp", "org_map", "org_asp", "value"],
        pct_cols=["map", "asp", "org_map", "org_asp"],
    )
