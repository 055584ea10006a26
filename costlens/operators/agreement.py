"""Agreement of the two detectors on the same site rows.

The peer-spread detector scores a site's cost against its peers per stock
unit; the hierarchy detector scores the site's cost against its own history,
summed over units.  Both are reduced to one flag per (day, org, site,
article), an aggregate on the join key, so the full outer join that pairs
them reuses the aggregates' partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import config
from costlens.operators.investigate import count_if

ROW_KEY = ["day", "org", "site", "article"]


def site_flags(df: DataFrame, z: str, flag: str, k: float) -> DataFrame:
    """One flag per (day, org, site, article): true if any of its rows has abs(z) > k."""
    return df.groupBy(*ROW_KEY).agg(
        F.max(F.coalesce(F.abs(F.col(z)) > k, F.lit(False))).alias(flag)
    )


def detector_agreement(
    peer_detected: DataFrame,
    hierarchy_scored: DataFrame,
    start: dt.date,
    end: dt.date,
    k: float = config.Z_LIMIT,
) -> DataFrame:
    """Per org and day of [start, end]: site rows either detector saw, and how many each,
    both or neither flagged beyond k standard deviations.

    A row one detector did not score counts as not flagged by it.
    """
    in_window = F.col("day").between(F.lit(start), F.lit(end))
    peer = site_flags(peer_detected.filter(in_window), "map_spread_z", "peer", k)
    hier = site_flags(
        hierarchy_scored.filter(in_window & (F.col("level") == "Site")), "map_z_score", "hierarchy", k
    )
    paired = peer.join(hier, ROW_KEY, "full_outer").withColumns({
        "peer": F.coalesce(F.col("peer"), F.lit(False)),
        "hierarchy": F.coalesce(F.col("hierarchy"), F.lit(False)),
    })
    p, h = F.col("peer"), F.col("hierarchy")
    return paired.groupBy("org", "day").agg(
        F.count(F.lit(1)).alias("site_rows"),
        count_if(p & h).alias("both"),
        count_if(p & ~h).alias("peer_only"),
        count_if(~p & h).alias("hierarchy_only"),
        count_if(~p & ~h).alias("neither"),
    )
