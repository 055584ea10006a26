"""Review queues of many run days at once, each as the run of its own day gives it.

A run scores the days of its own window, so the same series can score otherwise
in the run of the next day.  Scoring every window of every series would repeat
the panel once per run day.  Instead all series are scored once over the whole
range.  The last day of a window scores the same there, but for a previous row
that lies before the window, so this finds every row that a queue can hold.
Only the windows of those series and run days are then scored in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens import config
from costlens.operators import hierarchy, review

RUN = ["run_day"]


def run_windows(
    rolled: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    lookback: int = config.HIERARCHY_LOOKBACK_DAYS,
    pattern: str = "%",
    min_impact: float = config.REVIEW_MIN_IMPACT,
) -> DataFrame:
    """The window of each run day for every series that its queue can hold, told apart by run_day.

    `rolled` holds site rows of ``hierarchy.rollup_levels`` and is read twice.
    A window must hold a whole rolling frame.
    """
    if lookback < config.ROLLING_DAYS:
        raise ValueError(f"a run looks back {config.ROLLING_DAYS} days at least, not {lookback}")
    last_rows = review.queue_rows(hierarchy.score_levels(rolled), pattern, min_impact)
    wanted = last_rows.filter(F.col("day").between(F.lit(first_day), F.lit(last_day))).select(
        F.col("series_key").alias("_series"), F.col("day").alias("run_day")
    )
    in_window = (F.col("series_key") == F.col("_series")) & F.col("day").between(
        F.date_sub("run_day", lookback), F.col("run_day")
    )
    return rolled.join(wanted, in_window).drop("_series")


def queues_of_runs(
    windows: DataFrame,
    sites: DataFrame,
    decisions: DataFrame,
    pattern: str = "%",
    min_impact: float = config.REVIEW_MIN_IMPACT,
) -> DataFrame:
    """Queue rows of every run day, with the review measures and the current decision."""
    scored = hierarchy.attach_channels(hierarchy.score_levels(windows, runs=RUN), sites)
    significant = hierarchy.significant_series(scored, runs=RUN).filter(F.col("day") == F.col("run_day"))
    return review.queue_rows(review.with_decisions(significant, decisions), pattern, min_impact)
