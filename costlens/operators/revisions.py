"""Peer-spread flags as the daily run saw them, beside what all snapshot loads say now.

A run day reads the stock days of one rolling frame.  Every load is repeated for
the run days that read it and marked as known to that run or not, so one
aggregate picks both versions of a stock line for all run days at once.  Only
articles of an org that were missing a load go further: without late loads there
is nothing to compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import ratio, snap, utc_date, zscore_null_std
from costlens.operators.dims import article_labels
from costlens.sources.snapshots import SNAPSHOT_KEY

VERSIONS = ("then", "now")
GROUP = ["run_day", "org", "uom", "article", "day"]
SERIES = ["run_day", "org", "site", "article", "uom"]


def loads_by_run_day(stock: DataFrame, first_day: dt.date, last_day: dt.date, days: int = config.ROLLING_DAYS, delay: int = 2) -> DataFrame:
    """Each load once per run day of [first_day, last_day] that reads its stock day.

    ``known`` is true if the load arrived before 00:00 UTC `delay` days after
    the run day.
    """
    if first_day > last_day:
        raise ValueError(f"the range ends before it starts: {first_day} to {last_day}")
    first = F.greatest("soh_date", F.lit(first_day))
    last = F.least(F.date_add("soh_date", days), F.lit(last_day))
    read = stock.filter(F.col("soh_date").between(F.lit(first_day - dt.timedelta(days=days)), F.lit(last_day)))
    return read.withColumn("run_day", F.explode(F.sequence(first, last))).withColumn(
        "known", utc_date("loaded_at") < F.date_add("run_day", delay)
    )


def lines_then_and_now(loads: DataFrame, articles: DataFrame) -> DataFrame:
    """Per run day and stock line: value and quantity by the loads known then and by all loads.

    Lines of an article and org whose loads were all known are left out.  A
    line without a known load has NULL measures then.
    """
    late = F.max(~F.col("known")).over(Window.partitionBy("run_day", "salesorg_id", "article"))
    load = F.struct("loaded_at", "stock_at_map", "stock_on_hand")
    picked = (
        loads.withColumn("late", late).filter("late")
        .groupBy("run_day", *SNAPSHOT_KEY)
        .agg(F.max(F.when(F.col("known"), load)).alias("then"), F.max(load).alias("now"))
    )
    measures = []
    for v in VERSIONS:
        for name, held, kind in (("value", "stock_at_map", "decimal(18,2)"), ("qty", "stock_on_hand", "decimal(18,3)")):
            filled = F.coalesce(F.col(f"{v}.{held}"), F.lit(0).cast(kind))
            measures.append(F.when(F.col(v).isNotNull(), filled).alias(f"{name}_{v}"))
    return picked.join(article_labels(articles).select("article"), "article").select(
        "run_day", F.col("soh_date").alias("day"), F.col("salesorg_id").alias("org"), "site", "article",
        F.coalesce("article_uom", F.lit("")).alias("uom"), *measures,
    )


def scores_then_and_now(lines: DataFrame) -> DataFrame:
    """z_<version> and impact_<version> of every series on its run day; NULL where that version has no such line.

    The same figures as ``detection.detect_peer_spreads`` gives for that day:
    peers are the rest of the org, the band is the mean and sample standard
    deviation of the spread over the rolling frame.
    """
    group = Window.partitionBy(*GROUP)
    sums = {f"org_{m}_{v}": F.sum(f"{m}_{v}").over(group) for v in VERSIONS for m in ("value", "qty")}
    df = lines.withColumns(sums)
    for v in VERSIONS:
        peers = ratio(F.col(f"org_value_{v}") - F.col(f"value_{v}"), F.col(f"org_qty_{v}") - F.col(f"qty_{v}"))
        df = df.withColumn(f"spread_{v}", snap(ratio(f"value_{v}", f"qty_{v}") - peers))
    on_day = F.col("day") == F.col("run_day")
    figures = [
        f(F.col(f"spread_{v}")).alias(f"{name}_{v}") for v in VERSIONS for name, f in (("mean", F.avg), ("std", F.stddev_samp))
    ] + [F.max(F.when(on_day, F.col(f"{c}_{v}"))).alias(f"{c}_{v}") for v in VERSIONS for c in ("spread", "qty")]
    df = df.groupBy(*SERIES).agg(*figures)
    stocked = {v: F.col(f"qty_{v}").isNotNull() for v in VERSIONS}
    return df.select(
        *SERIES,
        *[F.when(stocked[v], zscore_null_std(f"spread_{v}", f"mean_{v}", f"std_{v}")).alias(f"z_{v}") for v in VERSIONS],
        *[((F.col(f"spread_{v}") - F.col(f"mean_{v}")) * F.col(f"qty_{v}")).alias(f"impact_{v}") for v in VERSIONS],
    )


def flag_revisions(scores: DataFrame, k: float = config.Z_LIMIT) -> DataFrame:
    """Series flagged in exactly one version: 'appeared' if flagged now, 'withdrawn' if flagged then."""
    then, now = (F.coalesce(F.abs(F.col(f"z_{v}")) > k, F.lit(False)) for v in VERSIONS)
    return scores.filter(then != now).select(
        F.col("run_day").alias("day"), "org", "site", "article", "uom",
        F.when(now, F.lit("appeared")).otherwise(F.lit("withdrawn")).alias("change"),
        "z_then", "z_now", "impact_then", "impact_now",
    )
