"""Investigation of peer-spread results: breadth, breakdowns, rankings and runs.

These read the wide detection frame (baseline plus detection columns).  Every
ranking is a distributed top-k: Spark keeps the best rows per task and merges
them, so no full sort of the detection table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.columns import day_number, ratio, trim_zeros
from costlens.operators.detection import SERIES, series_window
from costlens.operators.subjects import restrict


def is_anomalous(z: str = "map_spread_z", k: float = config.Z_LIMIT) -> Column:
    """abs(z) > k; NULL z is not anomalous."""
    return F.coalesce(F.abs(F.col(z)) > k, F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where `cond` is true."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def widespread_anomalies(detected: DataFrame, min_impact: float = 10_000.0) -> DataFrame:
    """Article-days on which many sites depart from their peers at once."""
    anomalous = is_anomalous()
    return (
        detected.groupBy("day", "org", "article", "description", "uom")
        .agg(
            F.sum("qty").alias("total_qty"),
            count_if(anomalous).alias("anomalies"),
            F.sum(F.when(anomalous, F.col("map_dollar_impact"))).alias("anomaly_impact"),
            F.sum(F.when(anomalous, F.col("qty"))).alias("anomaly_qty"),
        )
        .filter(F.abs(F.col("anomaly_impact")) > min_impact)
        .withColumn("impact_per_unit", ratio("anomaly_impact", "anomaly_qty"))
    )


def top_widespread(widespread: DataFrame, n: int = 1000) -> DataFrame:
    """The n article-days with the most anomalous sites."""
    return widespread.orderBy(
        F.desc("anomalies"), "day", "org", "article", "uom"
    ).limit(n)


def systemic_candidates(
    top: DataFrame, min_sites: int = 200, min_unit: float = 1.0, n: int = 5
) -> DataFrame:
    """Widespread anomalies over many sites with a per-unit impact above a floor."""
    return (
        top.filter((F.col("anomalies") > min_sites) & (F.col("impact_per_unit") > min_unit))
        .orderBy("anomaly_impact", "day", "org", "article", "uom")
        .limit(n)
    )


def site_breakdown(detected: DataFrame, subject: DataFrame) -> DataFrame:
    """Anomalous sites of the subject's org, article and day: stock, mean z and impact."""
    return (
        restrict(detected.filter(is_anomalous()), subject, ["org", "article", "day"])
        .groupBy("site")
        .agg(
            F.sum("qty").alias("qty"),
            F.avg("map_spread_z").alias("mean_z"),
            F.sum("map_dollar_impact").alias("impact"),
        )
    )


def ranked_ends(breakdown: DataFrame, n: int = 5) -> DataFrame:
    """First and last n rows of a site breakdown ranked by qty desc, site asc.

    Each end is a distributed top-n; only those 2n rows are numbered, and the
    bottom ranks are offset by the row count, a scalar subquery.
    """
    total = breakdown.select(F.count(F.lit(1))).scalar()
    top = (
        breakdown.orderBy(F.desc("qty"), F.asc("site")).limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("qty"), F.asc("site"))))
        .withColumn("end", F.lit("top"))
    )
    bottom = (
        breakdown.orderBy(F.asc("qty"), F.desc("site")).limit(n)
        .withColumn("_from_end", F.row_number().over(Window.orderBy(F.asc("qty"), F.desc("site"))))
        .withColumn("rank", total - F.col("_from_end") + 1)
        .withColumn("end", F.lit("bottom"))
    )
    return top.unionByName(bottom, allowMissingColumns=True).select(
        "end", F.col("rank").cast("int").alias("rank"), "site", "qty", "impact"
    )


def signed_breadth(detected: DataFrame, subject: DataFrame) -> DataFrame:
    """Per day: sites above minus sites below their peers, and total impact, for one org and article."""
    z = F.col("map_spread_z")
    return (
        restrict(detected, subject, ["org", "article"])
        .groupBy("day", "description")
        .agg(
            (count_if(z > config.Z_LIMIT) - count_if(z < -config.Z_LIMIT)).alias("breadth"),
            F.sum("map_dollar_impact").alias("impact"),
        )
    )


def series_history(detected: DataFrame, subject: DataFrame) -> DataFrame:
    """The subject site's history of its article (zero-trimmed match) with an anomaly marker."""
    keyed = detected.withColumn("_trimmed", trim_zeros("article"))
    wanted = subject.select("site", trim_zeros("article").alias("_trimmed"))
    return (
        restrict(keyed, wanted, ["site", "_trimmed"])
        .select(
            "day", "org", "uom", "map", "peer_map", "map_spread", "spread_ma", "spread_std",
            "map_spread_z", "map_dollar_impact",
            F.coalesce(F.abs(F.col("map_spread_z")) >= config.Z_LIMIT, F.lit(False)).alias("anomalous"),
        )
        .orderBy("day", "org", "uom")
    )


def cost_jump(ratio_floor: float = 1.1) -> Column:
    """Anomalous row whose cost rose above `ratio_floor` times the previous cost, on a selling article."""
    rose = F.coalesce(ratio("map", "lag_map") > ratio_floor, F.lit(False))
    return is_anomalous() & rose & F.coalesce(F.col("org_sales") > 0, F.lit(False))


def top_cost_jumps(
    detected: DataFrame, subject: DataFrame, ratio_floor: float = 1.1, n: int = 100
) -> DataFrame:
    """Largest peer-spread departures of the subject day where cost jumped on a selling article."""
    return (
        restrict(detected.filter(cost_jump(ratio_floor)), subject, ["day"])
        .orderBy(F.desc(F.abs(F.col("map_dollar_impact"))), "org", "site", "article", "uom")
        .limit(n)
        .select("org", "site", "article", "uom", "map", "lag_map", "map_spread_z", "map_dollar_impact")
    )


def yes(flag: str) -> Column:
    """The review flag says 'yes'."""
    return F.col(flag) == "yes"


def flag_counts(detected: DataFrame) -> DataFrame:
    """Review flag counts of the peer-spread run per org and day."""
    return detected.groupBy("org", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(yes("flag_material")).alias("material_yes"),
        count_if(yes("flag_peer_spread")).alias("peer_yes"),
        count_if(yes("flag_margin_spread")).alias("margin_yes"),
        count_if(yes("flag_spread_shrinking")).alias("shrinking_yes"),
        count_if(F.col("flag_peer_spread") == "is_null").alias("peer_null"),
        count_if(yes("flag_material") & yes("flag_peer_spread")).alias("both_yes"),
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """The first n rows of each group under `order`, with their 1-based rank.

    A row_number filter: Spark applies a partial per-group limit before the
    shuffle, so a large group never ships more than n rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def anomaly_runs(detected: DataFrame, k: float = config.Z_LIMIT) -> DataFrame:
    """Runs of consecutive calendar days on which a series stays anomalous.

    Gaps and islands: among anomalous rows, day number minus row number is
    constant along a run of consecutive days; a missing or normal day breaks it.
    """
    anomalous = detected.filter(is_anomalous(k=k))
    island = day_number("day") - F.row_number().over(series_window())
    peak = F.max_by(F.col("map_spread_z"), F.struct(F.abs(F.col("map_spread_z")), -day_number("day")))
    return (
        anomalous.withColumn("_island", island)
        .groupBy(*SERIES, "_island")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("map_dollar_impact").alias("impact"),
            peak.alias("peak_z"),
        )
        .drop("_island")
    )


def below_cost_runs(baseline: DataFrame, min_days: int = config.BELOW_COST_MIN_DAYS) -> DataFrame:
    """Runs of at least `min_days` consecutive calendar days on which a series is stocked
    and its list price is below its unit cost.

    Gaps and islands as in :func:`anomaly_runs`; a missing day or a day at or
    above cost breaks a run.  The shortfall of a day is (cost - price) * qty;
    a run reports its largest and its last.
    """
    below = priced_below_cost(baseline).withColumn(
        "_shortfall", (F.col("map") - F.col("asp")) * F.col("qty")
    )
    island = day_number("day") - F.row_number().over(series_window())
    last = F.max_by(F.col("_shortfall"), F.col("day"))
    return (
        below.withColumn("_island", island)
        .groupBy(*SERIES, "_island")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("_shortfall").alias("peak_shortfall"),
            last.alias("last_shortfall"),
        )
        .filter(F.col("days") >= min_days)
        .drop("_island")
    )


def adaptive_cutoff(
    detected: DataFrame, share: float = 0.05, floor: float = 1.0, k: float = config.Z_LIMIT
) -> DataFrame:
    """Anomaly when abs(z) >= k and the impact beats a cut-off scaled to the series' mean value."""
    mean_value = F.avg("value").over(Window.partitionBy(*SERIES))
    cutoff = F.greatest(F.lit(floor), F.lit(share) * mean_value)
    df = detected.withColumn("cutoff", cutoff)
    anomaly = F.coalesce(
        (F.abs(F.col("map_spread_z")) >= k) & (F.abs(F.col("map_dollar_impact")) > F.col("cutoff")),
        F.lit(False),
    )
    return df.withColumn("anomaly", anomaly)


def second_difference(c: str, w: Window) -> Column:
    """x - 2 * previous x + the one before, over rows of a window."""
    return F.col(c) - 2 * F.lag(c, 1).over(w) + F.lag(c, 2).over(w)


def spread_differences(detected: DataFrame) -> DataFrame:
    """Series mean and first difference of the spread; excess second difference of cost."""
    w = series_window()
    whole = Window.partitionBy(*SERIES)
    return detected.select(
        "day", "org", "site", "article", "uom",
        F.avg("map_spread").over(whole).alias("series_spread_mean"),
        (F.col("map_spread") - F.lag("map_spread").over(w)).alias("spread_diff1"),
        (second_difference("map", w) - second_difference("org_map", w)).alias("excess_diff2"),
    )


def relative_impact(detected: DataFrame) -> DataFrame:
    """(spread / its rolling mean - 1) * stock value."""
    rel = (ratio("map_spread", "spread_ma") - 1) * F.col("value")
    return detected.select("day", "org", "site", "article", "uom", "value", rel.alias("relative_impact"))


def org_cost_index(baseline: DataFrame) -> DataFrame:
    """Daily org cost per (org, article, unit) with its change on the previous available day."""
    per_day = baseline.groupBy("org", "article", "uom", "day").agg(
        F.first("org_map").alias("org_map"), F.count(F.lit(1)).alias("sites")
    )
    w = Window.partitionBy("org", "article", "uom").orderBy("day")
    prev = F.lag("org_map").over(w)
    return per_day.withColumn("prev_org_map", prev).withColumn(
        "change", ratio("org_map", "prev_org_map") - 1
    )


def realised_price(baseline: DataFrame) -> DataFrame:
    """Org realised price (sales / units) beside the mean list price, per peer group."""
    return baseline.groupBy("day", "org", "article", "uom").agg(
        F.first("org_sales").alias("org_sales"),
        F.first("org_units").alias("org_units"),
        F.first("org_asp").alias("list_price"),
        F.count(F.lit(1)).alias("sites"),
    ).withColumn("realised_price", ratio("org_sales", "org_units"))


def price_coverage(baseline: DataFrame) -> DataFrame:
    """Per org and day: rows, priced, sold, lone, zero-stock and negative-stock rows."""
    return baseline.groupBy("org", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("asp").isNotNull()).alias("priced"),
        count_if(F.col("units") != 0).alias("sold"),
        count_if(F.col("peer_map").isNull()).alias("lone"),
        count_if(F.col("qty") == 0).alias("zero_stock"),
        count_if(F.col("qty") < 0).alias("negative_stock"),
    )


def priced_below_cost(baseline: DataFrame) -> DataFrame:
    """Stocked rows whose list price is below their unit cost."""
    return baseline.filter(
        (F.col("qty") > 0) & F.col("asp").isNotNull() & F.col("map").isNotNull()
        & (F.col("asp") < F.col("map"))
    )


def below_cost_selling(baseline: DataFrame) -> DataFrame:
    """Per org and day: stocked rows whose list price is below unit cost, and the shortfall."""
    below = priced_below_cost(baseline)
    return below.groupBy("org", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("article").alias("articles"),
        F.sum((F.col("map") - F.col("asp")) * F.col("qty")).alias("shortfall"),
    )


def approx_anomalous_sites(detected: DataFrame, size: int = 14) -> DataFrame:
    """Approximate distinct anomalous sites per org, article and week.

    HyperLogLog sketches of 2**`size` registers start as short lists, so the
    many groups with few sites shuffle a few bytes each.
    """
    week = F.date_trunc("week", F.col("day")).cast("date")
    return (
        detected.filter(is_anomalous())
        .groupBy("org", "article", week.alias("week"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", size)).alias("sites"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def impact_quantiles(detected: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of absolute dollar impact per org (mergeable sketches)."""
    x = F.abs(F.col("map_dollar_impact"))
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], accuracy)
    return (
        detected.filter(F.col("map_dollar_impact").isNotNull())
        .groupBy("org")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("org", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                F.col("_q")[2].alias("q99"))
    )


def series_gaps(panel: DataFrame) -> DataFrame:
    """Per org: stock series, series with missing days inside their span, number of gaps,
    missing days and the longest gap.

    The step from each row to the previous row of its series (one Window per
    series after one shuffle) is 1 on consecutive days; a larger step is a gap
    of step - 1 missing days.  Lags and period changes reach across such gaps.
    """
    step = F.datediff(F.col("day"), F.lag("day").over(series_window()))
    gap = F.when(step > 1, step - 1)
    per_series = panel.withColumn("_gap", gap).groupBy(*SERIES).agg(
        F.count("_gap").alias("gaps"),
        F.coalesce(F.sum("_gap"), F.lit(0)).alias("missing"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest"),
    )
    return per_series.groupBy("org").agg(
        F.count(F.lit(1)).alias("series"),
        count_if(F.col("gaps") > 0).alias("gapped_series"),
        F.sum("gaps").alias("gaps"),
        F.sum("missing").cast("long").alias("missing_days"),
        F.max("longest").cast("int").alias("longest_gap"),
    )
