"""Slow drift of unit costs: weekly medians of site cost over org cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import ratio
from costlens.session import materialize

#: Bins per unit of the value, in which the middle of a group is looked for first.
BINS = 10_000


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of `keys`: `rows` and the exact `median` of a non-NULL value.

    An exact median in one aggregate would hold a whole group in one task.
    Here equal values are counted first, narrow bins of them next, and only
    values of the one or two bins that hold the middle are put in order.
    """
    counts = df.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts.withColumn("_bin", F.floor(F.col("_value") * BINS)))  # read twice
    group = Window.partitionBy(*keys)
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_in_bin")).withColumns({
        "rows": F.sum("_in_bin").over(group),
        "_before": F.sum("_in_bin").over(group.orderBy("_bin")) - F.col("_in_bin"),
    })
    low, high = F.expr("(rows + 1) div 2"), F.expr("rows div 2 + 1")
    middle = bins.filter((F.col("_before") < high) & (F.col("_before") + F.col("_in_bin") >= low))
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_bin").orderBy("_value"))
    ranked = counts.join(middle, [*keys, "_bin"]).withColumn("_last", last)

    def at(rank):
        return F.max(F.when(rank.between(F.col("_last") - F.col("_n") + 1, F.col("_last")), F.col("_value")))

    return ranked.groupBy(*keys, "rows").agg(((at(low) + at(high)) / 2).alias("median"))


def department_cost_drift(baseline: DataFrame, departments: DataFrame) -> DataFrame:
    """Per org, department and week (Monday start): the median of site cost over org cost, and
    its change from the week before (NULL when that week has no row).

    Lines without peers are left out, as their ratio is always 1.  `departments`
    has one row per article and org; a missing department reads ''.
    """
    keys = ["org", "department", "week"]
    lines = (
        baseline.filter(F.col("peer_map").isNotNull())
        .withColumn("ratio", ratio("map", "org_map"))
        .filter(F.col("ratio").isNotNull())
        .join(departments, ["article", "org"], "left")
        .select(
            "org", F.coalesce("department", F.lit("")).alias("department"),
            F.date_trunc("week", "day").cast("date").alias("week"), "ratio",
        )
    )
    w = Window.partitionBy("org", "department").orderBy("week")
    adjoining = F.datediff("week", F.lag("week").over(w)) == 7
    return exact_medians(lines, keys, "ratio").select(
        *keys, "rows", F.col("median").alias("median_ratio"),
        F.when(adjoining, F.col("median") - F.lag("median").over(w)).alias("change"),
    )
