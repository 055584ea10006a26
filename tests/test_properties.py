"""Laws the results obey whatever the data: partition independence, exact totals, interval tiling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from compare import compare
from pyspark.sql import functions as F

from costlens.operators import detection, peers
from costlens.plans import build, inputs, peer
from costlens.sources.tables import Tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_ignore_shuffle_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = peer.peer_spread_detection(spark, small_dir)
        one_rows = rows(one)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = peer.peer_spread_detection(spark, small_dir)
        assert compare(one.columns, one_rows, many.columns, rows(many), rel=1e-12) == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_peer_plus_own_row_is_the_org_total(spark, small_dir):
    b = peer.peer_baseline(spark, small_dir)
    bad = b.filter(
        (F.abs(F.col("peer_value") + F.col("value") - F.col("org_value")) > 1e-6)
        | (F.abs(F.col("peer_qty") + F.col("qty") - F.col("org_qty")) > 1e-6)
    )
    assert bad.count() == 0


def test_price_intervals_tile_without_overlap(spark, small_dir):
    iv = inputs.price_intervals(spark, small_dir).toPandas()
    for _, grp in iv.groupby(["article", "site"], dropna=False):
        g = grp.sort_values("valid_from")
        assert (g["valid_from"] <= g["valid_to"]).all()
        nxt = g["valid_from"].shift(-1).dropna()
        ends = g["valid_to"].iloc[:-1]
        assert all(e + dt.timedelta(days=1) == n for e, n in zip(ends, nxt))


def test_significant_series_keep_whole_histories(spark, small_dir):
    t = Tables(spark, small_dir)
    sig = build.significant(t)
    keys = sig.select("org", "site", "article", "uom").distinct()
    full = build.hierarchy_detected(t).join(keys, ["org", "site", "article", "uom"], "left_semi")
    assert full.count() == sig.count()


def test_hot_article_holding_a_third_of_rows(spark):
    """One article at every site on every day carries a third of the panel; scores stay exact."""
    days = [dt.date(2026, 5, 1) + dt.timedelta(days=i) for i in range(20)]
    data = []
    for site in range(60):
        for i, d in enumerate(days):
            cost = 10.0 + (0.5 if (site == 7 and i >= 15) else 0.0)
            data.append((d, "1060", f"S{site:03d}", "HOT", "hot", "EA",
                         Decimal(str(round(cost * 100, 2))), Decimal("100")))
            for other in range(2):
                data.append((d, "1060", f"S{site:03d}", f"A{other}", "a", "EA",
                             Decimal("1000.00"), Decimal("100")))
    panel = spark.createDataFrame(
        data,
        "day date, org string, site string, article string, description string, uom string, "
        "value_d decimal(18,2), qty_d decimal(18,3)",
    ).repartition(8)
    sales = spark.createDataFrame([], "org string, site string, article string, unit string, "
                                      "day date, sales decimal(28,2), units decimal(28,3)")
    iv = spark.createDataFrame([], "article string, site string, valid_from date, valid_to date, price double")
    det = detection.detect_peer_spreads(peers.peer_baseline(panel, sales, iv))
    hot = det.filter((F.col("article") == "HOT") & (F.col("site") == "S007")).toPandas()
    day15 = hot[hot["day"] == days[15]].iloc[0]
    # Peers stay at 10, the site moves to 10.5: spread 0.5 after fifteen days at 0.
    assert day15["peer_map"] == pytest.approx(10.0)
    assert day15["map_spread"] == pytest.approx(0.5)
    assert day15["map_spread_z"] == pytest.approx(2.474874, abs=1e-6)
    assert det.count() == len(data)
    assert pd.notna(day15["map_dollar_impact"])
