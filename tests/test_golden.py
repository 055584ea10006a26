"""Golden drill-down rows: level z-score, movement impact, band excess and bins.

Twelve consecutive days of one site series.  value and qty are inputs, and so
is map_std, which carries random jitter in the rows' source; map_ma is
reproducible from the fifth row on, once the eight-day frame is inside the
extract.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.functions.columns import band_excess, clamp, movement_impact, zscore_zero_std
from costlens.operators.hierarchy import score_levels
from costlens.operators.review import HISTOGRAM_WIDTHS

# day, value, qty, map, map_ma, map_std, z, impact, excess, bins (map_diff, z, impact, excess)
GOLDEN = [
    ("2021-08-29", 44896.72, 6346, 7.074806177, 7.174570808, 0.050970085079, -1.957317, -737.1942, 0, (-1, -17, -1, 0)),
    ("2021-08-30", 54697.97, 7638, 7.161294842, 7.172435126, 0.049838417728, -0.223528, 660.6004, 0, (0, -2, 0, 0)),
    ("2021-08-31", 154376.16, 21888, 7.053004386, 7.152668427, 0.068913525307, -1.446219, -2370.2615, 0, (-1, -13, -2, 0)),
    ("2021-09-01", 154376.16, 21888, 7.053004386, 7.135373792, 0.075960913670, -1.084366, 0, 0, (0, -10, 0, 0)),
    ("2021-09-02", 267927.06, 37506, 7.143578627, 7.130887703, 0.075862368117, 0.167289, 3397.0775, 0, (0, 1, 2, 0)),
    ("2021-09-03", 267927.06, 37506, 7.143578627, 7.126401613, 0.078324004728, 0.219307, 0, 0, (0, 1, 0, 0)),
    ("2021-09-04", 267927.06, 37506, 7.143578627, 7.120477325, 0.077641210156, 0.297539, 0, 0, (0, 2, 0, 0)),
    ("2021-09-05", -33888.27, -5548, 6.108195746, 6.985130177, 0.369071363905, -2.376057, 5744.3042, 770.0164, (-4, -21, 4, 2)),
    ("2021-09-06", 18236.80, 2147, 8.494084769, 7.162540001, 0.642039791099, 2.073929, 5122.5037, 101.9078, (9, 17, 4, 0)),
    ("2021-09-07", 25946.96, 3097, 8.378094931, 7.314640012, 0.769086362326, 1.382751, -359.2205, 0, (-1, 11, -1, 0)),
    ("2021-09-08", 25946.96, 3097, 8.378094931, 7.480276331, 0.854052117868, 1.051246, 0, 0, (0, 9, 0, 0)),
    ("2021-09-09", 25946.96, 3097, 8.378094931, 7.645912649, 0.882745453274, 0.829438, 0, 0, (0, 7, 0, 0)),
]
# Cost change of the first row, from its impact and quantity.
FIRST_DIFF = -737.1942 / 6346


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(dt.date.fromisoformat(d), v, float(q), m, ma, sd) for d, v, q, m, ma, sd, *_ in GOLDEN]
    df = spark.createDataFrame(
        rows, "day date, value double, qty double, map double, map_ma double, map_std double"
    )
    w = Window.orderBy("day")
    lagged = df.withColumn(
        "map_diff",
        F.coalesce(F.col("map") - F.lag("map").over(w), F.lit(FIRST_DIFF)),
    )
    z = zscore_zero_std("map", "map_ma", "map_std")
    out = lagged.withColumns({
        "map_z_score": z,
        "movement_impact": movement_impact(),
    }).withColumns({
        "band_excess": band_excess(),
        "z_clean": clamp("map_z_score"),
    })
    return {r["day"].isoformat(): r for r in out.collect()}


@pytest.mark.parametrize("g", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_scores(golden, g):
    d, _, _, _, _, _, z, impact, excess, bins = g
    r = golden[d]
    assert r["map_z_score"] == pytest.approx(z, abs=1e-6)
    assert r["movement_impact"] == pytest.approx(impact, abs=1e-3)
    assert r["band_excess"] == pytest.approx(excess, abs=1e-3)
    measures = ["map_diff", "z_clean", "movement_impact", "band_excess"]
    got = tuple(int(r[m] // HISTOGRAM_WIDTHS[m]) for m in measures)
    assert got == bins


def test_golden_rolling_mean(spark):
    rows = [("Site", "k", dt.date.fromisoformat(d), v, float(q), m, None) for d, v, q, m, *_ in GOLDEN]
    rolled = spark.createDataFrame(
        rows, "level string, series_key string, day date, value double, qty double, map double, asp double"
    )
    got = {r["day"].isoformat(): r["map_ma"] for r in score_levels(rolled).collect()}
    for d, _, _, _, ma, *_ in GOLDEN[7:]:
        assert got[d] == pytest.approx(ma, abs=1e-9)
