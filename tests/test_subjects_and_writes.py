"""Large values, repeated labels, partly named subjects, and what the write steps leave behind."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens import cli
from costlens.functions.columns import snap
from costlens.operators.dims import hierarchy_labels
from costlens.plans import inputs, investigate, review


def test_snap_keeps_values_of_any_size(spark):
    values = [2e10, 5e12, -3e11, 1.25, 0.1 + 0.2]
    found = [r[0] for r in spark.createDataFrame([(x,) for x in values], "x double").select(snap("x")).collect()]
    assert found == pytest.approx(values, rel=1e-12)
    assert found[-1] == 0.3
    std = spark.createDataFrame([(x,) for x in (2e10, 2.1e10, 2.3e10)], "x double").agg(F.stddev_samp(snap("x"))).first()[0]
    assert std == pytest.approx(np.std([2e10, 2.1e10, 2.3e10], ddof=1))


def test_one_label_row_per_article_and_org(spark):
    rows = [("1", "A", "Bakery", "x", None), ("1", "A", "Health", "a", "b"), ("1", "B", None, None, None)]
    labels = hierarchy_labels(spark.createDataFrame(rows, "Article string, SalesOrg string, DepartmentDescription string, CategoryDescription string, Sub_CategoryDescription string"))
    assert sorted(map(tuple, labels.collect())) == [("1", "A", "Health", "a", "b"), ("1", "B", "", "", "")]


@pytest.mark.parametrize("job", [investigate.site_breakdown, investigate.ranked_site_ends, investigate.signed_breadth, review.article_drilldown, review.net_impact_by_site])
def test_unknown_org_gives_no_rows(spark, small_dir, job):
    assert job(spark, small_dir, org="zzz").count() == 0


def test_unknown_site_gives_no_rows(spark, small_dir):
    assert investigate.series_history(spark, small_dir, site="zzz").count() == 0


def test_bad_bulk_decision_goes_to_quarantine(spark, tmp_path):
    key = (1, 0, dt.date(2026, 8, 1), "1", "2", "3", dt.datetime(2026, 8, 2))
    # made-up decisions: one valid, one with an unknown resolution and no comment
    from costlens import config

    rows = [(*key, config.BULK_RESOLUTION, config.BULK_ADJUSTMENT, "checked"), (*key, "nonsense", config.BULK_ADJUSTMENT, "")]
    stamped = spark.createDataFrame(rows, "export_id long, row_index int, soh_date date, article string, site string, salesorg_id string, posting_dt timestamp, resolution_description string, adjustment_description string, comment string")
    cli.write_result("bulk_decision_stamp", stamped, str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == 1 and "export_id" not in log.columns
    assert spark.read.parquet(str(tmp_path / "log_quarantine")).first()["reason"] == "bad_resolution"


def test_snapshot_upsert_keeps_old_keys(spark, small_dir, tmp_path):
    latest = inputs.snapshot_latest(spark, small_dir)
    out = str(tmp_path / "snapshot")
    cut = dt.date(2026, 7, 1)
    cli.write_result("snapshot_latest", latest.where(F.col(latest.columns[0]) < F.lit(cut)), out)
    cli.write_result("snapshot_latest", latest.where(F.col(latest.columns[0]) >= F.lit(cut)), out)
    assert spark.read.parquet(out).count() == latest.count()
