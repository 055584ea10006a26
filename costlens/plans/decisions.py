"""Decision jobs: validation and log append, current decisions, grids and record schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import config
from costlens.operators.followup import department_of
from costlens.plans import build
from costlens.sources import decisions
from costlens.sources.tables import Tables


def decision_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission, typed, with the first rule it breaks (NULL when valid)."""
    return decisions.validate_decisions(Tables(spark, data_dir).decisions())


def latest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviewer decision per reviewed stock row."""
    return build.current_decisions(Tables(spark, data_dir))


def decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decisions per org, resolution and adjustment."""
    return decisions.decision_outcomes(build.current_decisions(Tables(spark, data_dir)))


def decision_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours from stock day to decision."""
    return decisions.decision_latency_quantiles(build.decisions_log(Tables(spark, data_dir)))


def grid_export_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported review grid rows as (day, article, site, org) keys."""
    return decisions.decode_grid(Tables(spark, data_dir).grids())


def bulk_decision_stamp(
    spark: SparkSession,
    data_dir: str,
    resolution: str = config.BULK_RESOLUTION,
    adjustment: str = config.BULK_ADJUSTMENT,
    comment: str = config.BULK_COMMENT,
    at: dt.datetime = config.BULK_AT,
) -> DataFrame:
    """Decision records for exported grid rows, all carrying one decision and time."""
    decoded = decisions.decode_grid(Tables(spark, data_dir).grids())
    return decisions.stamp_decisions(decoded, resolution, adjustment, comment, at)


def decision_records(t: Tables) -> DataFrame:
    """JSON records bound for the decision log: submissions and bulk-stamped grid rows."""
    submitted = t.decisions()
    stamped = decisions.as_submitted(decisions.stamp_decisions(decisions.decode_grid(t.grids())))
    both = submitted.unionByName(stamped)
    keep_nulls = {"ignoreNullFields": "false"}
    return both.select(F.to_json(F.struct(*both.columns), keep_nulls).alias("record"))


def record_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names and types over every JSON decision record, with their load types."""
    return decisions.record_field_types(decision_records(Tables(spark, data_dir)))


def decision_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per org, article and day with two or more decided sites: sites whose current
    resolution or adjustment differs from the majority, and the resolution share.

    Sites of one article on one day usually share a cause; split answers point
    at reviews to align.
    """
    return decisions.decision_consistency(build.current_decisions(Tables(spark, data_dir)))


def review_turnaround_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per org and department: rows with a current decision and approximate median and
    90th percentile hours from stock day to that decision, to staff the review."""
    t = Tables(spark, data_dir)
    return decisions.turnaround_by_department(build.current_decisions(t), department_of(t.hierarchy()))
