"""Reviewer decisions: validation, current decision, exported grids and JSON records.

Submissions arrive as strings.  They are validated (first failing rule is the
reason), typed, and appended to the decision log; the current decision of a
reviewed row is the latest valid one.  Exported review grids are decoded into
decision keys so that a reviewer can decide many rows at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import config

DECISION_KEY = ["soh_date", "article", "site", "salesorg_id"]
DECISION_COLUMNS = DECISION_KEY + [
    "posting_dt", "resolution_description", "adjustment_description", "comment",
]
LOG_SCHEMA = (
    "soh_date date, article string, site string, salesorg_id string, posting_dt timestamp, "
    "resolution_description string, adjustment_description string, comment string"
)

ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
US_DAY = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"


def one_of(c: str, values: Sequence[str]) -> Column:
    """Exact membership; NULL is not a member."""
    return F.coalesce(F.col(c).isin(*values), F.lit(False))


def parse_day(c: str) -> Column:
    """'YYYY-MM-DD' or 'M/D/YYYY' to a date; anything else (or an impossible date) is NULL."""
    s = F.col(c)
    return (
        F.when(s.rlike(ISO_DAY), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(US_DAY), F.try_to_date(s, "M/d/yyyy"))
    )


def parse_utc_time(c: str) -> Column:
    """An ISO-8601 time to a timestamp; a time without zone is read as UTC."""
    s = F.col(c)
    zoned = F.when(s.rlike(HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_TIME), F.try_to_timestamp(F.regexp_replace(zoned, " ", "T")))


def validate_decisions(
    raw: DataFrame,
    resolutions: Sequence[str] = config.RESOLUTIONS,
    adjustments: Sequence[str] = config.ADJUSTMENTS,
) -> DataFrame:
    """Type every submission and give the first rule it breaks (NULL when valid).

    Rules in order: bad_resolution, bad_adjustment, empty_comment (NULL or
    ''; blanks pass), bad_date (day or posting time unreadable).  Matching is
    exact.  Repeated submissions stay repeated.
    """
    typed = raw.withColumns({
        "_day": parse_day("soh_date"),
        "_at": parse_utc_time("posting_dt"),
    })
    reason = (
        F.when(~one_of("resolution_description", resolutions), F.lit("bad_resolution"))
        .when(~one_of("adjustment_description", adjustments), F.lit("bad_adjustment"))
        .when(F.coalesce(F.col("comment"), F.lit("")) == "", F.lit("empty_comment"))
        .when(F.col("_day").isNull() | F.col("_at").isNull(), F.lit("bad_date"))
    )
    return typed.select(
        F.col("_day").alias("soh_date"),
        "article",
        "site",
        "salesorg_id",
        F.col("_at").alias("posting_dt"),
        "resolution_description",
        "adjustment_description",
        "comment",
        reason.alias("reason"),
    )


def valid_decisions(validated: DataFrame) -> DataFrame:
    """Valid rows of :func:`validate_decisions`, in log layout."""
    return validated.filter(F.col("reason").isNull()).select(*DECISION_COLUMNS)


def latest_decisions(log: DataFrame) -> DataFrame:
    """Current decision per reviewed row: the latest posting wins.

    Ties at the same time go to the greatest (resolution, adjustment,
    comment), so the answer is deterministic.  ``decisions`` counts every
    valid submission for the key, repeats included.
    """
    winner = F.max(F.struct(
        "posting_dt", "resolution_description", "adjustment_description", "comment"
    )).alias("w")
    return log.groupBy(*DECISION_KEY).agg(winner, F.count(F.lit(1)).alias("decisions")).select(
        *DECISION_KEY,
        "w.posting_dt",
        "w.resolution_description",
        "w.adjustment_description",
        "w.comment",
        "decisions",
    )


def decision_outcomes(latest: DataFrame) -> DataFrame:
    """Current decisions per org, resolution and adjustment."""
    return latest.groupBy("salesorg_id", "resolution_description", "adjustment_description").agg(
        F.count(F.lit(1)).alias("decided_rows"),
        F.count_distinct("article").alias("articles"),
        F.count_distinct("site").alias("sites"),
        F.max("posting_dt").alias("last_posting"),
    )


def answered(c: str, value: str) -> Column:
    """Number of rows whose column `c` equals `value`."""
    return F.sum(F.when(F.col(c) == value, 1).otherwise(0))


def decision_consistency(latest: DataFrame) -> DataFrame:
    """Per org, article and day with at least two decided sites: how many sites differ
    from the majority answer.

    Current decisions of one article on one day usually share a cause, so a
    split answer points at inconsistent review.  The count of sites outside the
    majority is the group size minus the largest answer count, so ties need
    no rule: with two answers it is the smaller count.
    """
    per_group = latest.groupBy(
        F.col("salesorg_id").alias("org"), "article", F.col("soh_date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("sites"),
        *[answered("resolution_description", r).alias(f"_r{i}")
          for i, r in enumerate(config.RESOLUTIONS)],
        *[answered("adjustment_description", a).alias(f"_a{i}")
          for i, a in enumerate(config.ADJUSTMENTS)],
    ).filter(F.col("sites") >= 2)
    resolution_majority = F.greatest(*[F.col(f"_r{i}") for i in range(len(config.RESOLUTIONS))])
    adjustment_majority = F.greatest(*[F.col(f"_a{i}") for i in range(len(config.ADJUSTMENTS))])
    return per_group.select(
        "org", "article", "day", "sites",
        (F.col("sites") - resolution_majority).alias("resolution_disagreeing"),
        (F.col("sites") - adjustment_majority).alias("adjustment_disagreeing"),
        ((F.col("sites") - resolution_majority) / F.col("sites")).alias("disagreement_share"),
    )


def decision_hours() -> Column:
    """Hours from the start (UTC midnight) of the stock day to the decision's posting time."""
    micros = F.unix_micros("posting_dt") - F.unix_date("soh_date").cast("long") * 86_400_000_000
    return micros.cast("double") / 3_600_000_000.0


def decision_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours from stock day to decision, per org."""
    q = F.percentile_approx(decision_hours(), [0.5, 0.9], accuracy)
    return log.groupBy("salesorg_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "salesorg_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def record_too_long(df: DataFrame, limit: int = config.MAX_RECORD_CHARS) -> Column:
    """True for rows whose JSON record is longer than `limit` characters."""
    return F.length(F.to_json(F.struct(*df.columns))) > limit


# Exported grid cells: NULL is written as one of these strings.
GRID_NULLS = ("null", "%null%")
GRID_DESCRIPTORS = "array<struct<`$0`: struct<`$1`: string, `$0`: string, `$2`: int>>>"
GRID_ROWS = "array<array<struct<value: string>>>"


def decode_grid(exports: DataFrame, keep: Sequence[str] = tuple(DECISION_KEY)) -> DataFrame:
    """One row per exported grid row with the cells of the `keep` columns.

    A cell belongs to the descriptor whose position equals its index.  Null
    markers and columns the export lacks give NULL.  ``soh_date`` is parsed as
    a 'YYYY-MM-DD' date.
    """
    descs = F.from_json(F.col("columns"), GRID_DESCRIPTORS)
    positions = {
        c: F.try_element_at(
            F.transform(F.filter(descs, lambda d: d["$0"]["$1"] == c), lambda d: d["$0"]["$2"]),
            F.lit(1),
        )
        for c in keep
    }
    per_export = exports.select(
        "export_id",
        F.from_json(F.col("rows"), GRID_ROWS).alias("_rows"),
        *[p.alias(f"_pos_{c}") for c, p in positions.items()],
    )
    rows = per_export.select(
        "export_id",
        *[f"_pos_{c}" for c in keep],
        F.posexplode("_rows").alias("row_index", "_cells"),
    )

    def cell(c: str) -> Column:
        v = F.try_element_at(F.col("_cells"), F.col(f"_pos_{c}") + 1)["value"]
        return F.when(~v.isin(*GRID_NULLS), v)

    out = [F.col("export_id"), F.col("row_index").cast("int").alias("row_index")]
    for c in keep:
        v = cell(c)
        if c == "soh_date":
            v = F.try_to_date(v, "yyyy-MM-dd")
        out.append(v.alias(c))
    return rows.select(*out)


def stamp_decisions(
    decoded: DataFrame,
    resolution: str = config.BULK_RESOLUTION,
    adjustment: str = config.BULK_ADJUSTMENT,
    comment: str = config.BULK_COMMENT,
    at: dt.datetime = config.BULK_AT,
) -> DataFrame:
    """Decision records for decoded grid rows that carry a full key."""
    full = F.lit(True)
    for c in DECISION_KEY:
        full = full & F.col(c).isNotNull()
    return decoded.filter(full).select(
        "export_id",
        "row_index",
        *DECISION_KEY,
        F.lit(at).cast("timestamp").alias("posting_dt"),
        F.lit(resolution).alias("resolution_description"),
        F.lit(adjustment).alias("adjustment_description"),
        F.lit(comment).alias("comment"),
    )


def record_field_types(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Field names and types over every JSON record of a column.

    Each record is parsed as a variant and exploded into (field, value); the
    types of a field are merged over all records.  ``load_type`` is the type
    the log table takes: numbers load as double, strings as string, booleans
    as boolean; a field that is NULL everywhere loads as string.
    """
    parsed = records.select(F.try_parse_json(F.col(record_col)).alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    spark = records.sparkSession
    fields = parsed.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer())).select(
        F.col("key").alias("field"), "value"
    )
    is_null = F.col("value").isNull() | F.is_variant_null(F.col("value"))
    merged = fields.groupBy("field").agg(
        F.schema_of_variant_agg(F.when(~is_null, F.col("value"))).alias("variant_type"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(is_null, 1).otherwise(0)).cast("long").alias("null_records"),
    )
    vt = F.upper(F.col("variant_type"))
    load = (
        F.when(vt.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
               | vt.startswith("DECIMAL"), F.lit("double"))
        .when(vt == "BOOLEAN", F.lit("boolean"))
        .when(vt.isin("STRING", "VOID"), F.lit("string"))
        .otherwise(F.lit("unsupported"))
    )
    return merged.withColumn("load_type", load).select(
        "field", "variant_type", "load_type", "records", "null_records"
    )


def turnaround_by_department(
    current: DataFrame, departments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per org and department: rows with a current decision and approximate median and
    90th percentile hours from stock day to that decision.

    `departments` holds one (article, org, department) row per article and org.
    Quantiles are mergeable sketches (``percentile_approx``), so a large
    department is summarised per task before the shuffle.
    """
    labelled = current.join(
        departments.withColumnRenamed("org", "salesorg_id"), ["article", "salesorg_id"], "left"
    ).withColumn("department", F.coalesce(F.col("department"), F.lit("")))
    q = F.percentile_approx(decision_hours(), [0.5, 0.9], accuracy)
    return labelled.groupBy(F.col("salesorg_id").alias("org"), "department").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("org", "department", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def as_submitted(stamped: DataFrame) -> DataFrame:
    """Stamped decisions in the form of a reviewer's submission: the log's columns, all strings."""
    return stamped.select(
        F.date_format("soh_date", "yyyy-MM-dd").alias("soh_date"),
        "article", "site", "salesorg_id",
        F.date_format("posting_dt", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("posting_dt"),
        "resolution_description", "adjustment_description", "comment",
    )
