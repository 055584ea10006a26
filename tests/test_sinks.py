"""Sinks: JSON records round trip exactly; oversize records are refused; the date spine."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from costlens.operators.prices import date_spine
from costlens.sources import sinks
from costlens.sources.tables import ddl, read_table


def test_json_records_round_trip(spark, small_dir):
    raw = read_table(spark, small_dir, "review_decisions")
    path = f"{tempfile.mkdtemp(prefix='costlens-json-')}/records"
    sinks.append_json_records(raw, path)
    sinks.append_json_records(raw, path)
    back = spark.read.schema(ddl("review_decisions")).json(path)
    assert back.exceptAll(raw.unionAll(raw)).count() == 0
    assert raw.unionAll(raw).exceptAll(back).count() == 0


def test_oversize_record_is_refused(spark):
    # Made-up record with a very long comment, for the size check.
    df = spark.createDataFrame([("x" * 200,)], "comment string")
    with pytest.raises(sinks.RecordTooLong):
        sinks.check_record_sizes(df, limit=100)
    sinks.check_record_sizes(df, limit=1000)


def test_date_spine_includes_both_ends(spark):
    days = [r["day"] for r in date_spine(spark, dt.date(2026, 2, 27), dt.date(2026, 3, 2)).collect()]
    assert days == [dt.date(2026, 2, 27), dt.date(2026, 2, 28), dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
