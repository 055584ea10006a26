"""Stored tables leave nothing behind but themselves."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from costlens.llm.storage import CLEANUP, stored, stored_by


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "shuffle_" in name}


def test_shuffle_files_go_when_the_table_is_stored(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP)
    numbers = stored(spark.range(1000).repartition(3, "id"), "numbers")
    ends = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(CLEANUP) == setting
    assert numbers.count() == 1000


def test_a_table_stored_by_its_key_is_joined_without_a_shuffle(spark):
    with stored_by(spark.range(100).selectExpr("id", "2 * id as twice"), "id", "numbers") as table:
        joined = table.join(table.selectExpr("id as other", "twice as same").hint("merge"), F.col("id") == F.col("other"))
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where("twice = same").count() == 100
    assert not [x for x in spark.catalog.listTables() if x.name.startswith("numbers_")]
