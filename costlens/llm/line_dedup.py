"""Drop lines that many documents repeat, keeping each in its last document.

Lines are compared by 128-bit hashes of their keys.  Documents are taken in
batches, last ids first.  The hashes of all earlier batches lie in sorted runs:
a batch merge-anti-joins them, what is left are lines that no later document
holds, and these become a run of their own.  When a level has `fanout` runs,
they are compacted into one run of the next level.  Everything is done by
built-in functions.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.lookup import looked_up
from costlens.llm.storage import scratch_path, stored

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["high", "low"]
#: Stands for a missing doc_id: before all others.
NO_ID = 1 - (1 << 63)


class SortedRuns:
    """Keys seen so far, each in one of several sorted runs, bucketed alike so that merge joins shuffle none of them."""

    def __init__(self, spark: SparkSession, fanout: int):
        self._spark, self._fanout = spark, fanout
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[DataFrame]] = [[]]
        self._tables: list[str] = []

    def _written(self, keys: DataFrame) -> DataFrame:
        name = f"sorted_run_{uuid.uuid4().hex}"
        out = keys.repartition(self._buckets, *KEY).write.bucketBy(self._buckets, *KEY).sortBy(*KEY)
        out.option("path", scratch_path(self._spark, "run")).saveAsTable(name)
        self._tables.append(name)
        return self._spark.table(name)

    def all(self) -> list[DataFrame]:
        return [run for level in self._levels for run in level]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """Rows of `keys` that no run holds."""
        return reduce(lambda left, run: left.join(run.hint("merge"), KEY, "left_anti"), self.all(), keys)

    def add(self, keys: DataFrame) -> None:
        """Add keys that no run holds as a run; compact each level that is full."""
        self._levels[0].append(self._written(keys))
        for number, level in enumerate(self._levels):
            if len(level) < self._fanout:
                break
            if number + 1 == len(self._levels):
                self._levels.append([])
            self._levels[number + 1].append(self._written(reduce(DataFrame.unionByName, level)))
            level.clear()

    def close(self) -> None:
        """Take the runs' tables out of the catalog; their files go with the session."""
        for name in self._tables:
            self._spark.sql(f"DROP TABLE {name}")


def line_key(line: Column) -> Column:
    """The line without blanks around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3, batches: int = 6, fanout: int = 3) -> DataFrame:
    """One row per row of `docs`: doc_id, n_lines (before), n_dropped, kept (the text that remains).

    Lines whose key has `least_chars` characters and stands in `least_docs`
    documents go, except in the largest doc_id that holds it, which keeps all
    its copies.  A null text is an empty one and has one empty line.  Rows that
    share a doc_id count as one document, as do all rows without one, which come
    before all others.  Other columns are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("body"), F.split(text, "\n").alias("lines"))
    every = docs.select("doc", "body", F.posexplode("lines").alias("place", "line")).withColumn("line", line_key(F.col("line")))
    every = stored(every.where(F.length("line") >= least_chars).select("doc", "body", "place", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")), "lines")
    common = every.groupBy(*KEY).agg(F.count_distinct("doc").alias("docs")).where(F.col("docs") >= least_docs).select(*KEY)
    repeated = stored(looked_up(every, stored(common, "common"), KEY), "repeated")

    bounds = repeated.agg(F.percentile_approx("doc", [k / batches for k in range(1, batches)])).first()[0] or []
    ends = [(1 << 63) - 1, *sorted(set(bounds), reverse=True), NO_ID - 1]
    runs = SortedRuns(spark, fanout)
    for high, low in zip(ends, ends[1:]):
        batch = repeated.where((F.col("doc") > low) & (F.col("doc") <= high))
        runs.add(runs.unseen(batch.groupBy(*KEY).agg(F.max("doc").alias("last"))))
    last = stored(reduce(DataFrame.unionByName, runs.all()), "last")
    runs.close()

    gone = looked_up(repeated, last, KEY).where("doc < last").groupBy("doc", "body").agg(F.collect_set("place").alias("gone"))  # no more than a text has lines
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda k: F.get("lines", k))
    found = docs.join(gone.hint("merge"), ["doc", "body"], "left")
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(left)
    return found.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("kept"))
