"""Put records in a random order and cut it into shards of equal row counts.

Two passes: a seeded hash scatters the records over buckets that fit a task's
memory, then each bucket is shuffled in memory (Fisher-Yates) and written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 16 << 20
#: Columns added on the way: a record's bucket, the place of the bucket's first record, and a random number.
BUCKET, FIRST, ORDER = ("shuffle bucket", "shuffle first", "shuffle order")


def _shuffled(shards: int, seed: int, rows: int):
    def run(table: pa.Table) -> pa.Table:
        bucket, first = table[BUCKET][0].as_py(), table[FIRST][0].as_py()
        # rows arrive in any order; sorting first makes a repeated task give the same result
        table = table.sort_by([(ORDER, "ascending"), ("doc_id", "ascending")])
        table = table.take(pa.array(np.random.default_rng([seed, bucket]).permutation(len(table))))
        place = first + np.arange(len(table))
        shard = -(-(place + 1) * shards // rows) - 1
        start = shard * rows // shards
        out = table.drop_columns([BUCKET, FIRST, ORDER])
        return out.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(place - start))

    return run


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 17) -> DataFrame:
    """Write `docs` to Parquet at `path` with `shard` (int) and `slot` (long) added; return what was written.

    Every row gets a place in one random order over all rows, and shard i is
    the i-th run of it: row counts differ by one at most, and slots run from 0
    without gaps.  The order depends on the seed and the records alone.  Rows
    that agree in doc_id and text share a bucket.  Columns named shard or slot
    are replaced; null texts and ids are kept.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    buckets = 1 + (total.bytes or 0) // BUCKET_BYTES + total.rows // 100_000
    dealt = docs.withColumn(ORDER, F.xxhash64(F.lit(seed), "doc_id", "text")).withColumn(BUCKET, F.pmod(F.col(ORDER), F.lit(buckets)))
    sizes = dealt.groupBy(BUCKET).agg(F.count("*").alias("held"))
    sizes = sizes.select(BUCKET, (F.sum("held").over(Window.orderBy(BUCKET)) - F.col("held")).alias(FIRST))
    schema = StructType([*docs.schema.fields, StructField("shard", IntegerType()), StructField("slot", LongType())])
    placed = dealt.join(sizes, BUCKET).groupBy(BUCKET).applyInArrow(_shuffled(shards, seed, total.rows), schema)
    placed.write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
