"""Joins of many rows with one row per key, where some keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import stored

#: A key is hot if it holds more than one in so many rows; there are fewer hot keys than this.
HOT_SHARE = 1000


def looked_up(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Rows whose key `table` holds, with the columns of `table`; neither side has null keys.

    `table` has one row per key.  Its rows for hot keys, fewer than HOT_SHARE,
    are broadcast; all other keys are joined by merge, where none holds more
    than one in HOT_SHARE rows.  Both inputs are read several times.
    """
    counted = rows.groupBy(*on).agg(F.count("*").alias("held"))
    total = rows.count()
    hot = stored(table.join(F.broadcast(counted.where(F.col("held") * HOT_SHARE > total)), on, "left_semi"), "hot")
    rest = rows.join(F.broadcast(hot.select(*on)), on, "left_anti")
    return rows.join(F.broadcast(hot), on).unionByName(rest.join(table.hint("merge"), on))
