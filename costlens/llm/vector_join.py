"""Exact search for all pairs of vectors within a cosine threshold, and the groups they form.

On the unit sphere a cosine threshold is a distance.  Pivots divide the sphere
into cells of nearest vectors.  By the triangle inequality, a vector can only
reach a cell within that distance of the boundary between its own pivot and the
cell's, so it is copied to those cells and to no other.  Cells are then
compared independently, in blocks that fit a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.graph import components, forest
from costlens.llm.storage import stored

#: Vectors of a cell, on average, and the most pivots; the pivots go to every task.
CELL_ROWS, MOST_PIVOTS = 4096, 4096
#: Vectors on either side of one comparison task, on average.
TASK_ROWS = 8192


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """A matrix of the vectors in double precision, scaled to length one; short ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = np.asarray(vectors.value_lengths(), np.int64)
    values = vectors.flatten().to_numpy().astype(np.float64)
    out = np.zeros((len(vectors), width))
    first = np.cumsum(size) - size
    out[np.repeat(np.arange(len(size)), size), np.arange(len(values)) - np.repeat(first, size)] = values
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _celled(pivots: np.ndarray, reach: float):
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2048):
                batch = whole.slice(start, 2048)
                far = 2 - 2 * unit_rows(batch["vector"], pivots.shape[1]) @ pivots.T
                own = far.argmin(axis=1)
                near = far - far[np.arange(len(own)), own][:, None] <= 2 * apart[own] * reach + 1e-9
                near[np.arange(len(own)), own] = True
                cells = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32), pa.array(np.nonzero(near)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["copies"], batch["vector"], pa.array(own.astype(np.int32)), cells], ["vec_id", "copies", "vector", "own", "cells"])

    return run


def _compared(width: int, cosine: float):
    def run(table: pa.Table) -> pa.Table:
        here = table["here"].to_numpy()
        sides = [table.filter(pa.array(x)) for x in (here, ~here)]
        left, right = (x["vec_id"].to_numpy() for x in sides)
        copies = sides[1]["copies"].to_numpy()
        a, b = (unit_rows(x["vector"], width) for x in sides)
        links, tails, heads = np.zeros(len(left), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start in range(0, len(left), 512):
            x, y = np.nonzero(a[start : start + 512] @ b.T >= cosine)
            other = left[start + x] != right[y]
            x, y = start + x[other], y[other]
            links += np.bincount(x, copies[y], len(left)).astype(np.int64)
            tail, head = forest(left[x], right[y])  # enough for the groups, and never more than there are vectors
            tails.append(tail)
            heads.append(head)
        tail, head = forest(np.concatenate(tails), np.concatenate(heads))
        none = np.zeros(len(tail), np.int64)
        return pa.table({"a": np.concatenate([left, tail]), "b": np.concatenate([left, head]), "links": np.concatenate([links, none])})

    return run


def vector_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of `vectors`: vec_id, n_links, component_id, kept.

    `vectors` has vec_id and embedding.  Two rows link when the cosine of their
    embeddings, in double precision, is at least `cosine`.  n_links counts the
    rows linked to this one, component_id is the smallest vec_id reachable by
    links (its own included), and kept marks that row.  Embeddings that are
    null, empty, all zeros or hold null or non-finite components link with
    nothing.  Of embeddings of unequal length the shorter counts as ending in
    zeros.  Rows without a vec_id link with nothing, have no component and are kept.

    Rows with equal embeddings are compared once and counted as often as they occur.
    """
    sound = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.col("embedding")).alias("vector"))
    rows = stored(rows.withColumn("same", F.when(F.col("vector").isNotNull(), F.sha2(F.array_join(F.transform("vector", lambda x: x.cast("string")), ",").cast("binary"), 256))), "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "distinct")
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = size.width or 1
    chosen = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MOST_PIVOTS, 1 + size.n // CELL_ROWS)).select("vector").toArrow()
    pivots = unit_rows(chosen["vector"], width) if size.n else np.eye(1)

    reach = float(np.sqrt(2 - 2 * cosine))
    celled = stored(distinct.select("vec_id", "copies", "vector").mapInArrow(_celled(pivots, reach), f"vec_id long, copies long, vector {distinct.schema['vector'].dataType.simpleString()}, own int, cells array<int>"), "cells")
    own = celled.groupBy(F.col("own").alias("cell")).agg(F.count("*").alias("own_rows"))
    every = celled.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("all_rows"))
    parts = F.broadcast(own.join(every, "cell").select("cell", *(F.ceil(F.col(f"{x}_rows") / TASK_ROWS).cast("int").alias(x) for x in ("own", "all"))))  # a row for each pivot

    def dealt(cell, here: bool) -> DataFrame:
        """Rows of one side in their slice, copied to every slice of the other side."""
        side, other = ("own", "all") if here else ("all", "own")
        placed = celled.select("vec_id", "copies", "vector", cell.alias("cell")).join(parts, "cell")
        slice_, each = F.pmod(F.xxhash64("vec_id"), F.col(side)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return placed.select("vec_id", "copies", "vector", F.lit(here).alias("here"), "cell", slice_.alias(side), each.alias(other))

    both = dealt(F.col("own"), True).unionByName(dealt(F.explode("cells"), False))
    found = stored(both.groupBy("cell", "own", "all").applyInArrow(_compared(width, cosine), "a long, b long, links long"), "links")
    links = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(found.select("a", "b"))
    classes = distinct.select("same", "copies", F.col("vec_id").alias("first")).join(links, "first").join(groups, F.col("first") == groups.id, "left")
    classes = classes.select("same", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    out = rows.join(classes, "same", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
