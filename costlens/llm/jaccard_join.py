"""Join documents whose sets of word n-grams are nearly equal, and group what is linked.

A *global order* is a seeded permutation of all n-grams.  Documents with a
Jaccard similarity s start with the same n-gram under a given order with
probability s.  Candidates must share that prefix under `ORDERS` different
orders at once (the filters intersect); enough independent sets of orders are
tried that a pair at the threshold is missed with a probability below `MISS`.
Candidates are then verified on their whole n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.graph import components
from costlens.llm.storage import stored
from costlens.llm.text import Texts, chunks, mixed, windows

ORDERS = 3
MISS = 1e-10
#: N-grams held by one verification task, about 8 bytes each.
TASK_NGRAMS = 1_000_000


def attempts(percent: int) -> int:
    """Sets of orders needed for a pair of that similarity to be missed less often than `MISS`."""
    return math.ceil(math.log(MISS) / math.log(1 - min(percent / 100, 0.999) ** ORDERS))


def ngram_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and each text's bounds in them."""
    words = texts.lowered().words()
    grams, at = windows(words, words.hashes(), width, whole=True)
    owner = np.repeat(np.arange(texts.n), np.diff(at))
    order = np.argsort(grams)
    order = order[np.argsort(owner[order], kind="stable")]
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(texts.n + 1))


def set_ids(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set, equal for equal sets; 0 for an empty one."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams, 7), dtype=np.uint64)])
    size = np.diff(at)
    return np.where(size > 0, mixed(total[at[1:]] - total[at[:-1]] + size.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _prefixes(width: int, tries: int):
    factors = mixed(np.arange(ORDERS * tries, dtype=np.uint64), 11) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                grams, at = ngram_sets(texts, width)
                held = np.flatnonzero(np.diff(at) > 0)
                keys = np.zeros((len(held), tries), np.uint64)
                if len(held):
                    for k in range(tries):
                        for factor in factors[k * ORDERS : (k + 1) * ORDERS]:
                            keys[:, k] = keys[:, k] * np.uint64(31) + np.minimum.reduceat(grams * factor, at[held])
                        keys[:, k] = mixed(keys[:, k], k)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((np.diff(at) > 0) * tries)]).astype(np.int32)), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, texts.n), pa.array(np.diff(at).astype(np.int64)), pa.array(set_ids(grams, at)), lists],
                    ["doc_id", "n_shingles", "set_id", "keys"],
                )

    return run


def linked(grams: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it reaches by links.

    Walks the links breadth first over an inverted index.  A set that has been
    reached leaves the pool, so a group of near copies costs about one look-up
    for each member, not one for each pair.
    """
    n, size = len(at) - 1, np.diff(at)
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(grams, kind="stable")
    run = np.ones(len(grams), bool)
    run[1:] = grams[order][1:] != grams[order][:-1]
    token = np.empty(len(grams), np.int64)
    token[order] = np.cumsum(run) - 1
    start = np.append(np.flatnonzero(run), len(grams))
    posting = owner[order]
    root, waiting = np.arange(n), np.ones(n, bool)
    for seed in range(n):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue = [seed]
        while queue and waiting.any():
            one = queue.pop()
            own = token[at[one] : at[one + 1]]
            low, count = start[own], start[own + 1] - start[own]
            low, count = low[count > 1], count[count > 1]
            if not len(low):
                continue
            shared = np.bincount(posting[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)], minlength=n)
            near = np.flatnonzero(waiting & (shared > 0) & (100 * shared >= percent * (size + size[one] - shared)))
            waiting[near] = False
            root[near] = seed
            queue.extend(near.tolist())
    return root


def _verified(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("set_id", "ascending")])
        wanted, block = table["set_id"].to_numpy(), table["block"].to_numpy()
        sets = []
        for _, texts in chunks(table["text"]):
            grams, at = ngram_sets(texts, width)
            sets += [(i, grams[a:b]) for i, a, b in zip(set_ids(grams, at), at[:-1], at[1:])]
        a, b = [], []
        bounds = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
        for low, high in zip(bounds[:-1], bounds[1:]):
            # a repeated doc_id can bring another text than the one asked for
            own = [k for k in range(low, high) if sets[k][0] == wanted[k] and (k == low or wanted[k] != wanted[k - 1] or sets[k - 1][0] != wanted[k])]
            if len(own) > 1:
                at = np.concatenate([[0], np.cumsum([len(sets[k][1]) for k in own])])
                root = linked(np.concatenate([sets[k][1] for k in own]), at, percent)
                moved = np.flatnonzero(root != np.arange(len(own)))
                a.append(wanted[own][moved])
                b.append(wanted[own][root[moved]])
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return run


def jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id.

    Texts are lower-cased (A-Z) and cut into words; a text of fewer than
    `width` words has one n-gram, a text without words (or a null one) none
    and no links.  Two documents link when their sets' intersection is at
    least `percent` per cent of their union.  component_id is the smallest
    doc_id reachable by links, the document's own included.  Rows without a
    doc_id link with nothing and have no component.  Rows that repeat a doc_id
    stand for themselves.  Other columns of `docs` are not read.

    Documents with equal sets are one vertex throughout.  Candidates are joined
    into blocks by edges to one member of each prefix group, never as pairs;
    each text travels to its block once.  A block beyond one task's memory is
    cut into slices, and every two slices are compared in a task of their own.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInArrow(_prefixes(width, attempts(percent)), "doc_id long, n_shingles long, set_id long, keys array<long>"), "sets")
    held = sets.where("n_shingles > 0 and doc_id is not null")
    classes = stored(held.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("keys").alias("keys")), "classes")
    prefixes = classes.select("set_id", F.explode("keys").alias("key"))
    leaders = prefixes.groupBy("key").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    near = prefixes.join(leaders, "key").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    blocks = components(near)
    blocks = blocks.unionByName(blocks.select(F.col("component").alias("id"), "component").distinct())
    members = stored(blocks.join(classes, blocks.id == classes.set_id).select("set_id", "doc_id", "n_shingles", F.col("component").alias("block")), "members")

    parts = members.groupBy("block").agg(F.sum("n_shingles").alias("total")).withColumn("parts", F.ceil(F.col("total") / (TASK_NGRAMS // 2)))
    tasks = 1 + (parts.agg(F.sum("total")).first()[0] or 0) // (TASK_NGRAMS // 2)
    part = F.pmod(F.xxhash64("set_id"), "parts")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = members.join(parts, "block").withColumn("part", part).withColumn("other", other)
    alone = F.struct(F.lit(None).cast("long").alias("of"), F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("i"), F.lit(0).cast("long").alias("j"))
    several = F.struct(F.col("block").alias("of"), F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    members = members.select("set_id", "doc_id", "block", F.when(F.col("parts") == 1, alone).otherwise(several).alias("task"))
    edges = members.hint("merge").join(docs, "doc_id").select("task", "block", "set_id", "text").groupBy("task").applyInArrow(_verified(width, percent), "a long, b long")

    found = components(stored(edges, "edges"))  # stored, so that no task needs two Python workers
    found = found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
    groups = classes.join(found, classes.set_id == found.id, "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(lowest, "component").select("set_id", "component_id")
    key = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_id"))
    return (
        sets.withColumn("key", key)
        .join(groups.withColumnRenamed("set_id", "key"), "key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group that `jaccard_join` links, the one of smallest doc_id.

    Rows without a doc_id stay.  Of rows that repeat a kept doc_id, each
    distinct text stays once.
    """
    groups = jaccard_join(docs, width, percent)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("__rows"))
    found = docs.join(kept.hint("merge"), "doc_id")
    single, several = found.where("__rows = 1"), found.where("__rows > 1").dropDuplicates(["doc_id", "text"])
    return single.unionByName(several).select(docs.columns).unionByName(docs.where("doc_id is null"))
