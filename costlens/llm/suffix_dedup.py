"""Remove every long string that occurs more than once in a corpus, byte for byte.

Strings of `length` bytes can only be equal if the k-gram of least hash in them
is.  So a text is cut into *stretches*, runs of string starts that share that
k-gram, and stretches meet in shards by it.  Each shard holds every distinct
stretch once, with its number of copies, and finds repeated strings with a
suffix array.  A k-gram with more stretches than a shard may hold is spread over
several.  Each of those sends its distinct strings as sorted runs of digests, which
are merged by binary search; the shards then mark what others hold as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import stored
from costlens.llm.suffix_array import common_prefixes, suffix_array
from costlens.llm.text import StringHash, Texts, chunks

GRAM = 32
#: Bytes of distinct stretches in a shard, on average and (for one k-gram) at most.
SHARD_BYTES = 2 << 20
#: Digests of spread strings that are merged together, on average.
RUN_DIGESTS = 2_000_000

RUNS = "gram long, body long, first long, last long"
FOUND = pa.schema([*((name, pa.int64()) for name in ("gram", "body", "first", "last", "part", "range")), ("digests", pa.binary())])


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one k-gram of least hash: text, start, starts, k-gram hash, hash of all bytes."""
    size = np.diff(texts.at)
    span = length - GRAM + 1
    if not len(texts.data) or size.max() < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    hashed = StringHash(texts.data)
    at = np.arange(len(texts.data) - GRAM + 1)
    gram = hashed(at, at + GRAM)
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # ties go to the first
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(at) - span + 1], least[span - width : len(at) - width + 1])
    valid = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(texts.at[:-1], texts.at[1:]) if b - a >= length])
    place = (least[valid] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, (place[1:] != place[:-1]) | (valid[1:] != valid[:-1] + 1))
    first = np.flatnonzero(new)
    start, count = valid[first], np.diff(np.append(first, len(valid)))
    owner = np.searchsorted(texts.at, start, "right") - 1
    return owner, start - texts.at[owner], count, gram[place[first]].view(np.int64), hashed(start, start + count + length - 1).view(np.int64)


def _stretched(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                owner, *rest = stretches(texts, length)
                yield pa.RecordBatch.from_arrays([batch["doc"].slice(first, texts.n).take(pa.array(owner)), *map(pa.array, rest)], ["doc", "start", "starts", "gram", "body"])

    return run


def _edges(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and ends of the runs of marked positions."""
    edge = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _repeated(length: int, ranges: int):
    """Runs of repeated starts in each stretch of a shard.

    A shard of a spread k-gram also returns the digests of all starts, one row
    for each stretch, and those of its distinct strings, one sorted row for each
    of `ranges` ranges of digests.
    """

    def run(table: pa.Table) -> pa.Table:
        bodies = table["bytes"].combine_chunks().cast(pa.large_binary())
        at = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset : bodies.offset + len(bodies) + 1]
        data = np.frombuffer(bodies.buffers()[2], np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        order = suffix_array(data)
        owner = np.searchsorted(at, np.arange(len(data)), "right") - 1
        whole = np.arange(len(data)) + length <= at[owner + 1]
        # strings that agree in `length` bytes are neighbours and form one class
        kind = np.cumsum(common_prefixes(data, order, length) < length)
        copies = table["copies"].to_numpy()[owner[order]] * whole[order]
        often = np.bincount(kind, copies)[kind] > 1
        found = np.zeros(len(data), bool)
        found[order] = often & whole[order]
        first, last = _edges(found)  # a run ends before its stretch does, as the last starts there are no whole strings
        body = owner[first]
        shard = table["shard"][0].as_py()
        grams, names = table["gram"].to_numpy(), table["body"].to_numpy()
        out = [pa.table({"gram": grams[body], "body": names[body], "first": first - at[body], "last": last - at[body]})]
        if shard["of"] is not None:
            starts = np.flatnonzero(whole)
            digest = StringHash(data)(starts, starts + length).view(np.int64)
            cuts = np.searchsorted(starts, at)
            held = [digest[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            out.append(pa.table({"gram": grams, "body": names, "part": np.full(len(held), shard["part"]), "digests": pa.array(held, pa.binary())}))
            distinct = np.unique(digest)
            place = np.mod(distinct, ranges)
            by = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[by], np.arange(ranges + 1))
            used = np.flatnonzero(np.diff(cuts))
            held = [distinct[by[cuts[k] : cuts[k + 1]]].tobytes() for k in used]
            out.append(pa.table({"gram": np.full(len(held), shard["of"]), "part": np.full(len(held), shard["part"]), "range": used, "digests": pa.array(held, pa.binary())}))
        return pa.concat_tables([FOUND.empty_table(), *out], promote_options="default")

    return run


def _merged(table: pa.Table) -> pa.Table:
    """Sorted digests of one range from all shards: for each shard, those that others hold too."""
    runs = [np.frombuffer(x, np.int64) for x in table["digests"].to_pylist()]
    held = np.sort(np.concatenate(runs))
    again = np.unique(held[1:][held[1:] == held[:-1]])
    if not len(again):
        return table.slice(0, 0).select(["gram", "part", "digests"])
    shared = [x[again[np.minimum(np.searchsorted(again, x), len(again) - 1)] == x].tobytes() for x in runs]
    return table.select(["gram", "part"]).append_column("digests", pa.array(shared, pa.binary()))


def _marked(stretches: pa.Table, shared: pa.Table) -> pa.Table:
    """Runs of starts in the stretches of one shard whose digests other shards hold too."""
    again = np.unique(np.frombuffer(b"".join(shared["digests"].to_pylist()), np.int64))
    out: dict[str, list] = {"gram": [], "body": [], "first": [], "last": []}
    if len(again):
        for gram, body, held in zip(*(stretches[c].to_pylist() for c in ("gram", "body", "digests"))):
            digest = np.frombuffer(held, np.int64)
            first, last = _edges(again[np.minimum(np.searchsorted(again, digest), len(again) - 1)] == digest)
            out["gram"] += [gram] * len(first)
            out["body"] += [body] * len(first)
            out["first"] += first.tolist()
            out["last"] += last.tolist()
    return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["runs"]):
                data = (text or "").encode()
                spans: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"]) for r in runs.as_py() or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last + length - 1)
                    else:
                        spans.append([first, last + length - 1])
                bounds = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                out.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(spans), "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]))

    return run


def remove_repeats(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_removed, n_spans, kept (binary), kept_sha256.

    Removes every byte covered by a string of `length` bytes that also starts
    anywhere else, in any document or the same one; strings are judged on the
    input and never cross documents.  kept joins the bytes that remain and can
    end inside a character.  Null and short texts lose nothing; rows that repeat a
    document lose all that they share.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    every = stored(docs.mapInArrow(_stretched(length), "doc long, start long, starts long, gram long, body long"), "stretches")
    distinct = every.groupBy("gram", "body").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "starts")).alias("of"))
    totals = distinct.groupBy("gram").agg(F.sum("copies").alias("total"), F.sum(F.col("of.starts") + length - 1).alias("size")).where("total > 1")
    wanted = stored(distinct.join(totals, "gram").select("gram", "body", "copies", "of.*", F.ceil(F.col("size") / shard_bytes).alias("parts")), "repeated")
    sizes = wanted.agg(F.sum(F.col("starts") + length - 1).alias("bytes"), F.sum(F.when(F.col("parts") > 1, F.col("starts"))).alias("spread")).first()
    total, ranges = sizes.bytes or 0, 1 + (sizes.spread or 0) // RUN_DIGESTS

    asked = wanted.groupBy("doc").agg(F.collect_list(F.struct("gram", "body", "copies", "start", "starts", "parts")).alias("asked"))  # no more than a text has stretches
    texts = docs.join(asked.hint("merge"), "doc").dropDuplicates(["doc"]).select("text", F.explode("asked").alias("s")).select("s.*", F.substring(F.col("text").cast("binary"), F.col("s.start").cast("int") + 1, (F.col("s.starts") + length - 1).cast("int")).alias("bytes"))
    alone = F.struct(F.lit(None).cast("long").alias("of"), F.pmod(F.xxhash64("gram"), F.lit(1 + total // shard_bytes)).alias("part"))
    spread = F.struct(F.col("gram").alias("of"), F.pmod(F.xxhash64("body"), "parts").alias("part"))
    found = texts.withColumn("shard", F.when(F.col("parts") == 1, alone).otherwise(spread)).drop("start", "starts").groupBy("shard")
    found = stored(found.applyInArrow(_repeated(length, ranges), f"{RUNS}, part long, range long, digests binary"), "repeats")
    shared = found.where("range is not null").select("gram", "part", "range", "digests").groupBy("range").applyInArrow(_merged, "gram long, part long, digests binary")
    spread_out = found.where("range is null and digests is not null").select("gram", "body", "part", "digests")
    marked = spread_out.groupBy("gram", "part").cogroup(shared.groupBy("gram", "part")).applyInArrow(_marked, RUNS)
    repeats = found.where("digests is null").select("gram", "body", "first", "last").unionByName(marked)

    runs = every.join(repeats, ["gram", "body"]).groupBy("doc").agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("runs"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return docs.join(runs.hint("merge"), "doc", "left").select("doc_id", "text", "runs").mapInArrow(_cut(length), schema)
