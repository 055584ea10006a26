"""Find passages that near-repeat between documents, wherever they start and end.

Under one hash of word shingles, all passages of a text with the same least
shingle form a *compact window* around it: any start down to its left bound,
any end up to its right bound.  A Cartesian tree over the hashes yields these
windows, about 2n / t of them for passages of t or more of n shingles.  Texts
whose windows share least shingles under two hashes, each inside the other's
window, are candidates; their shingles are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.graph import components
from costlens.llm.storage import stored, stored_by, stored_meanwhile
from costlens.llm.text import chunks, mixed, windows

SHINGLE = 5
#: Hashes of each shingle.  Passages of similarity 0.8 agree under each with that chance and must
#: agree under two, so fewer than one pair in 10,000 is missed.
HASHES = 8
#: Texts of a group that all meet each other.
FEW = 16
#: Counters that order shingles by frequency, and rare shingles that texts with a common phrase must share.
SLOTS, AGREED = 1 << 18, 4
#: Runs in which pairs are compared; the shingles of only one lie in shuffle files at a time.
RUNS = 4


def compact_windows(values: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, left bound, centre and right bound (inclusive) of windows that hold `least` or more values.

    Only a value that is the smallest of some `least` successive ones can be
    the root of a large enough subtree, so the tree is built from those alone.
    """
    none = np.zeros(0, np.int64)
    size = np.diff(at)
    if not len(values) or size.max() < least:
        return none, none, none, none
    low = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    held, width = low, 1
    while 2 * width <= least:
        held = np.minimum(held[:-width], held[width:])
        width *= 2
    held = np.minimum(held[: len(low) - least + 1], held[least - width :][: len(low) - least + 1])
    start = np.arange(len(held))
    owner = np.searchsorted(at, start, "right") - 1
    root = np.unique((held[start + least <= at[owner + 1]] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    owner = np.searchsorted(at, root, "right") - 1
    left, right = at[owner].copy(), at[owner + 1] - 1
    stack: list[int] = []
    texts, places, ranks = owner.tolist(), root.tolist(), low[root].tolist()
    for k in range(len(places)):
        while stack and (texts[stack[-1]] != texts[k] or ranks[stack[-1]] > ranks[k]):
            top = stack.pop()
            if texts[top] == texts[k]:
                right[top] = places[k] - 1
        if stack:
            left[k] = places[stack[-1]] + 1
        stack.append(k)
    wide = right - left + 1 >= least
    first = at[owner[wide]]
    return owner[wide], left[wide] - first, root[wide] - first, right[wide] - first


def _windowed(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)  # copies of a text have the same windows; a task gives them once
        for batch in batches:
            docs, place = np.unique(batch["doc"].to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort(place[~np.isin(docs, seen)])))
            seen = np.union1d(seen, docs)
            for first, texts in chunks(batch["text"]):
                words = texts.lowered().words()
                grams, at = windows(words, words.hashes(), SHINGLE)
                for k in range(HASHES):
                    values = mixed(grams, k + 1)
                    owner, left, centre, right = compact_windows(values, at, least)
                    if not len(owner):
                        continue
                    key = (mixed(values[at[owner] + centre], 99) & ~np.uint64(HASHES - 1) | np.uint64(k)).view(np.int64)  # its last bits name the hash
                    order = np.lexsort((key, owner))  # a shingle that a text repeats has one window over all its places
                    key, owner, left, centre, right = (x[order] for x in (key, owner, left, centre, right))
                    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])]))
                    bounds = [np.minimum.reduceat(left, new), np.minimum.reduceat(centre, new), np.maximum.reduceat(centre, new), np.maximum.reduceat(right, new)]
                    left, centre, last, right = bounds
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[new]), batch["doc"].slice(first, texts.n).take(pa.array(owner[new])), pa.array(left << 32 | right), pa.array(centre << 32 | last)],
                        ["key", "doc", "bounds", "places"],
                    )

    return run


def _neighboured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with the least shingles that a passage in them can have under other hashes, if there are any."""
    for batch in batches:
        found = batch["found"].flatten()
        text = np.repeat(np.arange(len(batch)), batch["found"].value_lengths().to_numpy())
        key, bounds, places = (found.field(x).to_numpy() for x in ("key", "bounds", "places"))
        kind, low = key & (HASHES - 1), (1 << 32) - 1
        left, right, first, last = bounds >> 32, bounds & low, places >> 32, places & low
        order = np.lexsort((key, first, text))
        same = np.concatenate([[False], (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])])[: len(order)]
        text, key, kind, left, first, last, right = (x[order[~same]] for x in (text, key, kind, left, first, last, right))
        short, one, two = (key >> 32).astype(np.int32), [], []
        for low in range(0, len(key), 256):
            i = np.arange(low, min(low + 256, len(key)))
            j = np.arange(np.searchsorted(text, text[i[0]]), np.searchsorted(text, text[i[-1]], "right"))
            if text[i[0]] == text[i[-1]]:
                j = j[(left[j] <= last[i].max()) & (right[j] >= first[i].min()) & (first[j] <= right[i].max()) & (last[j] >= left[i].min())]
            k = i[:, None]
            met = (text[k] == text[j]) & (kind[k] != kind[j]) & (first[j] <= right[k]) & (last[j] >= left[k]) & (first[k] <= right[j]) & (last[k] >= left[j])
            a, b = np.nonzero(met)
            one.append(i[a])
            two.append(j[b])
        one, two = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (one, two))
        held, at = np.unique(one, return_index=True)
        near = pa.ListArray.from_arrays(pa.array(np.append(at, len(one)).astype(np.int32)), pa.array(short[two]))
        yield pa.RecordBatch.from_arrays([pa.array(key[held]), batch["doc"].take(pa.array(text[held])), pa.array(first[held].astype(np.int32)), pa.array(last[held].astype(np.int32)), near], ["key", "doc", "first", "last", "near"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch["text"]):
            words = texts.lowered().words()
            grams, at = windows(words, words.hashes(), SHINGLE)
            short = (grams >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc"].slice(first, texts.n), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(short))], ["doc", "grams"])


def dense_run(hit: np.ndarray, share: float, least: int) -> tuple[int, int] | None:
    """The longest run of `least` or more with that share of hits, without misses at its ends where it stays long enough."""
    if len(hit) < least:
        return None
    if hit.all():
        return 0, len(hit)
    total = np.concatenate([[0.0], np.cumsum(np.where(hit, 1 - share, -share))])
    start = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-9)  # the first from which hits prevail
    end = int(np.argmax(np.arange(len(total)) - start))
    first, last = int(start[end]), end
    if last - first < least:
        return None
    held = first + np.flatnonzero(hit[first:last])
    first = min(int(held[0]), last - least)
    return first, max(int(held[-1]) + 1, first + least)


def _among(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Which of a are in b; both hold numbers below n."""
    held = np.zeros(n, bool)
    held[b] = True
    return held[a]


def _matched(a: np.ndarray, b: np.ndarray, n: int, least: int, similarity: float, share: float) -> tuple[int, int, int, int, float] | None:
    """A run of a and one of b that are similar enough; each run of b is tried, as some only repeat a few shingles of a."""
    todo = [(0, len(b))]
    while todo:
        low, high = todo.pop()
        if high - low < least:
            continue
        run = dense_run(_among(b[low:high], a, n), share, least)
        if run is None:
            continue
        first, last = low + run[0], low + run[1]
        todo += [(low, first), (last, high)]
        start, end = 0, len(a)
        while True:  # each side is cut to what the other holds, until both stay
            one = dense_run(_among(a[start:end], b[first:last], n), share, least)
            two = one and dense_run(_among(b[first:last], a[start + one[0] : start + one[1]], n), share, least)
            if not two:
                break
            same = one == (0, end - start) and two == (0, last - first)
            start, end, first, last = start + one[0], start + one[1], first + two[0], first + two[1]
            if same:
                ours, theirs = np.zeros(n, bool), np.zeros(n, bool)
                ours[a[start:end]] = theirs[b[first:last]] = True
                score = np.count_nonzero(ours & theirs) / np.count_nonzero(ours | theirs)
                if score >= similarity:
                    return start, end, first, last, score
                break
    return None


def shared_passages(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Runs of a and b (start, end, start, end) of `least` or more whose sets have at least that Jaccard similarity."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, n = place[: len(a)], place[len(a) :], len(values)  # small numbers are looked up, not searched
    found, todo = [], [(0, len(a))]
    share = 2 * similarity / (1 + similarity)  # of hits on both sides, for that similarity
    while todo:
        low, high = todo.pop()
        if high - low < least:
            continue
        run = dense_run(_among(a[low:high], b, n), share, least)
        if run is None:
            continue
        start, end = low + run[0], low + run[1]
        match = _matched(a[start:end], b, n, least, similarity, share)
        if match:
            found.append((start + match[0], start + match[1], *match[2:]))
            start, end = found[-1][:2]
        todo += [(low, start), (end, high)]
    return found


def _verified(least: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, other, one, two in zip(batch["doc"].to_pylist(), batch["other"].to_pylist(), batch["grams"], batch["other_grams"]):
                for a, b, c, d, score in shared_passages(one.values.to_numpy(), two.values.to_numpy(), least, similarity):
                    out.append({"doc": doc, "start": a, "words": b - a + SHINGLE - 1, "other": other, "other_start": c, "other_words": d - c + SHINGLE - 1, "similarity": score})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("words", pa.int64()), ("other", pa.int64()), ("other_start", pa.int64()), ("other_words", pa.int64()), ("similarity", pa.float64())]))

    return run


def _around(batch: pa.RecordBatch, least: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each text with the distinct shingles that passages of `least` around its places can hold."""
    for doc, grams, places in zip(batch["doc"].to_pylist(), batch["grams"], batch["places"].to_pylist()):
        grams = grams.values.to_numpy()
        yield doc, [np.unique(grams[max(0, x["first"] - least + 1) : x["last"] + least]) for x in places]


def _frequencies(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, sets in _around(batch, least):
                total += 0 if not sets else np.bincount(np.unique(np.concatenate(sets)) % SLOTS, minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "texts"])

    return run


def _rarest(least: int, common: int, often: np.ndarray):
    """The rarest shingles around each place: sets that agree in `common` shingles agree in AGREED of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, waits, out = [], [], []
            for (doc, sets), late in zip(_around(batch, least), batch["waits"].to_pylist()):
                held = [x[np.argsort(often[x % SLOTS], kind="stable")][: len(x) - common + AGREED] for x in sets if len(x) >= common]
                if held:
                    out.append(np.unique(np.concatenate(held)))
                    docs.append(np.full(len(out[-1]), doc))
                    waits.append(np.full(len(out[-1]), late))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(docs)), pa.array(np.concatenate(waits)), pa.array(np.concatenate(out))], ["doc", "waits", "gram"])

    return run


def _compared(members: DataFrame, grams: DataFrame, least: int, similarity: float) -> DataFrame:
    """Passages shared by texts of `members`, which link all texts of a key that can be linked.

    All first meet the smallest text of their key, its lead; in small groups
    those that share no passage with it there then meet all others, whatever
    they share with texts of other keys.  In large groups most of those share a
    phrase too short to be a passage, so they meet others by the rare shingles
    around it.
    """
    passages = "doc long, start long, words long, other long, other_start long, other_words long, similarity double"

    def verified(pairs: DataFrame) -> DataFrame:
        found, others = [], grams.select(F.col("doc").alias("other"), F.col("grams").alias("other_grams"))
        for run in range(RUNS):
            own = F.pmod("doc", F.lit(RUNS)) == run
            sides = pairs.where(own).join(grams.where(own).hint("merge"), "doc").join(others.hint("merge"), "other")
            found.append(stored(sides.select("doc", "other", "grams", "other_grams").mapInArrow(_verified(least, similarity), passages), "passages"))
        return reduce(DataFrame.unionByName, found)

    def meeting(waiting: DataFrame, asked: DataFrame) -> DataFrame:
        asked = asked.select("key", F.col("doc").alias("other"), F.col("near").alias("other_near"))
        pairs = waiting.join(asked.hint("merge"), "key").where((F.col("doc") != F.col("other")) & F.arrays_overlap("near", "other_near"))
        return pairs.select(F.greatest("doc", "other").alias("doc"), F.least("doc", "other").alias("other")).distinct()

    def unled(found: DataFrame) -> DataFrame:
        """Windows outside all passages that their text shares with their lead."""
        with_lead = found.select("doc", "other", "start", "words").union(found.select("other", "doc", "other_start", "other_words")).toDF("of", "with", "start", "length")
        inside = (F.col("doc") == F.col("of")) & (F.col("lead") == F.col("with")) & (F.col("first") >= F.col("start")) & (F.col("last") <= F.col("start") + F.col("length") - SHINGLE)
        return stored(members.where("doc <> lead").join(with_lead.hint("merge"), inside, "left_anti"), "waiting")

    met = stored(meeting(members, members.where("doc = lead")), "pairs")
    found = verified(met)
    waiting = unled(found)

    few = F.col("size") <= FEW
    pairs = stored(meeting(waiting.where(few), members.where(few)).join(met.hint("merge"), ["doc", "other"], "left_anti"), "pairs")
    more = verified(pairs)
    found, met = found.unionByName(more), met.unionByName(pairs)

    late = waiting.where(~few).select("key", "doc", F.lit(True).alias("waits"))
    asked = members.join(late.select("key").distinct().hint("merge"), "key", "left_semi").join(late.hint("merge"), ["key", "doc"], "left")
    places = asked.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("places"), F.coalesce(F.max("waits"), F.lit(False)).alias("waits"))
    often, common = np.zeros(SLOTS, np.int64), int(np.ceil(2 * similarity / (1 + similarity) * least - 1e-9))
    with stored_meanwhile(places.join(grams.hint("merge"), "doc").select("doc", "waits", "grams", "places"), "places") as places:
        counted = places.mapInArrow(_frequencies(least), "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toPandas()
        often[counted["slot"].to_numpy(np.int64)] = counted["texts"].to_numpy(np.int64)
        rare = stored(places.mapInArrow(_rarest(least, common, often), "doc long, waits boolean, gram int"), "rare")
    pairs = rare.join(rare.select("gram", F.col("doc").alias("other"), F.col("waits").alias("other_waits")).hint("merge"), "gram").where("doc > other and (waits or other_waits)").groupBy("doc", "other").count().where(F.col("count") >= AGREED)
    return found.unionByName(verified(stored(pairs.select("doc", "other").join(met.hint("merge"), ["doc", "other"], "left_anti"), "pairs")))


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of `words` or more words that another document nearly repeats.

    Returns doc_id, start_word, n_words, other_doc_id, other_start_word,
    other_n_words, similarity.  Passages match when the sets of their
    five-word shingles (A-Z lower-cased) have that Jaccard similarity.  A
    passage of many texts is reported against some of them, so that all are
    linked, and not for every two.
    Documents of equal text share their passages, and each but the smallest
    doc_id is also reported whole against that one.  Null and short texts, and rows without a
    doc_id, have none.
    """
    least = words - SHINGLE + 1
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("text").alias("doc"))
    members = stored(docs.select("doc_id", "doc", F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")).cast("long").alias("words")), "members")
    firsts = members.groupBy("doc").agg(F.min("doc_id").alias("first_id"))

    dealt = docs.mapInArrow(_windowed(least), "key long, doc long, bounds long, places long")
    by_key = Window.partitionBy("key")
    shared = dealt.withColumns({"low": F.min("doc").over(by_key), "high": F.max("doc").over(by_key)}).where("low < high")
    shared = shared.groupBy("doc").agg(F.collect_list(F.struct("key", "bounds", "places")).alias("found"))  # no more than a text has windows
    with stored_meanwhile(shared.mapInArrow(_neighboured, "key long, doc long, first int, last int, near array<int>"), "windows") as shared:
        groups = shared.groupBy("key").agg(F.count("*").alias("size"), F.min("doc").alias("lead")).where("size > 1")
        shared = stored(shared.join(groups.hint("merge"), "key"), "groups")
    wanted = shared.select("doc").distinct().join(firsts, "doc").withColumnRenamed("first_id", "doc_id")  # one copy of each text; the others stay where they are
    texts = docs.join(wanted.hint("merge"), ["doc", "doc_id"]).dropDuplicates(["doc", "doc_id"]).select("doc", "text")
    with stored_by(texts.mapInArrow(_shingled, "doc long, grams array<int>"), "doc", "shingles") as grams:
        found = _compared(shared, grams, least, similarity)

    members = members.join(firsts, "doc")
    copies = members.where((F.col("doc_id") > F.col("first_id")) & (F.col("words") >= words))
    zero = F.lit(0).cast("long")
    whole = copies.select("doc_id", zero.alias("start_word"), F.col("words").alias("n_words"), F.col("first_id").alias("other_doc_id"), zero.alias("other_start_word"), F.col("words").alias("other_n_words"), F.lit(1.0).alias("similarity"))
    parts = found.join(members.select("doc_id", "doc"), "doc").join(firsts.select(F.col("doc").alias("other"), "first_id"), "other")
    parts = parts.select("doc_id", F.col("start").alias("start_word"), F.col("words").alias("n_words"), F.col("first_id").alias("other_doc_id"), F.col("other_start").alias("other_start_word"), F.col("other_words").alias("other_n_words"), "similarity")
    return parts.unionByName(whole)


def passage_groups(docs: DataFrame, words: int = 50, similarity: float = 0.8) -> DataFrame:
    """One row per row of `docs`: doc_id, n_passages, component_id, passages.

    component_id is the smallest doc_id reachable over near-repeated passages,
    the document's own if it has none.  passages holds what
    :func:`repeated_passages` returns for the document on either side, in order.
    """
    found = stored(repeated_passages(docs, words, similarity), "repeated")
    groups = components(found.select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")))
    turned = ["other_doc_id", "other_start_word", "other_n_words", "doc_id", "start_word", "n_words", "similarity"]
    fields = [c for c in found.columns if c != "doc_id"]
    held = found.union(found.select(*turned)).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("passages"))  # a document has few
    out = docs.select("doc_id").join(held.hint("merge"), "doc_id", "left").join(groups.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left")
    return out.select(
        "doc_id", F.coalesce(F.size("passages"), F.lit(0)).cast("long").alias("n_passages"), F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("passages", F.array().cast(held.schema["passages"].dataType)).alias("passages")
    )
