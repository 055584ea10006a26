"""Find phrases whose words stand together far more often than their parts would by chance.

Only the longest windows of words are counted: every word with the words that
follow it, padded where a piece of text ends.  A rollup over their columns then
sums them to the counts of all shorter phrases, each the start of some window.
A frequent phrase has no rare pair of words, so a window ends before the first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.lookup import looked_up
from costlens.llm.storage import stored
from costlens.llm.text import BASE, Runs, Texts, chunks, mixed

#: Most words of a phrase.
WIDTH = 5
#: Bytes of text that are counted at a time; the arrays for it take about fifty times as much.
PART = 1 << 20
#: Rows that a task holds to sum them before Spark does.
MOST_HELD = 1 << 19
#: Bits of a filter of frequent words or pairs; it may let rare ones pass, which are counted in vain.
FILTER_BITS = 1 << 26
CUTS = np.zeros(256, bool)
CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = CUTS.copy()
GAPS[[0x20, 0x09]] = True


class Words:
    """Words of several texts: a 64-bit key that language and word decide, and the piece each stands in."""

    def __init__(self, texts: Texts, langs: pa.Array):
        self.runs = Runs(texts, ~GAPS[texts.data])
        owner = self.runs.owner()
        _, named = next(chunks(langs, 1 << 40))
        lang = Runs(named, np.ones(len(named.data), bool))
        of_text = np.zeros(texts.n, np.uint64)
        of_text[lang.owner()] = lang.hashes()
        self.key = mixed(self.runs.hashes() + np.uint64(BASE) * of_text[owner])
        self.owner, self.piece = owner, np.cumsum(CUTS[texts.data])[self.runs.start] + owner

    def followed(self) -> np.ndarray:
        """Keys of each word and the next one; 0 where a piece ends."""
        pair = np.zeros(len(self.key), np.uint64)
        pair[:-1] = mixed(self.key[:-1] * np.uint64(BASE) + self.key[1:]) * (self.piece[:-1] == self.piece[1:])
        return pair


def _passes(keys: np.ndarray, held: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FILTER_BITS - 1)
    return (held[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _spelled(texts: Texts, langs: pa.Array) -> dict:
    words = Words(texts, langs)
    key, example, count = np.unique(words.key, return_index=True, return_counts=True)
    raw = texts.data.tobytes()
    spelling = [raw[a:b].decode() for a, b in zip(words.runs.start[example].tolist(), words.runs.end[example].tolist())]
    return {"lang": langs.take(pa.array(words.owner[example])), "word": pa.array(spelling, pa.string()), "key": key.view(np.int64), "n": count}


def _pairs(held: np.ndarray) -> Callable[[Texts, pa.Array], dict]:
    def count(texts: Texts, langs: pa.Array) -> dict:
        words = Words(texts, langs)
        often, pair = _passes(words.key, held), words.followed()
        key, n = np.unique(pair[:-1][often[:-1] & often[1:] & (pair[:-1] != 0)], return_counts=True)
        return {"pair": key.view(np.int64), "n": n}

    return count


def _windows(held: np.ndarray) -> Callable[[Texts, pa.Array], dict]:
    def count(texts: Texts, langs: pa.Array) -> dict:
        words = Words(texts, langs)
        pair = words.followed()
        goes_on = np.append((pair != 0) & _passes(pair, held), np.zeros(WIDTH, bool))
        first = np.flatnonzero(goes_on)
        padded = np.append(words.key, np.zeros(WIDTH, np.uint64))
        lead, whole = {"w1": padded[first].view(np.int64)}, np.ones(len(first), bool)
        for k in range(1, WIDTH):
            whole = whole & goes_on[first + k - 1]
            lead[f"w{k + 1}"] = pa.array(padded[first + k].view(np.int64), mask=~whole)
        return lead | {"n": np.ones(len(first), np.int64)}

    return count


def _summed(count: Callable[[Texts, pa.Array], dict], keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum what `count` finds in the texts of a task, a part at a time; a key returns once for each MOST_HELD rows or so."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for first, texts in chunks(batch["text"], PART):
                held.append(pa.table(count(texts.lowered(), batch["lang"].slice(first, texts.n))))
                if sum(x.num_rows for x in held) > MOST_HELD:
                    held = [_merged(held, keys)]
                    if 2 * held[0].num_rows > MOST_HELD:
                        yield from held.pop().to_batches()
        if held:
            yield from _merged(held, keys).to_batches()

    return run


def _merged(found: list[pa.Table], keys: list[str]) -> pa.Table:
    summed = pa.concat_tables(found).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return summed.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _found(docs: DataFrame, count: Callable[[Texts, pa.Array], dict], keys: dict[str, str]) -> DataFrame:
    """What `count` finds in runs of texts, summed in each task; a key has several rows."""
    schema = ", ".join(f"{name} {kind}" for name, kind in {**keys, "n": "long"}.items())
    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(_summed(count, list(keys)), schema)


def _counted(docs: DataFrame, count: Callable[[Texts, pa.Array], dict], keys: dict[str, str]) -> DataFrame:
    """Sum what `count` finds in runs of texts: first in the task, then over all."""
    return _found(docs, count, keys).groupBy(*keys).agg(F.sum("n").alias("n"))


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for each of the keys in one column; FILTER_BITS in all, whatever their number."""
    place = F.col(keys.columns[0]).bitwiseAND(FILTER_BITS - 1) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts:
        out[(part.part - 1) * len(part.bits) :][: len(part.bits)] = np.frombuffer(part.bits, np.uint8)
    return out


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Phrases of 2 to 5 words found `least` times or more: words (their keys), a."""
    pairs = _counted(docs, _pairs(_filter(words.where(F.col("n") >= least).select("key"))), {"pair": "long"})
    held = _filter(pairs.where(F.col("n") >= least).select("pair"))
    lead = [f"w{k + 1}" for k in range(WIDTH)]
    windows = _found(docs, _windows(held), dict.fromkeys(lead, "long"))  # few are equal, so only the rollup sums them
    summed = windows.rollup(*lead).agg(F.sum("n").alias("a"), (WIDTH - F.bit_count(F.grouping_id())).alias("size"))
    phrase = F.array_compact(F.array(*lead))
    return summed.where((F.col("a") >= least) & (F.col("size") > 1)).select(phrase.alias("words"), "a", "size").where(F.size("words") == F.col("size")).drop("size")


def _cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Every phrase with its language and the cut of least score: words, lang, total, score, k, a, l, r."""
    cuts = phrases.select(F.col("words").alias("phrase"), "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    sides = F.explode(F.expr("array(struct(true as left, slice(phrase, 1, k) as words), struct(false as left, slice(phrase, k + 1, size(phrase) - k) as words))")).alias("part")
    parts = looked_up(stored(cuts.select("phrase", "a", "k", sides).select("phrase", "a", "k", "part.*"), "parts"), counts, ["words"])
    both = parts.groupBy("phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"), F.max("total").alias("total"), F.max("lang").alias("lang"))
    whole = both.groupBy("phrase", "a").agg(F.max("lang").alias("lang"), F.max("total").alias("total"), F.collect_list(F.struct("k", "l", "r")).alias("cuts"))  # four cuts at most

    def scored(cut: Column) -> Column:
        a, total, l, r = (x.cast("decimal(19,0)") for x in (F.col("a"), F.col("total"), cut["l"], cut["r"]))  # products of up to 38 digits are exact
        return F.struct(F.call_function("div", 1000 * a * total, l * r).alias("score"), cut["k"].alias("k"), cut["l"].alias("l"), cut["r"].alias("r"))

    return whole.select(F.col("phrase").alias("words"), "lang", "a", "total", F.array_min(F.transform("cuts", scored)).alias("cut")).select("words", "lang", "a", "total", "cut.*")


def _leading(scored: DataFrame, best: int) -> DataFrame:
    """Rows that can be among the `best` of their language: first the best of each part, then of all; ties stay."""
    parts = 1 + scored.count() // 1_000_000
    for by in (["lang", F.pmod(F.xxhash64("words"), F.lit(parts))], ["lang"]):
        scored = scored.withColumn("place", F.rank().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= best)
    return scored.drop("place")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The `best` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z) and parted by spaces and tabs; no phrase crosses
    ``.,;:!?`` or a line's end.  a, l and r count the phrase and its two parts at
    the cut of least score 1000 a n / (l r), n all words of the language.  A
    phrase that only occurs inside one longer phrase is left out.  Null texts
    and texts without words add nothing; repeated rows count again; a null lang
    is ``und``.  Columns other than text and lang are not read.
    """
    words = stored(_counted(docs, _spelled, {"lang": "string", "word": "string", "key": "long"}), "words")
    often = words.where(F.col("n") >= least)
    phrases = stored(phrase_counts(docs, words, least), "phrases")

    inside = phrases.where(F.size("words") > 2).select("a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size"))
    inside = inside.select("a", "words", "size", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at")).groupBy(F.expr("slice(words, at, size)").alias("words")).agg(F.max("a").alias("longer"))
    alone = phrases.join(inside.hint("merge"), "words", "left").where("longer is null or longer < a").select("words", "a")

    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    single = looked_up(often, totals, ["lang"]).select(F.array("key").alias("words"), "n", "lang", "total")
    counts = stored(single.unionByName(phrases.select("words", F.col("a").alias("n")), allowMissingColumns=True), "counts")
    top = stored(_leading(stored(_cut_scores(alone, counts), "scored"), best), "top")

    keys = top.select(F.col("words").alias("of"), F.posexplode("words").alias("at", "key")).join(often.select("key", "word"), "key")
    spelled = keys.groupBy(F.col("of").alias("words")).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("held"))
    spelled = top.join(spelled, "words").withColumn("phrase", F.array_join(F.col("held.word"), " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
