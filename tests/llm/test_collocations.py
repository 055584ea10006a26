"""Phrases and their scores, against a plain recomputation. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlens.llm.collocations import FILTER_BITS, _counted, _pairs, _spelled, _summed, collocations, phrase_counts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def rows() -> list[tuple]:
    pick = random.Random(3)
    said = ["New York", "in the end", "by and by and by", "en de", "é à", "of the House of Lords", "word"]
    texts = [" ".join(pick.choice([*said, "the", "of", "\t", "end.", "x;", "\n", f"rare{k}"]) for _ in range(60)) for k in range(200)]
    texts += [None, "", " . ", "the " * 20_000, texts[0], texts[0], "in the end"]
    return [(t, ["en", "de", None, "und", "the"][k % 5]) for k, t in enumerate(texts)]


def recomputed(data: list[tuple], least: int, best: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    total = Counter()
    for text, lang in data:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                held.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if a >= least and len(p) > 1}
        inside = {p[x:y] for p, a in often.items() for x in range(len(p)) for y in range(x + 2, len(p) + 1) if y - x < len(p) and a >= held[p[x:y]]}
        ranked = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, x, y, total[lang], -score) for n, (score, a, p, x, y) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


@pytest.mark.parametrize(("least", "best"), [(5, 2000), (20, 7)])
def test_phrases_match_recomputation(spark, least, best):
    docs = spark.createDataFrame(rows(), "text string, lang string").withColumns({x: F.lit(1) for x in ("n", "key", "word", "words", "a")})
    want = recomputed(rows(), least, best)
    assert len(want) > 20
    assert sorted(map(tuple, collocations(docs, least, best).collect())) == want


def test_no_texts_and_no_phrases(spark):
    docs = spark.createDataFrame(rows(), "text string, lang string")
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.limit(3)).count() == 0


def test_a_task_counts_long_batches_in_little_memory():
    text = " ".join(f"word{k % 997}" for k in range(1000))
    batch = pa.RecordBatch.from_pydict({"text": [text] * 2000, "lang": ["en"] * 2000})
    count = _summed(_pairs(np.full(FILTER_BITS // 8, 255, np.uint8)), ["pair"])
    tracemalloc.start()
    found = sum(sum(x["n"].to_pylist()) for x in count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2000 * 999
    assert peak < 150e6, peak


def test_a_task_holds_few_counts_of_a_long_batch():
    """However many keys a batch has, a task sums a bounded number of them before it hands them on."""
    keys, held = iter(range(100)), []

    def count(texts, langs):
        held.append(tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before)
        return {"key": np.arange(100_000) + 100_000 * next(keys), "n": np.ones(100_000, np.int64)}

    batch = pa.RecordBatch.from_pydict({"text": ["x" * (1 << 20)] * 40, "lang": ["en"] * 40})
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
    found = sum(x.num_rows for x in _summed(count, ["key"])(iter([batch])))
    tracemalloc.stop()
    assert (found, len(held)) == (4_000_000, 40)
    assert max(held) < 30e6, held


def test_windows_are_shuffled_once(spark):
    docs = spark.createDataFrame(rows(), "text string, lang string")
    words = _counted(docs, _spelled, {"lang": "string", "word": "string", "key": "long"})
    plan = phrase_counts(docs, words, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
