"""Repeated lines, against a plain recomputation. All texts are made up for the tests."""

from __future__ import annotations

import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from costlens.llm.line_dedup import KEY, SortedRuns, drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERMS = "All rights are reserved by nobody."


def rows() -> list[tuple]:
    own = [f"A line that only text {k} holds, at length." for k in range(40)]
    texts = [f"{own[k]}\n{TERMS}\nshort\n\t{TERMS.upper()} " for k in range(12)]
    texts += [None, "", "\n\n", "short\nshort", own[3], own[3], f"É{TERMS}", f"é{TERMS}", f"É{TERMS}", f"{own[5]}\r\n{own[5]}\n{own[5]}", "\n".join(own * 300), "x" * 300_000]
    return [(k * 7 % 31, t) for k, t in enumerate(texts)] + [(None, f"{TERMS}\n{own[9]}"), (None, own[9]), (0, texts[0]), (0, own[9])]


def recomputed(data: list[tuple], least_chars: int, least_docs: int) -> Counter:
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    data = [(i, float("-inf") if i is None else i, (t or "").split("\n")) for i, t in data]
    held = defaultdict(set)
    for _, doc, lines in data:
        for line in lines:
            held[key(line)].add(doc)
    out = Counter()
    for i, doc, lines in data:
        kept = [x for x in lines if len(key(x)) < least_chars or len(held[key(x)]) < least_docs or doc == max(held[key(x)])]
        out[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


@pytest.mark.parametrize(("least_chars", "least_docs", "batches", "fanout"), [(20, 3, 6, 3), (5, 2, 9, 2), (20, 3, 1, 2)])
def test_lines_match_recomputation(spark, least_chars, least_docs, batches, fanout):
    docs = spark.createDataFrame(rows(), "doc_id long, text string").withColumns({x: F.lit("a") for x in ("doc", "body", "lines", "gone", "last", *KEY)})
    found = drop_repeated_lines(docs, least_chars, least_docs, batches, fanout)
    assert Counter(map(tuple, found.collect())) == recomputed(rows(), least_chars, least_docs)


def test_tables_without_rows_or_repeats(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    assert drop_repeated_lines(docs.where("doc_id = 7")).where("n_dropped > 0").count() == 0


def test_runs_hold_each_key_once_and_join_without_a_shuffle(spark):
    runs = SortedRuns(spark, fanout=2)
    for k in range(5):
        keys = spark.range(k * 10, k * 10 + 30).select(F.col("id").alias("high"), F.col("id").alias("low"))
        runs.add(runs.unseen(keys))
    assert len(runs.all()) == 2  # one of four batches and one of the last
    assert sorted(r.high for run in runs.all() for r in run.collect()) == list(range(70))
    plan = runs.unseen(keys)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    runs.close()
