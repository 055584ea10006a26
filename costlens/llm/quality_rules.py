"""Quality rules as a short-circuit cascade: cheap rules that reject much run first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.statistics import CAPITALS, MARKS, Statistics
from costlens.llm.text import chunks

#: Documents (on average) on which cost and selectivity are measured.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """`rejects` marks the texts that the rule turns down."""

    name: str
    rejects: Callable[[Statistics], np.ndarray]


RULES = (
    Rule("symbols", lambda s: s.n_symbols > 0.1 * s.n_words),
    Rule("capitals", lambda s: s.share(CAPITALS) > 0.3),
    Rule("punctuation", lambda s: s.share(MARKS) > 0.15),
    Rule("word length", lambda s: (s.word_chars < 2.5 * s.n_words) | (s.word_chars > 12 * s.n_words)),
    Rule("few words with letters", lambda s: s.n_wordlike < 0.7 * s.n_words),
    Rule("repeated lines", lambda s: s.n_dup_lines > 0.5 * s.n_lines),
)


def _measured(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch["text"]):
                out = []
                for k, rule in enumerate(rules):
                    began = time.thread_time()
                    rejected = int(np.count_nonzero(rule.rejects(Statistics(texts))))
                    out.append({"rule": k, "seconds": time.thread_time() - began, "rejected": rejected})
                yield pa.RecordBatch.from_pylist(out, pa.schema([("rule", pa.int32()), ("seconds", pa.float64()), ("rejected", pa.int64())]))

    return run


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejected documents per second of work, measured on a sample of `docs`."""
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    measured = docs.select("text").sample(share, seed=1).mapInArrow(_measured(rules), "rule int, seconds double, rejected long")
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in measured.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0)))


def _cascade(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                s = Statistics(texts)
                counts = [s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words]
                failed = (s.n_words < 50) | (100 * s.n_repeat_words > 50 * s.n_words)
                kept = ~failed
                for rule in rules:
                    if not kept.any():
                        break
                    kept[kept] = ~rule.rejects(Statistics(texts.take(kept)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, texts.n), *(pa.array(x.astype(np.int64)) for x in counts), pa.array(failed), pa.array(kept)],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
                )

    return run


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts of every text and whether it passes all rules; one row per row of `docs`.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in windows of three that the text holds twice or
    more) are long.  base_failed marks texts of fewer than 50 words or with
    over half their words in repeated windows; they are not kept and meet no
    further rule.  The others meet the rules in the order of `ordered_rules`,
    each rule only what the ones before it left.  The order changes the work,
    never the verdict.  A null text counts as an empty one.
    """
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(_cascade(ordered_rules(docs, rules)), schema)
