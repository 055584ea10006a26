"""A quality score for every document, learnt from a labelled part of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.boosted_trees import Trees, fit
from costlens.llm.statistics import CAPITALS, DIGITS, MARKS, Statistics
from costlens.llm.text import Texts, chunks

#: Labelled documents that the trees are fitted on, at most; about 100 bytes each reach the driver.
TRAINING_ROWS = 20_000
FEATURES = 12


def document_features(texts: Texts) -> np.ndarray:
    """What the trees see of each text: counts and shares, never the words themselves."""
    s = Statistics(texts)
    words, lines = np.maximum(s.n_words, 1), np.maximum(s.n_lines, 1)
    return np.column_stack([
        np.log1p(s.n_words), s.word_chars / words, s.n_symbols / words, s.n_dup_lines / lines, s.n_repeat_words / words, s.n_distinct_words / words,
        s.n_wordlike / words, s.share(CAPITALS), s.share(DIGITS), s.share(MARKS), np.log1p(s.n_words / lines), np.log1p(s.longest_word),
    ])


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id, which no label is learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch["text"]):
            values = pa.array(document_features(texts).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(texts.n + 1, dtype=np.int32) * FEATURES), values)
            yield pa.RecordBatch.from_arrays([lists, batch["label"].slice(first, texts.n)], ["features", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Trees fitted on up to `TRAINING_ROWS` labelled documents outside the held-out fifth.

    `labels` has doc_id and quality (0 or 1).  Rows without either are
    ignored; of a repeated doc_id the larger label counts.
    """
    known = labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")  # bounded by TRAINING_ROWS
    found = rows.mapInArrow(_features, "features array<double>, label double").toArrow()
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    label = found["label"].to_numpy()
    order = np.lexsort((label, *features.T))  # the same trees whatever order the rows arrive in
    return fit(features[order], label[order])


def _scored(trees: Trees, threshold: float, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                score = trees.scores(document_features(texts))
                rest = batch.slice(first, texts.n)
                yield pa.RecordBatch.from_arrays([*(rest[x] for x in kept), pa.array(score), pa.array((score >= threshold).astype(np.int32))], [*kept, "score", "predicted"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per row of `docs`: doc_id, held_out, score (0 to 1), predicted (1 from `threshold` on).

    The score is the chance of quality 1 given document statistics alone.
    Null texts score as empty ones.  Without any labels all scores are 0.5.
    """
    run = _scored(fit_quality(docs, labels), threshold, ["doc_id", "held_out"])
    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` whose score reaches `threshold`, with all their columns, whatever their names.

    A null text is judged as an empty one.
    """
    trees = fit_quality(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                yield batch.slice(first, texts.n).filter(pa.array(trees.scores(document_features(texts)) >= threshold))

    return docs.mapInArrow(run, docs.schema)
