"""Pack whole documents into token sequences of one length, related documents together.

Terms are weighed by BM25 with the statistics of all documents.  All documents are put
in the order of their heaviest terms, so that those about the same thing meet at any
size of the corpus; a frequent first term is split by the next ones.  Shards are cut
from this order, and each holds an inverted index.  A sequence starts with a document and is filled with
the unused documents that its terms retrieve.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import stored, stored_meanwhile
from costlens.llm.text import chunks
from costlens.llm.tokens import Encoder

#: Bytes of text for each task that packs, on average, and tokens after which it closes a shard.
TASK_BYTES = 8 << 20
SHARD_TOKENS = 4_000_000
#: Terms of a document that search for its neighbours: those of most weight.
QUERY_TERMS = 12


def _encoded(ranks: bytes, end_id: int, kind: type):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                ids, at = encoder.encode(texts)
                ids = np.insert(ids, at[1:], end_id).astype(kind)
                at = (at + np.arange(len(at))) * ids.itemsize
                held = pa.Array.from_buffers(pa.binary(), texts.n, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, texts.n), held], ["doc_id", "ids"])

    return run


def distinct(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each document: term, document and count, by term and then document."""
    flat = np.concatenate(docs)
    small = (int(flat.max()) + 1) * len(docs) < 1 << 32  # a pair then fits half the bytes
    pair = flat.astype(np.uint32 if small else np.uint64)
    pair *= pair.dtype.type(len(docs))
    pair += np.repeat(np.arange(len(docs), dtype=pair.dtype), [len(x) for x in docs])
    pair, often = np.unique(pair, return_counts=True)
    return pair // len(docs), (pair % len(docs)).astype(np.int32), often.astype(np.float32)


@dataclass
class Bm25:
    """Term weights by the document counts and the mean length of a whole corpus."""

    rarity: np.ndarray
    mean: float
    k1: float = 1.2
    b: float = 0.75

    @classmethod
    def of(cls, found_in: np.ndarray, n_docs: int, mean: float) -> Bm25:
        """From the number of documents that hold each term."""
        return cls(np.log(1 + (n_docs - found_in + 0.5) / (found_in + 0.5)).astype(np.float32), mean)

    def weight(self, term: np.ndarray, often: np.ndarray, size: np.ndarray) -> np.ndarray:
        length = (self.k1 * (1 - self.b + self.b * size / self.mean)).astype(np.float32)
        return self.rarity[term] * often * np.float32(self.k1 + 1) / (often + length)

    def places(self, docs: list[np.ndarray]) -> np.ndarray:
        """Each document's three heaviest terms, heaviest first, as one number."""
        term, owner, often = distinct(docs)
        size = np.array([len(x) for x in docs])
        light = 1 / self.weight(term, often, size[owner])
        by = np.argsort(owner, kind="stable")
        left = (light.view(np.uint32)[by].astype(np.uint64) << np.uint64(32)) | term[by].astype(np.uint64)  # positive floats order like their bits
        first = np.searchsorted(owner[by], np.arange(len(docs)))
        count = np.diff(first, append=len(by))
        place, none = np.zeros(len(docs), np.int64), np.iinfo(np.uint64).max
        for _ in range(3):
            best = np.minimum.reduceat(left, first)
            place = (place << 20) | np.where(best == none, 0, best & np.uint64(0xFFFFF)).astype(np.int64)
            left[left == np.repeat(best, count)] = none
        return place


class Index:
    """BM25 over token ids; documents leave it when they are used."""

    def __init__(self, docs: list[np.ndarray], scores: Bm25):
        size = np.array([len(x) for x in docs])
        term, self.owner, often = distinct(docs)
        self.first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
        spread = np.diff(self.first, append=len(term))
        self.last = self.first + spread
        self.weight = scores.weight(term, often, size[self.owner])
        place = np.repeat(np.arange(len(spread), dtype=np.int32), spread)
        by_doc = np.lexsort((-self.weight, self.owner)).astype(np.int32)
        bounds = np.searchsorted(self.owner[by_doc], np.arange(len(docs) + 1))
        self.terms = [place[by_doc[low : min(high, low + QUERY_TERMS)]] for low, high in zip(bounds[:-1], bounds[1:])]
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, doc: int) -> np.ndarray:
        """Unused documents that share a search term with `doc`, best first."""
        at = np.concatenate([np.arange(self.first[t], self.last[t]) for t in self.terms[doc]])
        score = np.bincount(self.owner[at], self.weight[at], len(self.unused)) * self.unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def packed(docs: list[np.ndarray], length: int, scores: Bm25) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, tokens, sequence, offset) that fill every sequence but the last.

    A document that does not fit is cut, and its rest seeds the next sequence.
    """
    index, pieces = Index(docs, scores), []
    sequence = offset = fresh = 0
    queue: list[int] = []
    doc, start = -1, 0
    for _ in range(len(docs)):
        while queue and not index.unused[queue[-1]]:
            queue.pop()
        if queue:
            doc = queue.pop()
        else:
            while not index.unused[fresh]:
                fresh += 1
            doc = fresh
        index.unused[doc] = False
        seeds, start = offset == 0 or not queue, 0
        while start < len(docs[doc]):
            size = min(len(docs[doc]) - start, length - offset)
            pieces.append((doc, start, size, sequence, offset))
            start, offset = start + size, offset + size
            if offset == length:
                sequence, offset, seeds = sequence + 1, 0, True
        if seeds:
            queue = index.neighbours(doc)[::-1].tolist()
    return pieces


def _held(batch: pa.RecordBatch, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in batch["ids"].to_pylist()]


def _counted(kind: type):
    """Documents of a task that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                more = np.bincount(distinct(_held(batch, kind))[0].astype(np.int64), minlength=len(found))
                more[: len(found)] += found
                found = more
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "docs"])

    return run


def _placed(kind: type, scores: Bm25):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("place", pa.array(scores.places(_held(batch, kind))))

    return run


def _packed(length: int, kind: type, scores: Bm25):
    def shard(ids: list[int | None], docs: list[np.ndarray], before: int) -> pa.RecordBatch:
        doc, start, size, sequence, offset = (np.array(x, np.int64) for x in zip(*packed(docs, length, scores)))
        held = [docs[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), size.tolist())]
        tokens = np.array([len(x) for x in docs], np.int64)[doc]
        columns = {"doc_id": pa.array(ids, pa.int64()).take(pa.array(doc)), "start": start, "length": size, "ids": pa.array(held, pa.binary()), "doc_tokens": tokens, "sequence_id": before + sequence, "offset": offset}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, ids, docs, tokens = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, doc in zip(batch["doc_id"].to_pylist(), _held(batch, kind)):
                ids.append(doc_id)
                docs.append(doc)
                tokens += len(doc)
                if tokens >= SHARD_TOKENS:
                    yield shard(ids, docs, before)
                    before, ids, docs, tokens = before - (-tokens // length), [], [], 0
        if docs:
            yield shard(ids, docs, before)

    return run


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 1, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    A document's tokens are its ids and `end_id`; each lies in exactly one
    piece.  ids holds little-endian unsigned 32-bit numbers.  Sequences are
    full but for one in each shard.  A null or empty text is `end_id` alone;
    rows that repeat a doc_id are packed separately, and a text of any length
    is packed whole.  `vocabulary` is the path of a ``.tiktoken`` file that the
    driver can read, by default ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names.  Document counts of terms pass through the driver, one
    number for each entry of the vocabulary, which may have up to a million.
    """
    ranks = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    terms = 1 + max(end_id, *(int(line.split()[1]) for line in ranks.splitlines()))
    kind = np.uint16 if terms <= 1 << 16 else np.uint32
    tokens = docs.select("doc_id", "text").mapInArrow(_encoded(ranks, end_id, kind), "doc_id long, ids binary")
    with stored_meanwhile(tokens, "tokens") as encoded:
        total = encoded.agg(F.count("*").alias("rows"), F.sum(F.octet_length("ids")).alias("bytes")).first()
        found_in = np.zeros(terms)
        for term, n in encoded.select("ids").mapInArrow(_counted(kind), "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
            found_in[term] = n
        scores = Bm25.of(found_in, total.rows, max(total.bytes or 0, 1) / np.dtype(kind).itemsize / max(total.rows, 1))
        placed = stored(encoded.mapInArrow(_placed(kind, scores), "doc_id long, ids binary, place long").withColumn("tie", F.xxhash64("doc_id", "ids")), "placed")
    tasks = 1 + 2 * (total.bytes or 0) // TASK_BYTES + total.rows // 20_000
    order = ["place", "tie", "doc_id"]
    ordered = placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "ids")
    return ordered.mapInArrow(_packed(length, kind, scores), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
