"""Align the tokens of two tokenizers over the same texts, and count which ids go together.

Tokens are rows of sparse matrices over the bytes they cover.  A product of two
such matrices gives the tokens that overlap.  Where both tokenizers end a token
at the same byte, a group ends; the product of the matrices of tokens and
groups links every token of one side with all of the other in its group.  No
token of either vocabulary crosses from a word into the space after it, so each
distinct word is aligned once in a task.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import stored
from costlens.llm.text import SPACE, Runs, Texts, chunks
from costlens.llm.tokens import OTHER_SPACE, PATTERN

#: Id pairs whose counts are broadcast, at most; those of all others are joined by merge.
MOST_PAIRS = 1 << 20
#: Words whose alignment a task remembers.
MOST_WORDS = 400_000
#: A pair of ids is one number: the first id, then so many bits of the second.
B_BITS = 15
#: Marks a space in the pieces of the second vocabulary.
MARK = "▁"


def bounds(size: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(size)])


def joined(values: np.ndarray | pa.Array, first: np.ndarray, by: str) -> pa.Array:
    """Values as strings, joined within ``first[k]:first[k + 1]``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values).cast(pa.string())), by)


class Csr(NamedTuple):
    """A sparse 0/1 matrix: row r holds ``column[first[r]:first[r + 1]]``, in order."""

    first: np.ndarray
    column: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def runs_of(size: np.ndarray) -> Csr:
    """Row r covers the next ``size[r]`` columns."""
    first = bounds(size)
    return Csr(first, np.arange(first[-1]), int(first[-1]))


def transposed(m: Csr) -> Csr:
    order = np.argsort(m.column, kind="stable")
    return Csr(bounds(np.bincount(m.column, minlength=m.width)), m.rows()[order], len(m.first) - 1)


def product(left: Csr, right: Csr) -> Csr:
    """Row by row: each row gathers the rows of `right` that its columns in `left` name, each column once."""
    size = np.diff(right.first)[left.column]
    column = right.column[spans(right.first[left.column], size)]
    cell = np.sort(np.repeat(left.rows(), size) * right.width + column, kind="stable")
    row, column = np.divmod(cell[np.diff(cell, prepend=-1) > 0], max(1, right.width))
    return Csr(np.searchsorted(row, np.arange(len(left.first))), column, right.width)


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `size` numbers each, joined."""
    done = np.cumsum(size)
    return np.arange(size.sum()) + np.repeat(start - done + size, size)


def grouped(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray, Csr]:
    """The group of each token of both sides, and the links between them, from the bytes that tokens cover."""
    overlap = product(runs_of(a_size), transposed(runs_of(b_size)))
    lowest, highest = overlap.column[overlap.first[:-1]], overlap.column[overlap.first[1:] - 1]
    a_group = np.cumsum(np.append(True, lowest[1:] > highest[:-1])[: len(a_size)]) - 1
    b_group = np.zeros(len(b_size), np.int64)
    b_group[overlap.column] = a_group[overlap.rows()]
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    in_group = [Csr(np.arange(len(x) + 1), x, groups) for x in (a_group, b_group)]
    return a_group, b_group, product(in_group[0], transposed(in_group[1]))


class Aligner:
    """Alignments by a byte-level vocabulary (the content of a ``.tiktoken`` file) and a sentencepiece model."""

    def __init__(self, ranks: bytes, model: bytes):
        held = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=held, special_tokens={})
        self._a_size = np.zeros(max(held.values()) + 1, np.int64)
        self._a_size[list(held.values())] = [len(x) for x in held]
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        self._b_bytes = [bytes([int(x[3:5], 16)]) if self._b.is_byte(k) else x.replace(MARK, " ").encode() for k, x in enumerate(pieces)]
        self._b_size = np.array([len(x) for x in self._b_bytes])
        self._space = self._b.piece_to_id(MARK)
        self._words = self._learnt(np.zeros(0, np.uint64), [])

    def _ids(self, words: list[bytes]) -> list[tuple[np.ndarray, ...]]:
        """Ids of both sides for words encoded as one text, and how many each word has; an unsound word has none."""
        text = b"".join(words)
        a, b = self._a.encode_ordinary(text.decode()), self._b.encode(text[1:].decode()) or [self._space]  # it adds the space itself
        if b"".join([self._b_bytes[k] for k in b]) != text:
            none = np.zeros(0, np.int64)
            return [x for word in words for x in self._ids([word])] if len(words) > 1 else [(none, none, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        ends = np.cumsum([len(x) for x in words])
        ids = np.array(a), np.array(b)
        return [(*ids, *(np.diff(np.searchsorted(np.cumsum(size[x]), ends, "right"), prepend=0) for x, size in zip(ids, (self._a_size, self._b_size))))]

    def _learnt(self, keys: np.ndarray, words: list[bytes]) -> pa.Table:
        """What each word adds to its text; the tokens of all words form one matrix."""
        alone = np.array([SPACE[x[-1]] or OTHER_SPACE.search(x) is not None for x in words], bool)  # tokens there depend on what follows
        order = np.argsort(alone, kind="stable")
        words = [words[k] for k in order.tolist()]
        part = np.cumsum([len(x) for x in words], dtype=np.int64) >> 16
        first = np.flatnonzero((np.diff(part, prepend=-1) > 0) | alone[order]).tolist()
        found = [x for low, high in zip(first, [*first[1:], len(words)]) for x in self._ids(words[low:high])]
        a, b, n_a, n_b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        a_group, b_group, links = grouped(self._a_size[a], self._b_size[b])
        every = np.arange(a_group[-1] + 2 if len(a) else 1)
        a_first, b_first = np.searchsorted(a_group, every), np.searchsorted(b_group, every)
        word_at = bounds(n_a)
        group_at = np.searchsorted(a_first, word_at)
        groups = pc.binary_join_element_wise(joined(a, a_first, ","), joined(b, b_first, ","), "|")
        pairs = ((a[links.rows()] << B_BITS) + b[links.column]).astype(np.int32)
        return pa.table({
            "key": keys[order], "n_a": n_a, "n_b": n_b, "n_groups": np.diff(group_at),
            "pairs": pa.LargeListArray.from_arrays(pa.array(links.first[word_at], pa.int64()), pairs), "groups": joined(groups, group_at, ";"),
        })

    def align(self, texts: Texts) -> dict[str, pa.Array]:
        """Figures of texts that each start with an added space; a text with an unsound word has no tokens."""
        data, cut = texts.data, np.zeros(len(texts.data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & ~SPACE[data[:-1]]
        raw = data.tobytes()
        for k in {int(np.searchsorted(texts.at, m.start(), "right")) - 1 for m in OTHER_SPACE.finditer(raw)}:
            cut[texts.at[k] : texts.at[k + 1]] = False  # tokens next to such a space depend on their neighbours
        runs = Runs(texts, np.ones(len(data), bool), cut)
        keys, example, where = np.unique(runs.hashes(), return_index=True, return_inverse=True)
        if len(self._words) > MOST_WORDS:
            self._words = self._words.slice(0, 0)
        new = pc.is_null(pc.index_in(pa.array(keys), self._words["key"])).to_numpy(zero_copy_only=False)
        learnt = self._learnt(keys[new], [raw[a:b] for a, b in zip(runs.start[example[new]].tolist(), runs.end[example[new]].tolist())])
        self._words = pa.concat_tables([self._words, learnt]).combine_chunks()
        words = self._words.take(pc.index_in(pa.array(keys), self._words["key"])).combine_chunks()

        owner = runs.owner()
        sound = np.bincount(owner, words["n_b"].to_numpy()[where] == 0, texts.n) == 0
        where, owner = where[sound[owner]], owner[sound[owner]]
        out = {name: np.bincount(owner, words[name].to_numpy()[where], texts.n).astype(np.int64) for name in ("n_a", "n_b", "n_groups")}
        names, at, listed = words["groups"].to_pylist(), np.searchsorted(owner, np.arange(texts.n + 1)).tolist(), where.tolist()
        out["groups_sha256"] = [hashlib.sha256(";".join([names[k] for k in listed[x:y]]).encode()).hexdigest() if x < y else "" for x, y in zip(at, at[1:])]
        return out | _linked(words["pairs"].chunk(0), owner, where, texts.n)


def _linked(pairs: pa.LargeListArray, owner: np.ndarray, where: np.ndarray, texts: int) -> dict[str, pa.Array]:
    """The distinct pairs of each text and the links of each, from the pairs of the words in it."""
    text_word, often = np.unique(owner * len(pairs) + where, return_counts=True)
    text, word = np.divmod(text_word, max(1, len(pairs)))
    first = pairs.offsets.to_numpy()
    size = np.diff(first)[word]
    cell = (np.repeat(text, size) << 32) + pairs.values.to_numpy()[spans(first[word], size)]
    order = np.argsort(cell)
    cell = cell[order]
    new = np.flatnonzero(np.diff(cell, prepend=-1) > 0)
    links = np.add.reduceat(np.repeat(often, size)[order], new) if len(new) else new
    at = pa.array(np.searchsorted(cell[new] >> 32, np.arange(texts + 1)), pa.int32())
    return {"pairs": pa.ListArray.from_arrays(at, (cell[new] & 0xFFFFFFFF).astype(np.int32)), "links": pa.ListArray.from_arrays(at, links.astype(np.int32))}


def _aligned(ranks: bytes, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            for first, texts in chunks(batch["spaced"], 2 << 20):
                yield from pa.table({"doc_id": batch["doc_id"].slice(first, texts.n)} | aligner.align(texts)).to_batches()

    return run


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per row of `docs`: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    Each text is encoded with a space before it.  Its groups are the shortest
    stretches of bytes at whose ends both tokenizers end a token, and all
    tokens of a group are linked.  count_sum adds for each link the number of
    documents that link these ids, n_best counts links whose number is the
    highest of their first id.  groups_sha256 is the digest of
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that the second
    vocabulary cannot give back byte for byte, have no tokens: zeros and an
    empty string.  Rows that repeat a document count again.  `folder` holds
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``, by default
    TOKENIZER_DIR.  Other columns are not read.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"])
    spaced = docs.select("doc_id", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("spaced"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<int>, links array<int>"
    found = spaced.mapInArrow(_aligned((path / "byte_bpe_50k.tiktoken").read_bytes(), (path / "piece_bpe_32k.model").read_bytes()), schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned")

    counts = stored(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pairs")
    of = F.shiftright("pair", B_BITS).alias("of")
    most = counts.groupBy(of).agg(F.max("docs").alias("most"))  # no more rows than the first vocabulary has ids
    ids = stored(counts.withColumn("of", of).join(F.broadcast(most), "of").select("pair", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best")), "ids")
    total = ids.agg(F.sum("docs")).first()[0] or 0
    often = F.broadcast(ids.where(F.col("docs") > total // MOST_PAIRS))  # fewer than MOST_PAIRS
    links = found.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("links"))))
    rare = links.join(often, "pair", "left_anti").join(ids.hint("merge"), "pair")
    best, count = F.sum(F.col("links") * F.col("best")), F.sum(F.col("links") * F.col("docs"))
    sums = links.join(often, "pair").unionByName(rare).groupBy("row").agg(F.sum("links").alias("n_links"), best.alias("n_best"), count.alias("count_sum"))
    whole = found.drop("pairs", "links").join(sums.hint("merge"), "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    return whole.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
