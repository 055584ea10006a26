"""Token groups and links, against the tokenizers' own output. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costlens.llm import token_alignment
from costlens.llm.token_alignment import Csr, align_tokens, product, transposed

TEXTS = [
    None, "", " ", "two  spaces \n\n and\ttabs \r\n", "the end of the end", "unhappily, 3.14159 don't  'll", "a▁b", "<|endoftext|> </s> <0x0A>",
    "é è \U0001f600 日本語 a\0b", "no break 　 wide    x", "x" * 5000, "the end of the end", "word " * 20_000, "﻿mark \u0085 next",
]


def recomputed(texts: list[str | None]) -> Counter:
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def ends(parts: list[bytes]) -> list[int]:
        return np.cumsum([len(x) for x in parts]).tolist()

    def piece(k: int) -> bytes:
        name = two.id_to_piece(k)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        groups: list[tuple] = []
        if text:
            spaced = " " + text
            code = one.encode(spaced, add_special_tokens=False)
            a, b = code.ids, two.encode(text)
            b_parts = [piece(k) for k in b]
            a_parts = [bytes(BYTES[c] for c in token) for token in code.tokens]
            if b"".join(a_parts) == b"".join(b_parts) == spaced.encode():
                a_ends, b_ends, x, y = ends(a_parts), ends(b_parts), 0, 0
                for end in sorted({*a_ends} & {*b_ends}):
                    low = x, y
                    x, y = a_ends.index(end, x) + 1, b_ends.index(end, y) + 1
                    groups.append((a[low[0] : x], b[low[1] : y]))
        found.append(groups)
    held = Counter(pair for groups in found for pair in {(x, y) for a, b in groups for x in a for y in b})
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = Counter()
    for k, groups in enumerate(found):
        links = [(x, y) for a, b in groups for x in a for y in b]
        spelled = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        digest = hashlib.sha256(spelled.encode()).hexdigest() if groups else ""
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        out[k, *sizes, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), digest] += 1
    return out


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [k for k in range(256) if k not in plain]
    return {chr(k): k for k in plain} | {chr(256 + n): k for n, k in enumerate(other)}


BYTES = _byte_names()


@pytest.mark.parametrize("most_pairs", [1 << 20, 4])
def test_alignment_matches_the_tokenizers(spark, monkeypatch, most_pairs):
    monkeypatch.setattr(token_alignment, "MOST_PAIRS", most_pairs)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({x: F.lit("a") for x in ("spaced", "row", "pairs", "links")})
    assert Counter(map(tuple, align_tokens(docs).collect())) == recomputed(TEXTS)


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert align_tokens(docs.limit(0)).count() == 0
    assert [tuple(r)[1:] for r in align_tokens(docs).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_sparse_products_match_dense_ones():
    pick = np.random.default_rng(1)
    for rows, inner, columns in ((5, 7, 4), (1, 3, 9), (6, 1, 1)):
        left, right = pick.random((rows, inner)) < 0.4, pick.random((inner, columns)) < 0.4
        a, b = (Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in (left, right))
        for sparse, dense in ((product(a, b), left.astype(int) @ right > 0), (transposed(a), left.T)):
            assert list(zip(sparse.rows().tolist(), sparse.column.tolist())) == list(zip(*(x.tolist() for x in np.nonzero(dense))))
