"""Suffix arrays of byte buffers, and the prefixes that neighbours in them share."""

from __future__ import annotations

import numpy as np

#: Every so many positions, common prefixes are measured from nothing.
STRIDE = 64


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that orders like them."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(data)]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions ordered by all the bytes that follow them.

    Larsson-Sadakane refinement: positions start in groups of equal first
    bytes; each pass doubles the compared length by the ranks of what follows,
    and only groups that are still tied take part in it.
    """
    key = _words(data)
    order = np.argsort(key)
    key = key[order]
    first = np.append(True, key[1:] != key[:-1]) if len(key) else np.zeros(0, bool)
    group = np.maximum.accumulate(np.where(first, np.arange(len(data)), 0)) if len(key) else order
    rank = np.zeros(len(data) + 1, np.int64)  # the end of the buffer ranks below all
    rank[order] = group + 1
    length = 8
    while True:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            return order
        here = order[tied]
        key = (rank[here] << 32) | rank[np.minimum(here + length, len(data))]
        by = np.argsort(key)
        key, here = key[by], here[by]
        order[tied] = here
        first[tied] = np.append(True, key[1:] != key[:-1])
        rank[here] = np.maximum.accumulate(np.where(first[tied], tied, 0)) + 1
        length *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each entry of a suffix array shares with the one before it, up to `most`.

    Kasai's bound: a position shares at least as much as the one before it in
    the text, less one byte.  Every `STRIDE`-th position is measured first and
    the rest start from its bound, all of them together.
    """
    n = len(data)
    word = np.concatenate([_words(data), np.zeros(most + 8, np.uint64)])
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)

    def extend(at: np.ndarray) -> None:
        at = at[before[at] >= 0]
        while len(at):
            differ = word[at + shared[at]] ^ word[before[at] + shared[at]]
            equal = np.full(len(at), 8)
            for k in range(1, 9):
                equal -= differ >= np.uint64(1 << (8 * k - 8))
            shared[at] += equal
            at = at[(equal == 8) & (shared[at] < most)]

    sampled = np.arange(0, n, STRIDE)
    extend(sampled)
    every = np.arange(n)
    rest = every[every % STRIDE > 0]
    shared[rest] = np.maximum(shared[rest - rest % STRIDE] - rest % STRIDE, 0)
    extend(rest[shared[rest] < most])
    end = n - np.maximum(every, before)  # what lies past the buffer is not shared
    return np.minimum(np.minimum(shared, end), most)[order]
