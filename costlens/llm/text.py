"""Vectorised views of whole texts: words, lines and their hashes, for work inside tasks.

Texts arrive as Arrow string arrays and stay one byte buffer, so a pass over
them costs a few array operations instead of Python objects per word.  A word
is a run of bytes other than space and ``\\x09``-``\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i up to at least n - 1, kept between calls."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        held = np.full(size, base, np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        _powers[base] = held
    return held[:n]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (splitmix64 finaliser); each seed gives another order of the same values."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, "Texts"]]:
    """Cut an Arrow string array into runs of about `size` bytes: (first row, texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, Texts(data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


class Texts:
    """Several texts in one byte buffer; `at` holds their bounds."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at, self.n = data, at, len(at) - 1

    def take(self, held: np.ndarray) -> "Texts":
        """Only the texts marked in `held`."""
        size = np.diff(self.at)
        return Texts(self.data[np.repeat(held, size)], np.concatenate([[0], np.cumsum(size[held])]))

    def lowered(self) -> "Texts":
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.at)

    def words(self) -> "Runs":
        """Maximal runs of non-space bytes; none crosses a text's bound."""
        return Runs(self, ~SPACE[self.data])

    def lines(self) -> "Runs":
        """Non-empty lines, cut at ``\\n``."""
        return Runs(self, self.data != 10)


class StringHash:
    """64-bit hashes of any substrings of one buffer, equal for equal strings."""

    def __init__(self, data: np.ndarray):
        self._total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._total[end] - self._total[start]) * powers(INVERSE, len(self._total))[start])


class Runs:
    """Runs of marked bytes, with the text each belongs to; `cut` says where else a run ends."""

    def __init__(self, texts: Texts, marked: np.ndarray, cut: np.ndarray | None = None):
        self.texts = texts
        edge = np.zeros(len(marked) + 1, bool)
        edge[1:-1] = marked[1:] != marked[:-1]
        edge[texts.at] = True
        if cut is not None:
            edge |= cut
        cuts = np.flatnonzero(edge)
        held = marked[cuts[:-1]] if len(marked) else np.zeros(0, bool)
        self.start, self.end = cuts[:-1][held], cuts[1:][held]
        self.first = np.searchsorted(self.start, texts.at)  # of each text's runs; one more at the end
        self.count = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts.n), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each run's bytes, the same wherever it stands."""
        return StringHash(self.texts.data)(self.start, self.end)


def windows(words: Runs, hashes: np.ndarray, width: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` successive words of a text, and each text's bounds in them.

    With `whole`, a text of fewer words gives one window over all of them.
    """
    count = np.maximum(words.count - width + 1, 0)
    if whole:
        count = np.where(words.count > 0, np.maximum(count, 1), 0)
    at = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(at[-1]) + np.repeat(words.first[:-1] - at[:-1], count)
    end = np.repeat(words.first[1:], count)
    out = np.zeros(at[-1], np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        word = padded[start + k]
        out = out * np.uint64(BASE) + (word if not whole else np.where(start + k < end, word, np.uint64(0)))
    return mixed(out), at
