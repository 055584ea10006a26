"""Counts that describe whole documents, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from costlens.llm.text import Texts, mixed, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
CAPITALS = np.zeros(256, bool)
CAPITALS[65:91] = True
MARKS = np.zeros(256, bool)
MARKS[list(b".,;:!?")] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more within their owner, and all of those but one for each value."""
    keys = keys ^ mixed(owner.astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    again, spare = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[same]] = again[order[same + 1]] = True
    spare[order[same]] = True
    return again, spare


class Statistics:
    """Counts of several texts; each is computed when first asked for and kept."""

    def __init__(self, texts: Texts):
        self.texts, self._held = texts, {}

    def _once(self, name: str, make):
        if name not in self._held:
            self._held[name] = make()
        return self._held[name]

    def _bytes(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        total = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(total[self.texts.at])

    @property
    def words(self):
        return self._once("words", self.texts.words)

    @property
    def word_hashes(self) -> np.ndarray:
        return self._once("word_hashes", self.words.hashes)

    @property
    def n_words(self) -> np.ndarray:
        return self.words.count

    @property
    def chars(self) -> np.ndarray:
        """Code points."""
        return self._once("chars", lambda: self._bytes((self.texts.data & 0xC0) != 0x80))

    @property
    def word_chars(self) -> np.ndarray:
        """Code points in words."""

        def count():
            white = (self.texts.data == 0x20) | ((self.texts.data >= 9) & (self.texts.data <= 13))
            return self.chars - self._bytes(white)

        return self._once("word_chars", count)

    def share(self, table: np.ndarray) -> np.ndarray:
        """Bytes of a class, for each byte of the text."""
        return self._bytes(table[self.texts.data]) / np.maximum(np.diff(self.texts.at), 1)

    @property
    def n_symbols(self) -> np.ndarray:
        return self._once("n_symbols", lambda: self._bytes(SYMBOLS[self.texts.data]))

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        lines = self.texts.lines()
        words = np.searchsorted(self.words.start, np.stack([lines.start, lines.end]))
        held = words[1] > words[0]
        owner = lines.owner()[held]
        _, spare = repeats(lines.hashes()[held], owner)
        return np.bincount(owner, minlength=self.texts.n), np.bincount(owner[spare], minlength=self.texts.n)

    @property
    def n_lines(self) -> np.ndarray:
        """Lines with a word."""
        return self._once("lines", self._lines)[0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        return self._once("lines", self._lines)[1]

    @property
    def n_repeat_words(self) -> np.ndarray:
        """Words in windows of three that their text holds twice or more."""

        def count():
            grams, at = windows(self.words, self.word_hashes, 3)
            owner = np.repeat(np.arange(self.texts.n), np.diff(at))
            again, _ = repeats(grams, owner)
            first = np.flatnonzero(again) + (self.words.first[:-1] - at[:-1])[owner[again]]
            marked = np.zeros(len(self.words) + 1, np.int64)
            for k in range(3):
                marked[first + k] = 1
            return np.diff(np.concatenate([[0], np.cumsum(marked)])[self.words.first])

        return self._once("n_repeat_words", count)

    @property
    def n_distinct_words(self) -> np.ndarray:
        def count():
            owner = self.words.owner()
            _, spare = repeats(self.word_hashes, owner)
            return self.n_words - np.bincount(owner[spare], minlength=self.texts.n)

        return self._once("n_distinct_words", count)

    @property
    def n_wordlike(self) -> np.ndarray:
        """Words of which more than half the bytes are letters."""

        def count():
            total = np.concatenate([[0], np.cumsum(LETTERS[self.texts.data])])
            w = self.words
            good = 2 * (total[w.end] - total[w.start]) > w.end - w.start
            return np.diff(np.concatenate([[0], np.cumsum(good)])[w.first])

        return self._once("n_wordlike", count)

    @property
    def longest_word(self) -> np.ndarray:
        out = np.zeros(self.texts.n, np.int64)
        held = self.n_words > 0
        if held.any():
            out[held] = np.maximum.reduceat(self.words.end - self.words.start, self.words.first[:-1][held])
        return out
