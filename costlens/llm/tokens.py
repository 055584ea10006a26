"""Byte-pair token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

from costlens.llm.text import SPACE, Runs, Texts

#: How the vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces outside ASCII; words next to them depend on their neighbours.
OTHER_SPACE = re.compile("|".join(chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)).encode())
#: Distinct words remembered by a task.
MOST_HELD = 500_000


class Encoder:
    """Token ids by the ranks of a byte-level vocabulary, given as the content of a ``.tiktoken`` file.

    No merge crosses from a word into the space after it, so a text is cut
    there and equal pieces get equal ids.  Strings of special tokens in a text
    are ordinary text.
    """

    def __init__(self, ranks: bytes):
        held = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._plain = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=held, special_tokens={})
        self._size = np.zeros(max(held.values()) + 1, np.int64)
        self._size[list(held.values())] = [len(x) for x in held]
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # of known pieces, in order, with the bounds of their ids
        self._first = self._last = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces of `data` and give the bounds of their ids.

        Those that start with a space and end with a word are encoded as one text, whose ids are then parted.
        """
        first, last = np.zeros(len(start), np.int32), np.zeros(len(start), np.int32)
        apart = SPACE[data[start]] & ~SPACE[data[end - 1]]
        size = (end - start)[apart]
        done = np.cumsum(size)
        together = data[np.arange(size.sum()) + np.repeat(start[apart] - done + size, size)].tobytes()
        found = [self._plain.encode_to_numpy(together.decode())]
        last[apart] = np.searchsorted(np.cumsum(self._size[found[0]]), done) + 1
        first[apart] = np.append(0, last[apart])[:-1]
        total = len(found[0])
        for k in np.flatnonzero(~apart).tolist():
            found.append(self._plain.encode_to_numpy(data[start[k] : end[k]].tobytes().decode()))
            first[k], last[k] = total, total + len(found[-1])
            total = last[k]
        before = len(self._ids)
        self._ids = np.concatenate([self._ids, *found])
        return first + before, last + before

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's bounds in it."""
        data = texts.data
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            white = SPACE[data]
            cut[1:-1] = white[1:] & ~white[:-1]
        for k in {int(np.searchsorted(texts.at, m.start(), "right")) - 1 for m in OTHER_SPACE.finditer(data.tobytes())}:
            cut[texts.at[k] : texts.at[k + 1]] = False
        pieces = Runs(texts, np.ones(len(data), bool), cut)
        hashes = pieces.hashes()
        order = np.argsort(hashes)  # any of equal pieces serves as their example, so the order need not be stable
        ordered = hashes[order]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        example, listed, where = order[new], ordered[new], np.empty(len(order), np.int64)
        where[order] = np.cumsum(new) - 1
        if len(self._keys) > MOST_HELD:
            self._forget()
        place = np.searchsorted(self._keys, listed)
        unknown = np.append(self._keys, np.uint64(0))[place] != listed
        unknown |= place == len(self._keys)
        if unknown.any():
            first, last = self._learn(data, pieces.start[example[unknown]], pieces.end[example[unknown]])
            at = place[unknown]
            self._keys, self._first, self._last = (np.insert(x, at, y) for x, y in ((self._keys, listed[unknown]), (self._first, first), (self._last, last)))
            place += np.cumsum(unknown) - unknown
        first, size = self._first[place], (self._last - self._first)[place]
        count = size[where].astype(np.int64)
        done = np.cumsum(count)
        ids = self._ids[np.arange(count.sum()) + np.repeat(first[where] - done + count, count)]
        return ids, np.concatenate([[0], done])[pieces.first]
