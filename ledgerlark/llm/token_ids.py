"""Token ids of whole texts, for batches of them, by a tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa

from ledgerlark.llm.text_arrays import Texts, texts_of

_GUESS_BITS = 22


class TextEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library.

    A tokenizer that drops white space encodes each word for itself. Then every
    distinct word is encoded once and its ids are looked up from there on; ``words``
    bounds how many are remembered at a time. Other tokenizers get whole texts."""

    _shared: ClassVar[dict[str, TextEncoder]] = {}

    @classmethod
    def of(cls, path: str) -> TextEncoder:
        """The encoder of this process, which keeps its words from task to task."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def __init__(self, path: str, words: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are shared among tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.limit = words

        def ids(text: str) -> list[int]:
            return self._encode([text])[0]

        self.by_word = ids("once") + ids("Upon!") == ids("\n once \t\x0b  Upon!\x0c")
        self.lower = ids("UPON") == ids("upon")
        tails = ",.;:!?#$%&*)"
        self.tails = tails.encode() if all(ids("upon" + c) == ids("upon") + ids(c) for c in tails) else b""
        # a character with one id of its own keeps words apart when many are encoded at once
        self.apart, self.apart_id = next(((c, ids(c)[0]) for c in "§¶¤•†‡°±¬" if len(ids(c)) == 1), ("", -1))
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins = self.lengths = np.zeros(0, np.int64)
        self.guess = np.zeros(1 << _GUESS_BITS, np.int32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words among the known ones, and which of the words are unknown."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        at = self.guess[hashes >> np.uint64(64 - _GUESS_BITS)]
        missed = np.flatnonzero(self.known[at] != hashes)  # the place of another word, or of none
        at[missed] = np.minimum(np.searchsorted(self.known, hashes[missed]), len(self.known) - 1)
        return at, missed[self.known[at[missed]] != hashes[missed]]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each word has."""
        if not self.apart or any(self.apart in w for w in words):
            ids = self._encode(words)
            return np.fromiter((i for x in ids for i in x), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))
        ids = np.array(self._encode([f" {self.apart} ".join([*words, ""])])[0], np.uint32)
        ends = np.flatnonzero(ids == self.apart_id)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        parts = [self._encode_words(words[i:i + 1000]) for i in range(0, len(words), 1000)]
        ids, lengths = (np.concatenate(p) for p in zip(*parts, strict=True))
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.begins, self.lengths = np.concatenate([self.begins, begins])[order], np.concatenate([self.lengths, lengths])[order]
        self.guess[self.known >> np.uint64(64 - _GUESS_BITS)] = np.arange(len(known))

    def encode(self, column: pa.Array) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
        """Slices of the column with the ids of their texts, one after another, and
        the bounds of each text's ids."""
        for texts in texts_of(column, 4 << 20):
            if not self.by_word:
                ids = self._encode([texts.bytes_of(i).decode() for i in range(len(texts))])
                yield texts, np.array([i for x in ids for i in x], np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
                continue
            words = texts.words(self.lower, self.tails)
            if len(self.known) > self.limit:
                self._forget()
            at, new = self._find(words.hashes)
            if len(new):
                distinct, first = np.unique(words.hashes[new], return_index=True)
                first, data = new[first], texts.data.tobytes()
                self._learn(distinct, [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.stops[first].tolist(), strict=True)])
                at, _ = self._find(words.hashes)
            begins, lengths = self.begins[at], self.lengths[at]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            yield texts, self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)], ends[words.bounds]
