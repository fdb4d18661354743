"""Web pages as sequences of text blocks, each with the path of tags that leads to it."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
_UNSEEN = frozenset("head noscript script select style svg template textarea title".split())


@dataclass
class Block:
    """``path`` holds the names, classes and ids of all tags around the text."""

    path: tuple[str, ...]
    text: str
    linked: float  # share of the text inside links


# Tags that may lack an end tag: what else they end where they begin, up to the tag around them.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
DEEP = 64  # longer paths hold each further name once


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []  # each with the path down to it
        self.inside: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    @property
    def path(self) -> tuple[str, ...]:
        return self.open[-1][1] if self.open else ()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.path, text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def end_tag(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open one of ``tags`` with all it holds, but nothing around ``within``."""
        if not any(self.inside[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in within:
                return
            if self.open[i][0] in tags:
                self.inside.subtract(t for t, _ in self.open[i:])
                del self.open[i:]
                return

    def end_head(self) -> None:
        """A head without an end tag ends where something begins that can't stand in it."""
        if self.open and self.open[-1][0] == "head":
            self.end_tag({"head"})

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.end_head()
        if tag not in _INLINE:
            self.end_block()
            if tag not in _EMPTY:  # a paragraph ends where another block begins
                self.end_tag({"p"})
            if tag in _ENDS:
                self.end_tag(*_ENDS[tag])
        if tag not in _EMPTY:
            path = self.path
            if tag not in _INLINE:
                marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                names = (tag, *re.findall(r"[a-z]+", marks))
                path += names if len(path) < DEEP else tuple(n for n in names if n not in path)
            self.open.append((tag, path))
            self.inside[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self.end_tag({tag})

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not any(self.inside[t] for t in _UNSEEN):
            self.parts.append(data)
            self.linked += len(data) if self.inside["a"] else 0


def read_blocks(html: str | None) -> list[Block]:
    """The page's blocks in order. Markup that isn't closed ends with the page."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


PATH_BINS, WORD_BINS = 96, 16
FEATURES = PATH_BINS + WORD_BINS + 6


def features(blocks: list[Block]) -> np.ndarray:
    """A vector per block: hashed path, hashed words, and a few measures of the text."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    for row, b in zip(out, blocks, strict=True):
        if b.path not in paths:
            paths[b.path] = vector = np.zeros(PATH_BINS, np.float32)
            for w in set(b.path):
                h = zlib.crc32(w.encode())
                vector[h % PATH_BINS] += 1 if h >> 20 & 1 else -1
        row[:PATH_BINS] = paths[b.path]
        words = b.text.split()
        bins = [zlib.crc32(w.encode()) % WORD_BINS for w in words]
        row[PATH_BINS:PATH_BINS + WORD_BINS] = np.bincount(bins, minlength=WORD_BINS) / len(words)
        row[-6:] = math.log1p(len(words)) / 4, b.linked, b.text[-1] in ".!?", b.text[0].isupper(), b.text.count(",") / (1 + len(words)), 1
    return out
