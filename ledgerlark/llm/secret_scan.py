"""Secret scan: passwords, keys and tokens in whole texts.

The expressions of all rules form one automaton that reads every byte once and tells
where their matches end. Each end is followed back to where its match may have begun;
within that stretch alone, the rule's own expression settles start and length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.automaton import END_OF_TEXT, Automaton
from ledgerlark.llm.tables import over_batches
from ledgerlark.llm.text_arrays import Texts, texts_of


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` is dropped if its ``group`` has fewer than ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----(?:[A-Za-z0-9+/=\x20\t-\r]*-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"),
)


@cache
def _automaton(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([r.pattern for r in rules])


class Scanner:
    """Finds the spans of ``rules`` in texts; travels to the tasks ready-made."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.automaton = _automaton(rules)
        self.exact = [re.compile(r.pattern, re.ASCII) for r in rules]

    def of_column(self, column: pa.Array) -> Iterator[tuple[Texts, list[list[dict]]]]:
        for texts in texts_of(column, 4 << 20):
            # a byte after each text keeps matches inside it
            data = np.full(len(texts.data) + len(texts), END_OF_TEXT, np.uint8)
            data[np.arange(len(texts.data)) + np.repeat(np.arange(len(texts)), np.diff(texts.offsets))] = texts.data
            begins = texts.offsets + np.arange(len(texts) + 1)
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
            for i, starts, ends in self.automaton.stretches(data):
                rule, owners = self.rules[i], np.searchsorted(begins, starts, "right") - 1
                for owner, start, end in zip(owners.tolist(), starts.tolist(), ends.tolist(), strict=True):
                    for m in self.exact[i].finditer(data[start:end].tobytes().decode("ascii")):
                        if len(m[rule.group]) >= rule.least:
                            found[owner].append((start + m.start(), i, start + m.end()))
            yield texts, [self._in_chars(data[begins[t]:begins[t + 1]], int(begins[t]), spans) if spans else [] for t, spans in enumerate(found)]

    def _in_chars(self, data: np.ndarray, begin: int, spans: list[tuple[int, int, int]]) -> list[dict]:
        """Spans of bytes, counted from ``begin``, as spans of code points."""
        before = np.cumsum(data & 0xC0 != 0x80)
        return [{"kind": self.rules[i].kind, "start": int(before[a - begin]) - 1, "end": int(before[b - begin]) - 1} for a, i, b in sorted(spans)]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets per row: ``doc_id`` and ``spans``, an array of (kind, start,
    end) in code points, end exclusive, ordered by start, then as rules are listed.

    Matches of one kind are leftmost and don't overlap; those of two kinds may. Null
    and empty text have no spans. Every row is scanned, repeated ones too."""
    scanner = Scanner(rules)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def step(batches):
        for batch in batches:
            for texts, found in scanner.of_column(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(found, span)], names=["doc_id", "spans"])

    return over_batches(docs.select(F.col(doc_id).cast("long"), text), step, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; spans that overlap
    or touch become one mark. All rows and columns stay; null text stays null."""
    scanner, at = Scanner(rules), docs.columns.index(text)

    def without(text: str, spans: list[dict]) -> str:
        parts, done = [], 0
        for s in spans:
            if s["start"] > done or not parts:
                parts.append(text[done:s["start"]])
            done = max(done, s["end"])
        return mark.join([*parts, text[done:]])

    def step(batches):
        for batch in batches:
            old, new = batch.column(at), {}
            for texts, found in scanner.of_column(old):
                new |= {texts.first + i: without(texts.bytes_of(i).decode(), spans) for i, spans in enumerate(found) if spans}
            if new:
                hit = np.zeros(len(old), bool)
                hit[list(new)] = True
                old = pc.replace_with_mask(old, pa.array(hit), pa.array(list(new.values()), old.type))
            yield pa.RecordBatch.from_arrays([old if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names)

    return over_batches(docs, step, docs.schema)


def span_list(kinds: list[str] | None = None):
    """``spans`` (of some kinds) as text: ``kind:start:end``, joined by commas."""
    spans = F.col("spans")
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def kind_count(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
