"""One deterministic automaton for many regular expressions.

The expressions are turned into a nondeterministic automaton, made deterministic by
subset construction and minimised. What is left are arrays: a class per byte and the
next state per state and class. One pass over the bytes finds the ends of matches of
all rules together, and the stretches of text that their matches can't leave.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_
from re import _parser as parser  # the standard library's syntax trees of expressions

import numpy as np

END_OF_TEXT = 0xFF  # never occurs in UTF-8; takes every state back to the start


class _Nfa:
    """States with byte-set edges and free edges, built from a syntax tree."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.begins: list[int] = []  # first state of each rule

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, tree, start: int, fold: bool) -> int:
        """Append ``tree`` after ``start``; returns the state after it."""
        for kind, value in tree:
            kind = str(kind)
            if kind in ("LITERAL", "IN"):
                chars = {value} if kind == "LITERAL" else set().union(*(range(v[0], v[1] + 1) if str(k) == "RANGE" else {v} for k, v in value))
                if fold:
                    chars |= {ord(f(chr(c))) for c in chars if chr(c).isalpha() for f in (str.lower, str.upper)}
                after = self.state()
                self.edges[start].append((frozenset(chars), after))
                start = after
            elif kind == "SUBPATTERN":
                start = self.add(value[3], start, fold or bool(value[1] & re.IGNORECASE))
            elif kind == "BRANCH":
                after = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold)].append(after)
                start = after
            elif kind == "MAX_REPEAT":
                least, most, body = value
                if most == parser.MAXREPEAT and start not in self.begins:
                    least = min(least, 1)
                for _ in range(least):
                    start = self.add(body, start, fold)
                if most == parser.MAXREPEAT:
                    again = self.state()
                    self.free[start].append(again)
                    self.free[self.add(body, again, fold)].append(again)
                    start = again
                else:
                    after = self.state()
                    for _ in range(most - least):
                        self.free[start].append(after)
                        start = self.add(body, start, fold)
                    self.free[start].append(after)
                    start = after
            else:
                raise ValueError(f"unsupported in a rule: {kind}")
        return start


def _numbered(rows: np.ndarray) -> np.ndarray:
    """A number per row, equal for equal rows."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(row.tobytes(), len(numbers)) for row in np.ascontiguousarray(rows)])


class Automaton:
    """Finds matches of ``patterns`` (ASCII expressions without anchors, look-arounds or
    negated sets).

    Open repeats such as ``x{20,}`` count only where a pattern begins with one. Behind
    other characters they are read as ``x+``, since the counts of several rules would
    multiply the states; the lengths are for the caller to check."""

    def __init__(self, patterns: list[str]):
        nfa, finals = _Nfa(), []
        for pattern in patterns:
            nfa.begins.append(nfa.state())
            finals.append(nfa.add(parser.parse(pattern), nfa.begins[-1], False))

        # sets of states are the bits of an integer
        closed = []
        for state in range(len(nfa.free)):
            seen, todo = {state}, [state]
            while todo:
                more = set(nfa.free[todo.pop()]) - seen
                seen |= more
                todo += more
            closed.append(sum(1 << s for s in seen))
        start = reduce(or_, (closed[s] for s in nfa.begins))
        if any(closed[to] & start for edges in nfa.edges for _, to in edges) or any(start >> f & 1 for f in finals):
            raise ValueError("a rule can't begin with something that may be left out")

        # bytes that no edge tells apart form one class
        sets = sorted({chars for edges in nfa.edges for chars, _ in edges}, key=sorted)
        keys = [tuple(b in chars for chars in sets) for b in range(256)]
        classes = {k: i for i, k in enumerate(dict.fromkeys(keys))}
        self.byte_class = np.array([classes[k] for k in keys], np.int32)
        samples = [keys.index(k) for k in classes]
        self.byte_class[END_OF_TEXT] = len(samples)
        reached = [[reduce(or_, (closed[to] for chars, to in edges if byte in chars), start) for byte in samples] for edges in nfa.edges]

        numbers, todo, rows = {start: 0}, [start], []
        for here in todo:  # subset construction; a match may begin at any byte
            members = [reached[s] for s in range(here.bit_length()) if here >> s & 1]
            row = []
            for masks in zip(*members, strict=True):
                there = reduce(or_, masks)
                if there not in numbers:
                    numbers[there] = len(numbers)
                    todo.append(there)
                row.append(numbers[there])
            rows.append([*row, 0])
        table = np.array(rows, np.int32)
        ends = [*nfa.begins[1:], len(nfa.edges)]
        own = [(1 << b) - (1 << a) & ~start for a, b in zip(nfa.begins, ends, strict=True)]
        rules = np.array([sum(1 << r for r, f in enumerate(finals) if states >> f & 1) for states in todo], np.int64)
        live = np.array([sum(1 << r for r, o in enumerate(own) if states & o) for states in todo], np.int64)

        # minimise: split blocks of states until members agree on the blocks they lead to
        block = _numbered(np.column_stack([rules, live]))
        while True:
            finer = _numbered(np.column_stack([block, block[table]]))
            if finer.max() == block.max():
                break
            block = finer
        # number blocks so that matching ones come last, and the start first
        _, first = np.unique(block, return_index=True)
        order = np.lexsort((first != first[block[0]], rules[first] != 0))
        rank = np.argsort(order)
        self.rules, self.live = rules[first][order], live[first][order]
        self.width = table.shape[1]
        self.least_match = int(np.searchsorted(self.rules != 0, True)) * self.width
        self.next = (rank[block[table[first][order]]] * self.width).astype(np.int32).ravel()

    def _read(self, data: np.ndarray, step: int) -> np.ndarray:
        """The state after each byte, a column per ``step`` bytes.

        The columns are read side by side, each from the start state. Where the one
        before ends in another state, reading is repeated from that one until both
        readings agree, so the result is that of one pass."""
        lanes = max(1, -(-len(data) // step))
        chars = np.full(lanes * step, self.width - 1, np.int32)
        chars[:len(data)] = self.byte_class[data]
        chars = np.ascontiguousarray(chars.reshape(lanes, step).T)
        seen = np.empty_like(chars)
        state = np.zeros(lanes, np.int32)
        for i in range(step):
            state = self.next[state + chars[i]]
            seen[i] = state
        begun = np.zeros(lanes, np.int32)
        while True:
            begins = np.concatenate([[0], seen[-1, :-1]]).astype(np.int32)
            lane = np.flatnonzero(begins != begun)
            if not len(lane):
                break
            state, begun = begins[lane], begins
            for i in range(step):
                state = self.next[state + chars[i, lane]]
                other = state != seen[i, lane]
                lane, state = lane[other], state[other]
                if not len(lane):
                    break
                seen[i, lane] = state
        return seen

    def scan(self, data: np.ndarray, step: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Positions of bytes at which matches end, and the rules (a bit each) they match."""
        seen = self._read(data, step)
        at, lane = np.nonzero(seen >= self.least_match)
        return lane * step + at, self.rules[seen[at, lane] // self.width]

    def stretches(self, data: np.ndarray, step: int = 1024) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each rule that matches: its number, and starts and ends of the stretches
        of ``data`` that hold its matches. A stretch reaches from where a match may have
        begun to where none can go on, so no match lies across its borders."""
        seen = self._read(data, step)
        at, lane = np.nonzero(seen >= self.least_match)
        if not len(at):
            return
        rules, at = self.rules[seen[at, lane] // self.width], lane * step + at
        seen = seen.T.ravel()[:len(data)] // self.width
        for rule in np.flatnonzero(np.bitwise_or.reduce(rules) >> np.arange(63) & 1).tolist():
            idle = np.flatnonzero((self.live >> rule & 1 == 0)[seen])
            idle = np.concatenate([[-1], idle, [len(data)]])
            behind = np.unique(np.searchsorted(idle, at[rules >> rule & 1 == 1]))
            yield rule, idle[behind - 1] + 1, idle[behind]
