"""Suffix arrays by induced sorting, and the common prefixes of their neighbours.

A suffix is smaller (S) or larger (L) than the next one. The S suffixes that follow an
L suffix, the leftmost smaller ones, are sorted first; the order of all others is
induced from theirs, bucket by bucket, in two linear passes. Each pass handles all the
suffixes that a bucket sends out at once.
"""

from __future__ import annotations

import numpy as np

from ledgerlark.llm.text_arrays import mix, span_hashes


def _ranks_in_order(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order of ``chars``, their place among equal ones, and how many of each there are."""
    order = np.argsort(chars, kind="stable")
    counts = np.bincount(chars, minlength=257)
    return order, np.arange(len(chars)) - np.repeat(np.cumsum(counts) - counts, counts), counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in theirs."""
    counts = np.bincount(text, minlength=257)
    ends = np.cumsum(counts)
    heads, tails = ends - counts, ends.copy()
    out = np.full(len(text), -1, np.int64)

    order, rank, n = _ranks_in_order(text[leftmost])
    chars = text[leftmost][order]
    placed = ends - n
    out[placed[chars] + rank] = leftmost[order]

    filled = heads.copy()
    for c in np.flatnonzero(counts):  # larger suffixes, from the smallest character up
        at = heads[c]
        while True:
            upto = filled[c]
            here = out[at:upto] if at < upto else out[placed[c]:ends[c]]
            before = here[here > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                order, rank, n = _ranks_in_order(text[before])
                out[filled[text[before][order]] + rank] = before[order]
                filled += n
            if at >= upto:
                break
            at = upto

    out[0] = len(text) - 1
    for c in np.flatnonzero(counts)[::-1]:  # smaller suffixes, from the largest character down
        at = ends[c]
        while True:
            upto = tails[c]
            here = out[upto:at][::-1] if upto < at else out[heads[c]:filled[c]][::-1]
            before = here[here > 0] - 1
            before = before[smaller[before]]
            if len(before):
                order, rank, n = _ranks_in_order(text[before])
                out[tails[text[before][order]] - 1 - rank] = before[order]
                tails -= n
            if upto >= at:
                break
            at = upto
    return out


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffixes of a string of numbers in order, by doubling the length that ranks stand
    for. (Its alphabet is nearly as long as itself, so buckets would hold next to nothing.)"""
    rank, reach = names.astype(np.int64), 1
    while True:
        follow = np.zeros(len(rank), np.int64)
        follow[:-reach] = rank[reach:] + 1
        keys = rank * (len(rank) + 2) + follow
        order = np.argsort(keys, kind="stable")
        new = np.zeros(len(rank), np.int64)
        new[order[1:]] = np.cumsum(keys[order[1:]] != keys[order[:-1]])
        rank, reach = new, reach * 2
        if rank[order[-1]] == len(rank) - 1:
            return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte array, in the order of the suffixes."""
    if len(data) < 2:
        return np.arange(len(data))
    text = np.append(data.astype(np.int64) + 1, 0)  # ends with the smallest character
    change = np.sign(np.diff(text))
    # equal neighbours are of the kind of the next that differ
    at = np.where(change != 0, np.arange(len(change)), len(change))
    smaller = np.append(change[np.minimum.accumulate(at[::-1])[::-1]] > 0, True)
    leftmost = 1 + np.flatnonzero(smaller[1:] & ~smaller[:-1])

    order = _induce(text, smaller, leftmost)
    number = np.full(len(text), -1, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    order = number[order]
    order = order[order >= 0]  # now sorted by the part up to the next leftmost smaller one
    ends = np.append(leftmost[1:] + 1, len(text))
    part = span_hashes(mix(text.astype(np.uint64)), leftmost, ends)[order]
    names = np.zeros(len(leftmost), np.int64)
    names[order[1:]] = np.cumsum(part[1:] != part[:-1])
    if names[order[-1]] < len(leftmost) - 1:
        order = _order_of_names(names)
    return _induce(text, smaller, leftmost[order])[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, gap: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``; a ``gap``
    byte equals nothing.

    In the text's order, each value is at least the last one less one, and exactly that
    where both suffixes follow equal bytes. Only the others are compared."""
    before = np.empty(len(order), np.int64)
    before[order] = np.concatenate([[-1], order[:-1]])
    at = np.arange(len(data))
    follow_equal = (before > 0) & (at > 0)
    follow_equal[1:] &= (data[:-1] == data[before[1:] - 1]) & (data[:-1] != gap)
    live = np.flatnonzero(~follow_equal & (before >= 0))
    shared = np.zeros(len(data), np.int64)
    k = 0
    while len(live):
        a, b = live + k, before[live] + k
        live = live[(np.maximum(a, b) < len(data)) & (data[np.minimum(a, len(data) - 1)] == data[np.minimum(b, len(data) - 1)]) & (data[np.minimum(a, len(data) - 1)] != gap)]
        k += 1
        shared[live] = k
    last = np.maximum.accumulate(np.where(follow_equal, 0, at))
    return (shared[last] + last - at)[order]
