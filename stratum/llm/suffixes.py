"""Repeated strings in a byte collection, by intervals of a Burrows-Wheeler transform.

The suffixes are sorted to a fixed depth only. Breadth-first backward
extension then finds all intervals of suffixes that share a prefix of length
0, 1, 2, ... in turn: extending an interval of the strings ``w`` by a letter
``c`` gives that of ``cw``. An interval border met for the first time at length
``l`` parts two suffixes with ``l - 1`` common letters. The search stops at the
wanted length, so borders that are never met lie inside repeated strings.
"""

from __future__ import annotations

import numpy as np


#: Suffixes up to which an interval is extended by looking at each of them.
NARROW = 32


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` letters (prefix doubling)."""
    size, letters = len(text), int(text.max()) + 2
    rank, length = np.zeros(size, np.int64), 0
    while letters ** (length + 1) < 1 << 62:  # as many letters as one number holds
        rank *= letters
        rank[: size - length] += text[length:] + 1 if length < size else 0
        length += 1
    while True:
        order = np.argsort(rank)
        if length >= depth or length >= size:
            return order
        ordered = rank[order]
        number = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        rank[order] = number
        behind = rank[length:] + 1
        rank *= int(number[-1]) + 2
        rank[: size - length] += behind
        length *= 2


def equal_windows(text: np.ndarray, length: int) -> np.ndarray:
    """A class number per position: equal where the next ``length`` letters are equal.

    ``text`` holds small non-negative numbers and ends with a 0. Where the next
    ``length`` letters hold a 0 or pass the end, the number means nothing.
    """
    size = len(text)
    if not size:
        return np.empty(0, np.int64)
    order = sorted_suffixes(text, length + 1)
    before = text[order - 1]  # the transform; the letter before the first suffix is the last one
    by_letter = np.argsort(before.astype(np.uint16), kind="stable")
    first = before[by_letter]
    moved = np.empty(size, np.int64)  # place of the suffix that is one letter longer
    moved[by_letter] = np.arange(size)
    letters, starts = np.unique(first, return_index=True)
    places = np.split(by_letter, starts[1:])
    met = np.zeros(size + 1, bool)
    met[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        width = high - low
        one = moved[low[width == 1]]
        lows, highs = [one], [one + 1]
        few = (width > 1) & (width <= NARROW)
        if few.any():
            a, w = low[few], width[few]
            owner = np.repeat(np.arange(len(a)), w)
            to = moved[np.arange(len(owner)) + (a - np.cumsum(w) + w)[owner]]
            both = np.sort(owner * size + to)
            owner, to = both // size, both % size
            opens = np.concatenate([[True], (owner[1:] != owner[:-1]) | (first[to[1:]] != first[to[:-1]])])
            lows.append(to[opens])
            highs.append(to[np.append(np.flatnonzero(opens)[1:], len(to)) - 1] + 1)
        many = width > NARROW
        if many.any():
            for c, start in zip(places, starts):
                a, b = start + np.searchsorted(c, low[many]), start + np.searchsorted(c, high[many])
                lows.append(a[b > a])
                highs.append(b[b > a])
        low, high = np.concatenate(lows), np.concatenate(highs)
        new = ~(met[low] & met[high])  # an interval between known borders was extended before
        low, high = low[new], high[new]
        met[low] = met[high] = True
        if not len(low):
            break
    classes = np.empty(size, np.int64)
    classes[order] = np.cumsum(met[:-1])
    return classes
