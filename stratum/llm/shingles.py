"""Word shingles of texts as sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 1 << 62, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> None:
        if len(self.up) < size:
            size = 1 << size.bit_length()
            for name, step in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
                steps = np.full(size, step, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def hash_sums(letters: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`range_hashes` takes the hash of any range of bytes."""
    _POWERS.upto(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTE[letters] * _POWERS.up[: len(letters)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to before ``ends``; equal bytes have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _POWERS.down[starts])


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles of five words.

    Words are runs without ASCII white space, A-Z lower-cased. A text of
    fewer words is one shingle; one without words has none.
    """
    letters = np.frombuffer(text.encode().lower(), np.uint8)  # bytes.lower() changes A-Z only
    gaps = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
    starts, ends = gaps[::2], gaps[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    words = range_hashes(hash_sums(letters), starts, ends)
    count = max(1, len(words) - WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for i in range(min(WORDS, len(words))):
        shingles += words[i : i + count] * _PLACE[i]
    if len(words) < WORDS:  # never equal to a longer text's shingle
        shingles += np.uint64(len(words))
    return np.unique(mixed(shingles))
