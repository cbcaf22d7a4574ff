"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x100000001B3


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class _Powers:
    """Powers of an odd step and of its inverse modulo 2**64, as long as the longest text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length > len(cls.up):
            size = 2 * length
            cls.up, cls.down = (np.cumprod(np.append(np.uint64(1), np.full(size, step, np.uint64)))
                                for step in (_STEP, pow(_STEP, -1, 2**64)))
        return cls.up[:length], cls.down


def word_hashes(text: str, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    """A hash of each lower-case word; ASCII white space separates words.

    Hashes of the first bytes of longer words follow, for each length in ``beginnings``.
    """
    return placed_word_hashes(text.lower().encode("utf-8", "surrogatepass"), beginnings)[1]


def placed_word_hashes(text: bytes, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The place where each word starts, and the hashes that ``word_hashes`` gives."""
    data = np.frombuffer(text, np.uint8)
    blank = np.ones(len(data) + 2, np.int8)
    blank[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.diff(blank)
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = _Powers.of(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up, out=total[1:])
    parts = [(starts, ends, 0)] + [(starts[ends - starts > n], starts[ends - starts > n] + n, 1 << 32) for n in beginnings]
    return (np.concatenate([start for start, _, _ in parts]),
            mixed(np.concatenate([(total[end] - total[start]) * down[start] + (end - start + kind).astype(np.uint64)
                                  for start, end, kind in parts])))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, or of all words if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    out = words[:count].copy()
    for i in range(1, width):
        out = out * _ODD + words[i:count + i]
    return mixed(out)
