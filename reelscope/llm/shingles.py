"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words end at ASCII white space, A-Z count as a-z."""
    codes = np.frombuffer(text.encode("utf-8", "replace").lower() + b" ", np.uint8)
    space = _SPACE[codes]
    ends = np.flatnonzero(space)
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = ends > starts
    starts, ends = starts[filled], ends[filled]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    letters = codes[~space].astype(np.uint64) + np.uint64(1)
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    return _mixed(np.add.reduceat(letters * powers[place], first))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct shingles of ``width`` words, sorted; a shorter text is one shingle."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    shingles = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        shingles = _mixed(shingles * _BASE + words[i : i + count])
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum()) if len(b) else 0
