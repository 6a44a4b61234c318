"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTER = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least `size` powers of the rolling hash's base, and of its inverse."""
    return _powers(1 << int(size).bit_length())


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words start (one more at the end).

    Words are runs of bytes other than ASCII white space; a null has none.
    """
    texts = pa.array(texts.cast(pa.large_binary()).fill_null(b""))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    up, down = (p[:len(data)] for p in powers(len(data)))
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    starts = ends[:-1][ends[:-1] < ends[1:]]
    first[starts] = word[starts]
    last = word.copy()  # the last byte of each word
    last[:-1] &= ~word[1:] | first[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTER[data] * up)])
    return mix((sums[end + 1] - sums[begin]) * down[begin]), np.searchsorted(begin, ends)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words.

    A text with fewer words has one: its whole sequence. Without words: none.
    """
    hashes, bounds = word_hashes(texts)
    step = np.uint64(0xD6E8FEB86659FD93)
    run = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        run = mix(run * step + hashes[i:i + len(run)])
    out = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        if b - a >= words:
            out.append(np.unique(run[a:b - words + 1]))
        elif b > a:
            short = np.array([b - a], np.uint64)  # its length keeps it apart from full runs
            for i in range(a, b):
                short = mix(short * step + hashes[i:i + 1])
            out.append(short)
        else:
            out.append(run[:0])
    return out
