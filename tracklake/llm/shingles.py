"""Hashes of the five-word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.subwords import mix, word_bytes

WIDTH = 5
CHUNK = 1 << 20  # bytes hashed at once, about
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACES = mix(np.arange(1, WIDTH + 1, dtype=np.uint64)) | np.uint64(1)
#: Lower-cases A-Z; 0 for white space, else the byte plus one.
_CODES = np.array([0 if c in b" \t\n\r\x0b\x0c" else c + 33 if 65 <= c <= 90 else c + 1 for c in range(256)], np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts) of the words between white space; a NULL text has none."""
    data, starts = word_bytes(pc.fill_null(texts, ""))
    inside = (_CODES != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][np.diff(starts) > 0]
    first[heads] = inside[heads]
    begin = np.flatnonzero(first)
    counts = np.searchsorted(begin, starts)
    ends = np.append(begin, len(data))
    hashes, at = np.zeros(len(begin), np.uint64), 0
    while at < len(begin):
        after = max(at + 1, int(np.searchsorted(begin, begin[at] + CHUNK)))
        values = _CODES[data[begin[at] : ends[after]]]
        sizes = np.diff(ends[at : after + 1])
        place = np.arange(len(values)) - np.repeat(begin[at:after] - begin[at], sizes)
        powers = np.cumprod(np.full(int(sizes.max()), _ODD))
        hashes[at:after] = np.add.reduceat(values * powers[place], begin[at:after] - begin[at])
        at = after
    return mix(hashes), counts


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts): text i has the shingles hashes[starts[i]:starts[i + 1]], repeats included.

    A text of fewer than five words has one shingle, all its words; one without words has none.
    """
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    total = np.zeros(len(words), np.uint64)
    for j in range(min(WIDTH, len(words))):
        total[: len(words) - j] += words[j:] * _PLACES[j]
    sizes = np.where(counts > 0, np.maximum(counts - WIDTH + 1, 1), 0)
    bounds = np.append(0, np.cumsum(sizes))
    at = np.arange(bounds[-1]) + np.repeat(starts[:-1] - bounds[:-1], sizes)
    hashes = mix(total[at])
    for i in np.flatnonzero((counts > 0) & (counts < WIDTH)):
        own = words[starts[i] : starts[i + 1]]
        hashes[bounds[i]] = mix((own * _PLACES[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))[0]
    return hashes, bounds
