"""Hashed byte n-grams of many words at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, starts): word i is data[starts[i]:starts[i + 1]]."""
    words = pa.concat_arrays([words.cast(pa.binary())])  # drops a slice's offset
    starts = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, words.offset * 4).astype(np.int64)
    data = words.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def grams(words: pa.Array, widths: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (codes, owners, starts) for whole words and for each width.

    codes[starts[i]:starts[i + 1]] are the hashed n-grams of word owners[i]; only words
    that have some are listed. An n-gram at a word's start or end differs from the
    same bytes inside it. Codes have ``bits`` bits.
    """
    data, starts = word_bytes(words)
    lengths = np.diff(starts)
    owners = np.flatnonzero(lengths)
    if not len(owners):
        return
    shift = np.uint64(64 - bits)
    place = np.arange(len(data))
    begin = np.repeat(starts[:-1], lengths)
    left = np.repeat(starts[1:], lengths) - place  # bytes up to the word's end
    value = np.zeros(len(data), np.uint64)
    letters = mix((data.astype(np.uint64) + np.uint64(1)) * _ODD + (place - begin).astype(np.uint64))
    yield (mix(np.add.reduceat(letters, starts[owners])) >> shift).astype(np.int64), owners, np.arange(len(owners) + 1)
    first = place == begin
    for width in range(1, min(max(widths, default=0), len(data)) + 1):
        # value[i] covers the bytes i..i+width-1; beyond the data it is not used
        inner = value[: len(data) - width + 1]
        inner *= _ODD
        inner += data[width - 1 :]
        inner += np.uint64(1)
        if width in widths and (fits := np.flatnonzero(left >= width)).size:
            edge = (first[fits] + 2 * (left[fits] == width) + (width << 4)).astype(np.uint64)
            owners = np.flatnonzero(lengths >= width)
            ends = np.zeros(len(owners) + 1, np.int64)
            np.cumsum(lengths[owners] - width + 1, out=ends[1:])
            yield (mix(value[fits] + edge * _ODD) >> shift).astype(np.int64), owners, ends
