"""Words of texts, one by one or for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and turns every other byte below 0x80 that is no digit or letter into a space.
TO_WORDS = bytes(
    c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32
    for c in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and any non-ASCII characters of a UTF-8 text."""
    return text.translate(TO_WORDS).split()


def split_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(starts, codes, words): text i holds words[codes[starts[i]:starts[i + 1]]].

    Texts are cut at ASCII white space; a NULL text has no words, and an edge of
    white space may give an empty word.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=starts[1:])
    return starts, coded.indices.to_numpy(), coded.dictionary


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Row sums of values[starts[i]:starts[i + 1]] along the first axis; 0 for empty runs."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough for several arrays of their words: of few rows and of few bytes."""
    for batch in batches:
        parts = [batch.slice(start, rows) for start in reversed(range(0, batch.num_rows, rows))]
        while parts:
            part = parts.pop()
            half = part.num_rows // 2
            if half and part.nbytes > size:
                parts += [part.slice(half), part.slice(0, half)]
            else:
                yield part
