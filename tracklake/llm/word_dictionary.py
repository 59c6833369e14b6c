"""Checksums of the words of many texts, and of runs of them, from an Aho-Corasick dictionary."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from tracklake.llm.words import TO_WORDS

_SPACE = np.uint32(crc32(b" "))


def _byte_tables() -> list[np.ndarray]:
    """For each n, tables that turn a text's CRC into that of the text and 2^n zero bytes, up to its constant part."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = (register >> 1) ^ np.where(register & 1, np.uint32(0xEDB88320), np.uint32(0))
    basis = [np.arange(256, dtype=np.uint32) << np.uint32(8 * n) for n in range(4)]
    tables = [np.array([register[b & 255] ^ (b >> 8) for b in basis])]
    for _ in range(31):
        tables.append(np.array([_shift(_shift(b, tables[-1]), tables[-1]) for b in basis]))
    return tables


def _shift(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def joined_crcs(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """CRC-32 of texts put together from two parts, given those of the parts and the right parts' bytes."""
    for n in range(int(sizes.max(initial=0)).bit_length()):
        left = np.where(sizes >> n & 1, _shift(left, tables[n]), left)
    return left ^ right


class WordDictionary:
    """An automaton of distinct words, each between two spaces, that carry their CRC-32 and their length.

    The words are those of the first texts scanned, up to ``limit``. A word that the
    automaton doesn't hold gets its checksum by itself, so results never depend on which
    words it holds.
    """

    def __init__(self, limit: int = 50_000) -> None:
        self.limit = limit
        self.automaton = None
        self.tables = _byte_tables()

    def _learn(self, words: set[str]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for word in sorted(words)[: self.limit]:
            self.automaton.add_word(f" {word} ", len(word) << 32 | crc32(word.encode("latin-1")))
        self.automaton.make_automaton()

    def scan(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(crcs, sizes, starts): text i has words starts[i] to starts[i + 1]; a NULL text has none.

        Words are lower-cased runs of ASCII digits, letters and any other characters.
        """
        split = [(text or b"").translate(TO_WORDS).split() for text in texts]
        starts = np.append(0, np.cumsum([len(words) for words in split]))
        line = b" ".join([b"", *(word for words in split for word in words), b""]).decode("latin-1")
        if not starts[-1]:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), starts
        if self.automaton is None:
            self._learn(set(line[1:-1].split(" ")))
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        found = np.fromiter((x for pair in self.automaton.iter(line) for x in pair), np.int64).reshape(-1, 2)
        at = np.searchsorted(spaces, found[:, 0]) - 1  # a match ends with the space after its word
        crcs, known = np.zeros(starts[-1], np.uint32), np.zeros(starts[-1], bool)
        crcs[at], known[at] = (found[:, 1] & 0xFFFFFFFF).astype(np.uint32), True
        sizes = np.diff(spaces) - 1
        sizes[at] = found[:, 1] >> 32
        rest = np.flatnonzero(~known)
        crcs[rest] = [crc32(line[a + 1 : b].encode("latin-1")) for a, b in zip(spaces[rest].tolist(), spaces[rest + 1].tolist(), strict=True)]
        return crcs, sizes, starts

    def runs(self, texts: list[bytes | None], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(crcs, texts, words): checksums of all runs of 1 to ``most`` words joined by a space, the text of each, and words by text."""
        words, sizes, starts = self.scan(texts)
        of = np.repeat(np.arange(len(texts)), np.diff(starts))
        now, crcs, owners = words, [words], [of]
        for n in range(1, most):
            now = joined_crcs(now[:-1], np.full(max(len(now) - 1, 0), _SPACE), np.ones(max(len(now) - 1, 0), np.int64), self.tables)
            now = joined_crcs(now, words[n:], sizes[n:], self.tables)
            inside = of[n:] == of[: max(len(of) - n, 0)]
            crcs.append(now[inside])
            owners.append(of[n:][inside])
        return np.concatenate(crcs), np.concatenate(owners), np.diff(starts)
