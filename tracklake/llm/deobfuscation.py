"""Restoring words that were disguised with digits, symbols, repetition or spacing.

A disguised word is read as the output of a noisy channel: a writer had a plain word
in mind and replaced, repeated or separated some of its letters. The lattice of the
letters that each written character may stand for is searched with Viterbi's
algorithm for the likeliest plain word under a character trigram model, which is
counted over the words of the whole corpus. Text written letter by letter has lost its
word edges; a second search places them where the likeliest sequence of words has them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.subwords import word_bytes
from tracklake.llm.words import small_batches, split_batch

#: What a character may stand for besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Characters put between letters without a meaning.
SEPARATORS = ".-_*~'`^,:;/\\"
#: A letter beside a digit or symbol inside the word, or the same letter three times.
DISGUISED = "|".join(
    [r"[a-z][0-9@$!|+(€£.\-_*~^,:;/\\]+[a-z]", r"^[0-9@$!|+(€£][a-z]", r"^[a-z]+[0-9@]+$", *(c * 3 for c in map(chr, range(97, 123)))]
)
TRIM_RIGHT, TRIM_LEFT = ".,;:!?*%&$#\"')]}|~", "\"'([{*#%&.,-~"
LETTERS = 28  # a word's edge, a to z, any other character
LONGEST = 40  # letters of a word, at most; longer tokens are read as several words
KNOWN_WORDS = 50_000  # most frequent words that the search for word edges knows
REPEATED = re.compile(r"(.)\1{3,}", re.DOTALL)


def _letter(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27


#: The class of each byte; bytes that continue a character are left out.
_CLASSES = np.array([c - 96 if 97 <= c <= 122 else 255 if 128 <= c < 192 else 27 for c in range(256)], np.uint8)


def plain_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-cased words of each text without punctuation around them, as ``split_batch``."""
    starts, codes, words = split_batch(pc.utf8_lower(texts))
    return starts, codes, pc.utf8_ltrim(pc.utf8_rtrim(words, TRIM_RIGHT), TRIM_LEFT)


def trigram_counts(words: pa.Array, times: np.ndarray) -> np.ndarray:
    """How often each trigram of letter classes occurs in words that occur ``times``."""
    data, starts = word_bytes(words)
    lengths = np.diff(starts)
    line = np.zeros(len(data) + 2 * len(lengths), np.uint8)  # two edges before each word
    at = np.arange(len(data)) + 2 * (np.repeat(np.arange(len(lengths)), lengths) + 1)
    line[at] = _CLASSES[data]
    owner = np.repeat(np.arange(len(lengths)), lengths + 2)
    keep = line != 255
    line, owner = np.append(line[keep], [0]).astype(np.int64), owner[keep]
    grams = np.append([0], line[:-2]) * LETTERS**2 + line[:-1] * LETTERS + line[1:]
    return np.bincount(grams, times[owner], LETTERS**3)


def count_letters(docs: DataFrame) -> np.ndarray:
    """Trigram counts over the words of all texts.

    Tasks count their own texts, Spark adds the counts up, and the table that reaches
    the driver has one number for each of the 28^3 trigrams at most.
    """

    def run(batches):
        total = np.zeros(LETTERS**3)
        for batch in small_batches(batches):
            _, codes, words = plain_tokens(batch.column(0))
            if len(words):
                total += trigram_counts(words, np.bincount(codes, minlength=len(words)))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found].astype(np.int64))], ["gram", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(LETTERS**3)
    for gram, n in rows.collect():
        counts[gram] = n
    return counts


def count_words(docs: DataFrame) -> dict[str, int]:
    """How often the ``KNOWN_WORDS`` most frequent words of all texts occur."""

    def run(batches):
        for batch in small_batches(batches):
            _, codes, words = plain_tokens(batch.column(0))
            yield pa.record_batch([words, pa.array(np.bincount(codes, minlength=len(words)).astype(np.int64))], ["word", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    rows = rows.filter(F.length("word").between(1, LONGEST)).groupBy("word").agg(F.sum("n").alias("n")).filter("n > 2")
    return dict(map(tuple, rows.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()))


class Decoder:
    """Restores words by a trigram model of letters made from ``counts``, and word edges by ``words`` of ``count_words``.

    Both are counted over the same texts.
    """

    def __init__(self, counts: np.ndarray, words: Mapping[str, int] | None = None) -> None:
        grams = counts.reshape(LETTERS, LETTERS, LETTERS)
        pairs = grams.sum(axis=0) + 0.1
        smooth = pairs / pairs.sum(axis=1, keepdims=True)  # the bigram model, for rare contexts
        model = (grams + 20 * smooth) / (grams.sum(axis=2, keepdims=True) + 20)
        self.cost = (-np.log(model)).tolist()
        self.known: dict[str, str] = {}
        words = words or {}
        others = grams[0, 0, 1:].sum() - sum(words.values())  # every word has one first letter
        words = {**words, "": max(int(others), 0) + 1}
        every = sum(words.values())
        self.rarity = {word: math.log(every / n) for word, n in words.items()}

    def word(self, written: str) -> str:
        """The likeliest plain word behind a written one."""
        if written not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[written] = self._search(written)
        return self.known[written]

    def sentence(self, written: str) -> list[str]:
        """The likeliest plain words behind letters written without word edges, of any number."""
        return self._split(self._search(written, edges=True) if re.search(DISGUISED, written) else written)

    def _search(self, written: str, edges: bool = False) -> str:
        """The likeliest letters; with ``edges`` a word may end after each of them."""
        cost = self.cost
        paths = {(0, 0): (0.0, None)}  # a path's text is (the text before, last letter)
        before = ""
        for c in written:
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}

            def offer(state, total, text, following=following):
                if state not in following or total < following[state][0]:
                    following[state] = (total, text)

            letters = [(c, 0.0 if c.isalpha() else 6.0)] + [(x, 1.0) for x in STANDS_FOR.get(c, "")]
            for (a, b), (total, text) in paths.items():
                for letter, price in letters:
                    to = _letter(letter)
                    offer((b, to), total + price + cost[a][b][to], (text, letter))
                    if edges and b:
                        offer((0, to), total + price + cost[a][b][0] + cost[0][0][to], (text, letter))
                if c in SEPARATORS:
                    offer((a, b), total + 0.5, text)
                elif c == before or text and c in STANDS_FOR and text[1] in STANDS_FOR[c]:
                    offer((a, b), total + 1.5, text)
            paths, before = following, c
        text = min(((total + cost[a][b][0], text) for (a, b), (total, text) in paths.items()), key=lambda x: x[0])[1]
        found = []
        while text:
            text, letter = text
            found.append(letter)
        return "".join(reversed(found))

    def _split(self, letters: str) -> list[str]:
        """The likeliest sequence of words; those that are not known are rated by their trigrams."""
        cost, rarity = self.cost, self.rarity
        line = [_letter(c) for c in letters]
        inner = [0.0, 0.0, 0.0]  # cost of all letters up to a place as if they were one word
        for a, b, c in zip(line, line[1:], line[2:], strict=False):
            inner.append(inner[-1] + cost[a][b][c])
        best, starts = [0.0], [0]
        for end in range(1, len(line) + 1):
            found = []
            for start in range(max(0, end - LONGEST), end):
                first, last = line[start], line[end - 1]
                price = rarity[""] + cost[0][0][first]
                if end - start == 1:
                    price += cost[0][first][0]
                else:
                    price += cost[0][first][line[start + 1]] + inner[end] - inner[start + 2] + cost[line[end - 2]][last][0]
                found.append((best[start] + min(price, rarity.get(letters[start:end], price)), start))
            total, start = min(found)
            best.append(total)
            starts.append(start)
        words, end = [], len(line)
        while end:
            words.append(letters[starts[end] : end])
            end = starts[end]
        return words[::-1]

    def batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """(texts, codes, words): the plain words of a batch.

        Occurrence i is words[codes[i]] in text texts[i]. Three or more single letters
        in a row also give the words that they spell, and so do disguised tokens that are
        too long for one word.
        """
        starts, codes, words = plain_tokens(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        if not len(words):
            return owner, codes, words
        odd = np.flatnonzero(pc.match_substring_regex(words, DISGUISED).to_numpy(zero_copy_only=False))
        written = [REPEATED.sub(r"\1\1\1", x) for x in words.take(pa.array(odd)).to_pylist()]
        restored = [self.word(x) if len(x) <= LONGEST else x for x in written]
        spelled: list[str] = []
        of: list[int] = []
        long = {len(words) + n: self.sentence(x) for n, x in enumerate(written) if len(x) > LONGEST}
        target = np.arange(len(words))
        target[odd] = len(words) + np.arange(len(odd))
        codes = target[codes]
        for at in np.flatnonzero(np.isin(codes, list(long))) if long else ():
            spelled += long[codes[at]]
            of += [owner[at]] * len(long[codes[at]])
        single = np.append(pc.equal(pc.utf8_length(words), 1).to_numpy(zero_copy_only=False), np.zeros(len(odd), bool))[codes]
        linked = np.flatnonzero(single[1:] & single[:-1] & (owner[1:] == owner[:-1]))
        for run in np.split(linked, np.flatnonzero(np.diff(linked) > 1) + 1):
            if len(run) >= 2:
                letters = REPEATED.sub(r"\1\1\1", "".join(words.take(pa.array(codes[run[0] : run[-1] + 2])).to_pylist()))
                found = self.sentence(letters)
                if len(letters) <= LONGEST:
                    found.append(self.word(letters))  # as one word, which may be unknown
                spelled += found
                of += [owner[run[0]]] * len(found)
        extra = np.arange(len(spelled)) + len(words) + len(odd)
        words = pa.concat_arrays([words, pa.array(restored + spelled, pa.string())])
        return np.append(owner, np.array(of, np.int64)), np.append(codes, extra), words
