"""Words that differ by one letter, grouped under the spelling that is used most.

A word's letters are a multiset, that is a binary vector with a place for each letter's
first, second, ... occurrence. One edit changes at most two places of it. The places are
dealt into parts by letter; two words one edit apart agree on all parts but two at most.
Each word therefore lists, for every choice of two parts to leave out, an exact signature
of the others, and words with a signature in common are compared. Such words also agree
in their first or in their last letters, which keeps words of the same letters in another
order apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.components import stored
from tracklake.llm.subwords import mix

PARTS = 5
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
RATIO = 2  # a word's form is used at least so many times as often

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for each run of Latin letters in the texts, with A-Z in lower case."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.withColumn("word", F.translate("word", _UPPER, _LOWER))


def signatures(words: list[str], end: int) -> np.ndarray:
    """A row of signatures for each word; words one edit apart have one in common."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    hashes, part = mix(letters + np.uint64(1)), letters % np.uint64(PARTS)
    # equal multisets have equal sums of their letters' hashes
    sums = np.array([np.add.reduceat(np.where(part == p, hashes, np.uint64(0)), starts) for p in range(PARTS)])
    at = np.arange(end)
    places = np.arange(1, end + 1, dtype=np.uint64)
    heads = (hashes[starts[:, None] + at] * mix(places)).sum(axis=1)
    tails = (hashes[(starts + sizes - end)[:, None] + at] * mix(places + np.uint64(end))).sum(axis=1)
    found = []
    for n, left_out in enumerate(combinations(range(PARTS), 2)):
        kept = sums.sum(axis=0) - sums[list(left_out)].sum(axis=0)
        found += [mix(mix(kept + np.uint64(n)) + side) for side in (heads, tails)]
    return np.array(found).T


def near_pairs(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n, near, near_n): all ordered pairs of different words one edit apart.

    ``words`` has distinct words of ``least_length`` code points or more, and their counts n.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = signatures(batch.column(0).to_pylist(), least_length // 2)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1]))
            yield pa.record_batch([pa.array(found.ravel().view(np.int64)), *(c.take(rows) for c in batch.columns)], ["signature", "word", "n"])

    signed = stored(words.select("word", "n").mapInArrow(run, "signature long, word string, n long"), "signatures")
    others = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    alike = signed.join(others, "signature").filter(F.col("word") < F.col("near"))
    pairs = alike.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    pairs = stored(pairs, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each row (word, form) lead in the end.

    Each round doubles the steps taken, so a few rounds do for any chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if further.filter("moved").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")


def group_spellings(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the words that occur at least ``least_count`` times.

    ``words`` has a row for each occurrence of a ``word``; NULL ones and those shorter than
    ``least_length`` code points (two at least) are passed over, and other columns are not
    read. Of the words one edit away (``n_near``), the commonest is a word's ``form`` if it
    occurs ``ratio`` times as often; equally common ones are taken in code-point order.
    ``root`` is where the forms lead, or the word itself.
    """
    counted = words.filter(F.length("word") >= max(least_length, 2)).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.filter(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    near = near_pairs(counted, max(least_length, 2)).groupBy("word").agg(F.count("*").alias("n_near"), best)
    rows = counted.join(near, "word", "left").withColumn("found", -F.col("best.less") >= ratio * F.col("n"))
    rows = rows.select(
        "word",
        F.when(F.col("found"), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("found"), -F.col("best.less")).alias("form_n"),
    )
    rows = stored(rows, "forms")
    roots = follow(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
