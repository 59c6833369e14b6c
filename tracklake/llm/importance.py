"""Drawing the documents that are likeliest under the word distribution of a target corpus.

Runs of words are hashed into buckets. A bucket's gain is the log ratio of its share in
the target and in the documents, a document's weight the mean gain of its runs. Gumbel
noise, fixed by the document's id, turns taking the highest scores into sampling by weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.llm.components import stored
from tracklake.llm.word_dictionary import WordDictionary
from tracklake.llm.words import small_batches
from tracklake.operators.position import row_index

BUCKETS = 10_000
WORDS = 1  # in a run, at most
PERCENT = 10
LEAST_WORDS = 20  # of a document that may be drawn
SEED = 2024


def bucket_counts(texts: DataFrame, words: int = WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of up to ``words`` words all texts have in each bucket. Tasks add up their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, total = WordDictionary(), np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            crcs, _, _ = dictionary.runs(batch.column(0).to_pylist(), words)
            total += np.bincount(crcs % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """The log ratio of smoothed shares in thousandths, rounded down, for each bucket."""
    more, less = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * more / ((s + 1.0) * less) for t, s in zip(target.tolist(), corpus.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, words: int = WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row: its runs, and the mean of their gains rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, gains = WordDictionary(), shared.value
        for batch in small_batches(batches):
            crcs, owners, n_words = dictionary.runs(batch.column(1).to_pylist(), words)
            n = np.bincount(owners, minlength=batch.num_rows)
            total = np.bincount(owners, gains[crcs % len(gains)], batch.num_rows).astype(np.int64)  # whole numbers, so exact
            weight = total // np.maximum(n, 1)
            yield pa.record_batch([batch.column(0), *map(pa.array, (n_words, n, weight))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score``, and ``rank`` (1, 2, 3, ...) of the drawn rows: ``percent`` of those with ``least_words`` words."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    allowed = F.col("n_words") >= least_words
    scored = stored(weighed.withColumns({"score": F.col("weight") + noise, "allowed": allowed}), "scores")
    drawn = scored.filter("allowed").count() * percent // 100
    place = row_index(scored, [F.desc("allowed"), F.desc("score"), F.col("doc_id").asc_nulls_last()], "place")
    return place.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("allowed", "place")


def score_importance(docs: DataFrame, target: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of each row of ``docs``.

    ``rank`` is NULL for rows that are not drawn; ties go to the smaller id, a NULL one
    last. A NULL text has no words, and a text without words has weight 0. Rows that repeat
    an id are scored and drawn each. Other columns of both inputs are not read.
    """
    gains = bucket_gains(bucket_counts(target, words), bucket_counts(docs, words))
    return draw(weigh(docs, gains, words), percent)


def keep_drawn(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id was drawn, with all their columns."""
    drawn = scored.filter("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")


def draw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance for the benchmark's distribution of words, and its rank if it is drawn."""
    scored = score_importance(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")
