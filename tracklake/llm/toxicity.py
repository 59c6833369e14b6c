"""Toxicity scores of texts whose offensive words may be disguised.

Words are first restored by the noisy-channel decoder of ``deobfuscation``. A
logistic model then weighs which word beginnings occur in a text. Its features are
hashed, and only those that toxic texts hold significantly more often get a weight.
Words, features and weights are all learned in Spark jobs over every labelled text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.llm.components import stored
from tracklake.llm.deobfuscation import Decoder, count_letters, count_words
from tracklake.llm.subwords import mix, word_bytes
from tracklake.llm.words import small_batches

BITS = 20
WIDTHS = range(4, 11)  # lengths in bytes of the word beginnings looked at
FEATURES = 800


@dataclass
class ToxicityModel:
    counts: np.ndarray  # letter trigrams of the corpus
    weights: np.ndarray  # by feature
    length: float  # weight of the logarithm of the number of words
    bias: float
    sizes: tuple[float, float] = (0.0, 0.0)  # logarithms of the fewest and most words learned from
    words: dict[str, int] = field(default_factory=dict)  # how often the most frequent words of the corpus occur

    def decoder(self) -> Decoder:
        return Decoder(self.counts, self.words)

    def scores(self, texts: pa.Array, decoder: Decoder) -> np.ndarray:
        rows, features, sizes = found_features(texts, decoder, self.weights != 0)
        total = self.bias + self.length * np.clip(np.log1p(sizes), *self.sizes)
        total += np.bincount(rows, self.weights[features], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def beginnings(words: pa.Array):
    """Yield (codes, owners) of the hashed beginnings of words, and of whole words."""
    data, starts = word_bytes(words)
    lengths = np.diff(starts)
    owners = np.arange(len(lengths))
    value = np.zeros(len(lengths), np.uint64)
    for width in range(1, WIDTHS[-1] + 1):
        fits = lengths[owners] >= width
        owners, value = owners[fits], value[fits]
        value = mix(value + data[starts[owners] + width - 1] + np.uint64(1))
        if width in WIDTHS:
            yield (value >> np.uint64(64 - BITS)).astype(np.int64), owners
        ends = lengths[owners] == width
        yield (mix(value[ends] + np.uint64(9)) >> np.uint64(64 - BITS)).astype(np.int64), owners[ends]


def found_features(texts: pa.Array, decoder: Decoder, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(texts, features, sizes): which wanted features each text has, once each, and its number of words."""
    owner, codes, words = decoder.batch(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    pairs = [np.zeros(0, np.int64)]
    if len(words):
        for features, of in beginnings(words):
            chosen = np.flatnonzero(wanted[features])
            feature = np.full(len(words), -1)
            feature[of[chosen]] = features[chosen]
            at = feature[codes]
            hit = np.flatnonzero(at >= 0)
            pairs.append((owner[hit] << BITS) + at[hit])
    pairs = np.sort(np.concatenate(pairs))  # np.unique takes several times as long
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> BITS, pairs & ((1 << BITS) - 1), sizes


def count_features(docs: DataFrame, model: ToxicityModel, wanted: np.ndarray | None = None, least: int = 1) -> np.ndarray:
    """How many texts have each feature (of the wanted ones), or 0 if fewer than ``least`` do.

    The driver gets one number for each feature with ``least`` texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.counts, model.words, None if wanted is None else np.packbits(wanted)))

    def run(batches):
        counts, words, bits = shared.value
        decoder = Decoder(counts, words)
        wanted = np.ones(1 << BITS, bool) if bits is None else np.unpackbits(bits).astype(bool)
        n = np.zeros(1 << BITS, np.int64)
        for batch in small_batches(batches, rows=250, size=1 << 20):
            np.add.at(n, found_features(batch.column(0), decoder, wanted)[1], 1)
        seen = np.flatnonzero(n)
        yield pa.record_batch([pa.array(seen), pa.array(n[seen])], ["feature", "n"])

    rows = docs.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    rows = rows.filter(F.col("n") >= least).toArrow()
    n = np.zeros(1 << BITS, np.int64)
    n[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return n


def telling_features(docs: DataFrame, toxic: DataFrame, n_toxic: int, model: ToxicityModel) -> np.ndarray:
    """The ``FEATURES`` features, at most, that toxic texts have most significantly more often than all texts.

    ``toxic`` has the doc_id of each of the ``n_toxic`` toxic texts.
    """
    texts = tables.likely(docs, toxic, "doc_id").join(toxic, "doc_id")
    sizes = (docs.count(), n_toxic)
    with_it = count_features(texts, model, least=3)  # fewer are never significant
    seen = np.flatnonzero(with_it)
    wanted = np.zeros(1 << BITS, bool)
    wanted[seen] = True
    # how many standard deviations more toxic texts have the feature than if they were drawn from all texts
    rate = (count_features(docs, model, wanted)[seen] + 0.5) / (sizes[0] + 1)
    spread = np.sqrt(sizes[1] * rate * (1 - rate) * max(1 - sizes[1] / sizes[0], 0) + 0.5)
    excess = (with_it[seen] - sizes[1] * rate) / spread
    chosen = np.argsort(-excess, kind="stable")[:FEATURES]
    return seen[chosen[excess[chosen] > 3]]


def weighted_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, found, size): the features with a weight that each text has, and the logarithm of its number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        decoder, wanted = shared.value.decoder(), shared.value.weights != 0
        for batch in small_batches(batches):
            rows, features, sizes = found_features(batch.column(1), decoder, wanted)
            starts = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            found = pa.ListArray.from_arrays(starts, pa.array(features).cast(pa.string()))
            yield pa.record_batch([batch.column(0), found, pa.array(np.log1p(sizes))], ["doc_id", "found", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, found array<string>, size double")


def fit(docs: DataFrame, labels: DataFrame, counts: np.ndarray) -> ToxicityModel:
    """Fit the model on all texts of (doc_id, text) with a label in (doc_id, toxic): 1 (toxic) or 0.

    Without both kinds every text gets the same score. ``counts`` are the letter trigrams
    of ``docs``. Labels are joined with the few features found in each text, and only
    toxic texts are shuffled themselves.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    total, toxic = docs.select("doc_id").join(labels, "doc_id").agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (toxic + 0.5) / (total + 1)
    model = ToxicityModel(counts, np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    if not 0 < toxic < total:
        return model
    model.words = count_words(docs)
    chosen = telling_features(docs, labels.filter("toxic = 1").select("doc_id"), toxic, model)
    model.weights[chosen] = 1  # until they are fitted
    rows = stored(weighted_features(docs, model).join(labels, "doc_id").drop("doc_id"), "toxic_features")
    columns = ["size"]
    if len(chosen):
        vectors = CountVectorizerModel.from_vocabulary([str(x) for x in chosen], "found", "features")
        rows, columns = vectors.transform(rows), ["features", "size"]
    rows = VectorAssembler(inputCols=columns, outputCol="x").transform(rows)
    ridge = LogisticRegression(featuresCol="x", labelCol="toxic", regParam=1e-4, standardization=False, tol=1e-8)
    fitted = ridge.fit(rows)
    weights = fitted.coefficients.toArray()
    model.weights[chosen] = weights[:-1]
    model.length, model.bias = float(weights[-1]), float(fitted.intercept)
    model.sizes = tuple(rows.agg(F.min("size"), F.max("size")).first())
    return model


def train(texts: pa.Array, toxic: np.ndarray, counts: np.ndarray) -> ToxicityModel:
    """Fit the model on texts in memory, marked 1 (toxic) or 0, in the active Spark session."""
    rows = pa.table({"doc_id": np.arange(len(texts)), "text": texts, "toxic": toxic})
    rows = SparkSession.active().createDataFrame(rows)
    return fit(rows, rows, counts)


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count letters and words over all of ``docs`` and fit the model on those with a label in (doc_id, toxic)."""
    return fit(docs, labels, count_letters(docs))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """(key, score) of each row; a NULL text is scored like an empty one.

    Other columns of ``docs`` are neither read nor returned; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        decoder = model.decoder()
        for batch in small_batches(batches):
            yield pa.record_batch([batch.column(0), pa.array(model.scores(batch.column(1), decoder))], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("string")).mapInArrow(run, f"`{key}` {kind}, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score under ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches):
        model = shared.value
        decoder = model.decoder()
        for batch in small_batches(batches):
            yield batch.filter(pa.array(model.scores(batch.column(at), decoder) < limit))

    return docs.mapInArrow(run, docs.schema)


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels of the four training folds."""
    return tables.read(spark, root, "labels").filter(tables.fold("doc_id", 5) != 0)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose labels are not learned from."""
    docs = tables.read(spark, root, "documents")
    model = train_on(docs, training_labels(spark, root))
    return score(docs, model).select(
        "doc_id",
        (tables.fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
