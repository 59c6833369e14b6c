"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords, followed by a linear
softmax over the languages. Both layers are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled texts. Since everything after the
lookup is linear, scoring needs only one row of logits per subword bucket; the
corpus is scored in Arrow batches, each distinct word of a batch once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.llm.subwords import grams
from tracklake.llm.words import small_batches, split_batch, sums

UNKNOWN = "und"
BITS = 15  # 32,768 subword buckets
WIDTHS = (2, 3, 4)
DIMENSIONS = 16
SAMPLE = 4000  # labelled texts to learn from, at most (about)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # by bucket and language
    bias: np.ndarray
    scale: float  # fitted on texts kept from training, so that a score of 0.9 is right nine times in ten
    least: float  # a text whose score is lower is rejected

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if not self.languages:
            return np.zeros((len(texts), 1))
        total, count = subword_sums(texts, self.logits)
        return softmax((total / np.maximum(count, 1)[:, None] + self.bias) * self.scale)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def subword_sums(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the sum of its subwords' rows of ``table``, and their number."""
    starts, codes, words = split_batch(pc.utf8_lower(texts))
    by_word = np.zeros((len(words), table.shape[1] + 1), np.float32)
    for subwords, owners, bounds in grams(words, WIDTHS, BITS):
        by_word[owners, :-1] += np.add.reduceat(table[subwords], bounds[:-1])
        by_word[owners, -1] += np.diff(bounds)
    total = sums(by_word[codes], starts)
    return total[:, :-1], total[:, -1]


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's subword buckets and their shares."""
    _, codes, words = split_batch(pc.utf8_lower(pa.array([text])))
    times = np.bincount(codes, minlength=len(words))
    total = np.zeros(1 << BITS)
    for subwords, owners, bounds in grams(words, WIDTHS, BITS):
        total += np.bincount(subwords, np.repeat(times[owners], np.diff(bounds)), 1 << BITS)
    found = np.flatnonzero(total)
    return found.astype(np.uint16), (total[found] / max(total.sum(), 1)).astype(np.float32)


def count_all(texts: list[str], block: int = 250) -> list[tuple[np.ndarray, np.ndarray]]:
    """``_counts`` of each text.

    Rows of a block of texts are views of two large arrays: unlike thousands of small
    ones, these go back to the system once training is over.
    """
    rows = []
    for at in range(0, len(texts), block):
        found, shares = zip(*map(_counts, texts[at : at + block]), strict=True)
        ends = np.cumsum([len(x) for x in found])[:-1]
        rows += zip(np.split(np.concatenate(found), ends), np.split(np.concatenate(shares), ends), strict=True)
    return rows


def train(texts: list[str], labels: list[str], epochs: int = 6, reject: float = 0.001, seed: int = 1) -> LanguageModel:
    """Fit the model on labelled texts.

    Each text is used whole, and once more as a few of its words, so that short
    texts are learned too. A tenth of the texts is kept to fit the scale of the
    scores and the rejection limit, below which a share ``reject`` of them falls.
    Without texts, the model knows no language and rejects every text.
    """
    if not texts:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    short = []
    for text in texts:
        words = text.split() or [""]
        at = int(rng.integers(len(words)))
        short.append(" ".join(words[at : at + int(rng.integers(1, 9))]))
    rows = count_all(texts) + count_all(short)
    target = np.concatenate([target, target])
    kept = np.tile(rng.random(len(texts)) < 0.1, 2) if len(texts) >= 50 else np.zeros(len(rows), bool)
    table = (rng.standard_normal((1 << BITS, DIMENSIONS)) / DIMENSIONS).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), 1 << BITS), np.float32)
        for i, row in enumerate(chosen):
            x[i, rows[row][0]] = rows[row][1]
        return x

    learn = np.flatnonzero(~kept)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for chosen in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            x = dense(chosen)
            hidden = x @ table
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = error @ weights.T
            weights -= 5 * rate * (hidden.T @ error)
            bias -= 0.1 * rate * error.sum(axis=0)
            table -= 100 * rate * (x.T @ back)
    logits = table @ weights
    scale, least = 1.0, 0.0
    if kept.any():
        held = np.flatnonzero(kept)
        raw = np.concatenate([dense(part) @ logits for part in np.array_split(held, max(1, len(held) // 64))]) + bias
        right = target[held]
        loss = lambda s: -np.log(softmax(raw * s)[np.arange(len(held)), right] + 1e-9).mean()
        scale = float(min(np.geomspace(0.1, 10, 41), key=loss))
        whole = held < len(texts)
        least = float(np.quantile(softmax(raw[whole] * scale).max(axis=1), reject)) if whole.any() else 0.0
    return LanguageModel(languages, logits, bias, scale, min(least, 0.5))


def train_on(rows: DataFrame, key: str = "doc_id", most: int = SAMPLE) -> LanguageModel:
    """Fit the model on about ``most`` rows of (key, text, lang); rows with a NULL are left out."""
    rows = rows.select(key, "text", "lang").dropna()
    sample = tables.about(rows, key, most).orderBy(key).select("text", "lang").toArrow()
    return train(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score) of each row of ``docs``, from its ``text``.

    A text that is NULL or has no letter gets ``und`` and a score of 0, and so does
    every text if the model knows no language. Other
    columns of ``docs`` are neither read nor returned; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in small_batches(batches):
            texts = batch.column(1)
            chances = model.probabilities(texts)
            letters = has_letter(texts) & bool(model.languages)
            best = chances.argmax(axis=1)
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
            score = np.where(letters, chances.max(axis=1), 0.0)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(score)], [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("string")).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def has_letter(texts: pa.Array) -> np.ndarray:
    found = pc.match_substring_regex(texts, r"\p{L}")
    return pc.fill_null(found, False).to_numpy(zero_copy_only=False)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model can tell, with all their columns.

    Texts that are NULL or have no letter, and those scored below the model's
    rejection limit, go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches):
        model = shared.value
        for batch in small_batches(batches):
            texts = batch.column(at)
            sure = model.probabilities(texts).max(axis=1) >= model.least
            yield batch.filter(pa.array(sure & has_letter(texts)))

    return docs.mapInArrow(run, docs.schema)


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three of its four folds.

    ``held_out`` marks the documents of the fold that the model never saw.
    """
    docs = tables.read(spark, root, "documents")
    held = tables.fold("doc_id", 4) == 2
    model = train_on(docs.filter(~held))
    return identify(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")
