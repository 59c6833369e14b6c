"""Text quality by a sparse ensemble of rules over simple statistics.

Small decision trees are grown on random parts of the labelled rows. Every path from
a root is a rule: a conjunction of comparisons. A logistic model with a lasso penalty
picks few of the rules and weighs them, and the result is compiled into one Spark
column, so that scoring a corpus is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables

SAMPLE = 50_000  # labelled rows of statistics to learn from, at most (about)
TREE_ROWS = 2_000  # of them, rows that each tree is grown on, drawn anew for each
WEIGHT_ROWS = 10_000  # of them, rows that the weights of the rules are fitted on
MARKS = "*%&$#!|~^=<>{}[]\\@_+"

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, above, limit) and so on


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; a NULL text counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    return {
        "n_chars": F.length(text).cast("double"),
        "marks": (F.length(text) - F.length(F.translate(text, MARKS, ""))) / size,
        "digits": (F.length(text) - F.length(F.translate(text, "0123456789", ""))) / size,
        "stops": (F.length(text) - F.length(F.translate(text, ".,;:?", ""))) / size,
        "capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / size,
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
    }


@dataclass(frozen=True)
class RuleModel:
    rules: list[tuple[Rule, float]]
    bias: float

    def column(self) -> Column:
        """The score, over columns named as the statistics are."""
        terms = [F.lit(self.bias)]
        for rule, weight in self.rules:
            tests = [F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in rule]
            terms.append(F.when(reduce(and_, tests), F.lit(weight)).otherwise(0.0))
        return 1 / (1 + F.exp(-reduce(add, terms)))


def grow(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, rng: np.random.Generator, path: Rule = ()) -> list[Rule]:
    """Rules of a tree that splits where the Gini impurity falls most, among random statistics."""
    found = [path] if path else []
    if not depth or len(y) < 20 or y.min() == y.max():
        return found
    best = (1e-9, 0, 0.0)
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    for column in rng.permutation(len(names))[: max(2, len(names) // 2 + 1)]:
        for limit in np.unique(np.quantile(x[:, column], np.linspace(0.02, 0.98, 25))):
            above = x[:, column] > limit
            if above.any() and not above.all():
                gain = impurity(y) - impurity(y[above]) - impurity(y[~above])
                best = max(best, (gain, column, float(limit)))
    if best[0] > 1e-9:
        _, column, limit = best
        for above in (True, False):
            part = (x[:, column] > limit) == above
            found += grow(x[part], y[part], names, depth - 1, rng, (*path, (names[column], above, limit)))
    return found


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 500) -> tuple[np.ndarray, float]:
    """(weights, bias) of a logistic model with an L1 penalty on the weights, by accelerated proximal steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    ahead, step = weights.copy(), 4 / ((x**2).sum(axis=1).mean() + 1)
    for k in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y)
        new = ahead - step * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def train(
    x: np.ndarray,
    y: np.ndarray,
    names: list[str],
    trees: int = 24,
    depth: int = 3,
    penalty: float = 1e-3,
    seed: int = 1,
    tree_rows: int = TREE_ROWS,
    weight_rows: int = WEIGHT_ROWS,
) -> RuleModel:
    """Fit the ensemble on rows of statistics labelled 1 or 0; with one kind only, the score is constant.

    Each tree is grown on ``tree_rows`` of the rows and the weights are fitted on
    ``weight_rows`` of them, at most, chosen by ``seed``.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y):
        return RuleModel([], float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        part = rng.integers(len(y), size=min(len(y), tree_rows))
        rules |= dict.fromkeys(grow(x[part], y[part], names, depth, rng))
    place = {name: i for i, name in enumerate(names)}
    holds = np.array([np.logical_and.reduce([(x[:, place[n]] > limit) == above for n, above, limit in rule]) for rule in rules]).T
    part = rng.permutation(len(y))[:weight_rows]
    weights, bias = lasso(holds[part].astype(float), y[part], penalty)
    return RuleModel([(rule, float(w)) for rule, w in zip(rules, weights, strict=True) if w], bias)


def train_on(labelled: DataFrame, most: int = SAMPLE) -> RuleModel:
    """Fit the ensemble on about ``most`` rows of (doc_id, text, quality); only their statistics are collected."""
    rows = tables.about(labelled.filter(F.col("quality").isNotNull()), "doc_id", most)
    columns = statistics(F.col("text"))
    sample = rows.select("doc_id", F.col("quality").cast("double").alias("label"), *(c.alias(n) for n, c in columns.items())).toPandas()
    sample = sample.sort_values(["doc_id", "label"])
    return train(sample[list(columns)].to_numpy(), sample["label"].to_numpy(), list(columns))


def score(docs: DataFrame, model: RuleModel, key: str = "doc_id") -> DataFrame:
    """(key, score) of each row; other columns of ``docs`` are neither read nor returned."""
    columns = [c.alias(name) for name, c in statistics(F.col("text")).items()]
    return docs.select(F.col(key).alias("row_key"), *columns).select(F.col("row_key").alias(key), model.column().alias("score"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels are not learned from."""
    docs = tables.read(spark, root, "documents")
    labels = tables.read(spark, root, "labels").filter(tables.fold("doc_id", 5) != 0)
    model = train_on(tables.labelled(docs, labels, "quality", SAMPLE))
    return score(docs, model).select(
        "doc_id",
        (tables.fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
