"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tracklake.llm.spelling_variants import group_spellings, words_of


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced makes b of a."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (w, form[w], root, counts[w], len(beside[w]), counts.get(form[w]))
    return found


def misspelt(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", word[at] * 2, rng.choice("abcdeéß")]) + word[at + 1 :]


def test_forms_and_roots_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(5, 9))) for _ in range(40)]
    words += [misspelt(rng, w) for w in words for _ in range(3)]
    words += [misspelt(rng, w) for w in words]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "abcde", "edcba", "ebcda"]  # repeated letters, and the same ones in another order
    rows = [w for w in words for _ in range(rng.choice([1, 2, 3, 6, 12, 30]))] + [None, "", "abc", "abc", "abc"]
    docs = spark.createDataFrame([(w, "x") for w in rows], "word string, near string")
    for least, ratio in ((5, 2), (3, 3)):
        counts = {w: n for w, n in Counter(w for w in rows if w and len(w) >= least).items() if n >= 3}
        found = {r.word: tuple(r) for r in group_spellings(docs, least, 3, ratio).collect()}
        assert found == expected(counts, ratio)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Don't STOP, ÉCOLE école2x", None, "", "123 ---", "naïve\nŁódź"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = words_of(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("word")).alias("words")).collect()
    assert {r.doc_id: r.words for r in rows} == {
        0: sorted(["don", "t", "stop", "École", "école", "x"]),
        4: sorted(["naïve", "ód"]),
    }


def test_no_words_give_no_rows(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
