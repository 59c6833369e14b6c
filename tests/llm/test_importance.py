"""Importance resampling against a plain computation, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tracklake.llm.importance import BUCKETS, keep_drawn, score_importance
from tracklake.llm.word_dictionary import WordDictionary

WORDS = ["tempo", "Beat", "chord", "é", "naïve", "x1", "日本", "melody", "rhythm", "a", "\u0085", " b"]


def words(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def runs(text: str | None, most: int) -> list[str]:
    own = words(text)
    return [" ".join(own[at : at + n]) for n in range(1, most + 1) for at in range(len(own) - n + 1)]


def some_texts(seed: int, n: int, of: list[str]) -> list[str | None]:
    rng = random.Random(seed)
    return [rng.choice([" ", ", ", "  "]).join(rng.choices(of, k=rng.randint(0, 50))) for _ in range(n)] + [None, "", " ?! ", "one"]


def test_checksums_do_not_depend_on_the_dictionary():
    texts = some_texts(1, 30, WORDS)
    want = sorted((i, crc32(run.encode())) for i, text in enumerate(texts) for run in runs(text, 3))
    for limit in (1, 3, 1000):
        elsewhere = WordDictionary(limit)
        elsewhere.scan([b"words of other texts, a tempo"])
        for scanner in (elsewhere, WordDictionary(limit)):
            crcs, owners, counts = scanner.runs([t and t.encode() for t in texts], 3)
            assert sorted(zip(owners.tolist(), crcs.tolist(), strict=True)) == want
            assert counts.tolist() == [len(words(t)) for t in texts]
    assert len(WordDictionary().runs([None, b""], 2)[0]) == 0


def test_scores_and_ranks_equal_a_plain_computation(spark):
    texts, target = some_texts(2, 80, WORDS), some_texts(3, 10, WORDS[:4])
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for most in (1, 2):
        count = lambda rows: Counter(crc32(run.encode()) % BUCKETS for text in rows for run in runs(text, most))
        s, t = count(texts), count(target)
        gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
        want = []
        for i, text in enumerate(texts):
            own = runs(text, most)
            weight = sum(gain(crc32(run.encode()) % BUCKETS) for run in own) // max(len(own), 1)
            chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            want.append([i, len(words(text)), len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None])
        long = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
        for rank, row in enumerate(long[: len(long) * 30 // 100], 1):
            row[5] = rank
        scored = score_importance(docs, items, most, 30)
        assert sorted(map(list, scored.collect())) == want
        kept = keep_drawn(docs, scored)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in want if r[5])


def test_missing_and_repeated_ids_are_drawn_too(spark):
    text = " ".join(["tempo"] * 20)
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text)], "doc_id long, text string")
    scored = score_importance(docs, docs.select("text"), percent=100).collect()
    assert sorted(r.rank for r in scored) == [1, 2, 3, 4]
    assert score_importance(docs.limit(0), docs.select("text").limit(0)).count() == 0
    assert np.isfinite([r.score for r in scored]).all()
