"""Nearest rows and similar songs, compared with all distances in numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.model import Model
from tracklake.jobs import songs as jobs
from tracklake.operators.neighbours import nearest_rows
from tracklake.plans import songs as plan


def check(rows: dict, got: dict, k: int) -> None:
    """Each key's neighbours are other keys, at the right distances, as near as any."""
    names, at = list(rows), np.array(list(rows.values()), float)
    assert got.keys() == rows.keys()
    for i, name in enumerate(names):
        apart = np.sqrt(((at - at[i]) ** 2).sum(axis=1))
        others = [other for _, other in got[name]]
        assert name not in others and len(set(others)) == len(others)
        assert [d for d, _ in got[name]] == pytest.approx([apart[names.index(o)] for o in others], rel=1e-6, abs=1e-9)
        assert [d for d, _ in got[name]] == pytest.approx(np.sort(np.delete(apart, i))[:k], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("cell_rows", [40, 100_000])
def test_nearest_rows_with_copies_ties_and_outliers(spark, cell_rows):
    rng = np.random.default_rng(3)
    at = np.concatenate([
        rng.normal(size=(400, 2)),
        rng.integers(0, 3, (60, 2)),  # a few places with several rows each
        np.tile([5.0, 5.0], (150, 1)),  # one place with very many
        [[1e6, 0.0], [-1e6, 3.0], [0.0, -0.0], [0.0, 0.0]],
    ])
    rows = {f"r{i}": tuple(map(float, p)) for i, p in enumerate(at)}
    table = spark.createDataFrame([(name, *p, None) for name, p in rows.items()], "name string, x double, y double, note string")
    near = nearest_rows(table, "name", ["x", "y"], 4, cell_rows)
    assert near.columns == ["name", "note", "similar"]
    check(rows, {r.name: [(s.distance, s.row.name) for s in r.similar] for r in near.collect()}, 4)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_nearest_rows_of_few(spark, count):
    rows = {i: (float(i * i),) for i in range(count)}
    table = spark.createDataFrame([(i, *p) for i, p in rows.items()], "id int, x double")
    got = {r.id: [(s.distance, s.row.id) for s in r.similar] for r in nearest_rows(table, "id", ["x"], 5).collect()}
    check(rows, got, 5)


def test_similar_songs(spark, root):
    own = [s for s in Model(root).songs if s["loudness"] is not None and (s["tempo"] or 0) > 0 and (s["duration"] or 0) > 0]
    at = np.array([[s[c] for c in plan.AUDIO] for s in own])
    at = (at - at.mean(axis=0)) / at.std(axis=0)
    got = defaultdict(list)
    for r in sorted(jobs.similar_songs(spark, root).collect(), key=lambda r: r["rank"]):
        assert r["rank"] == len(got[r.source_file]) + 1
        got[r.source_file].append((r.distance, r.similar_source_file))
    check({s["source_file"]: tuple(p) for s, p in zip(own, at, strict=True)}, dict(got), 10)


def test_cover_songs(spark, root):
    titles = defaultdict(list)
    for song in Model(root).songs:
        if None not in (song["title"], song["artist_id"], song["year"]):
            titles[song["title"].lower()].append(song)
    want = set()
    for versions in titles.values():
        first = min(versions, key=lambda s: (s["year"], s["source_file"]))
        for s in versions:
            if s["artist_id"] != first["artist_id"]:
                own = [s[c] for c in ("source_file", "song_id", "title", "artist_name", "year")]
                want.add((*own, first["source_file"], first["artist_name"], first["year"]))
    got = [tuple(r) for r in jobs.cover_songs(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want
