"""Values of per-file tables, peaks, previews and exports, compared with plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.model import Model, dec
from tracklake.jobs import dashboard, explore, notebooks
from tracklake.plans import dashboard as dashboard_plan
from tracklake.plans.indicators import anti_join
from tracklake.plans.records import SONG_COLUMNS


@pytest.fixture(scope="module")
def model(root):
    return Model(root)


def same(df, want: list[dict]) -> None:
    """The same rows in any order; NaN equals NaN."""
    got = Counter(repr(tuple(row)) for row in df.collect())
    assert got == Counter(repr(tuple(row[c] for c in df.columns)) for row in want)


def test_metadata_and_artists_of_each_file(spark, root, model):
    records = [{name: dec(value) for name, value in row.items()} for row in model.meta0.values()]
    metadata = notebooks.scan_metadata(spark, root)
    assert len(metadata.columns) == 21
    same(metadata, records)
    artists = notebooks.artist_table(spark, root)
    assert [c for c in artists.columns if "artist" not in c] == ["source_file", "song_id"] and len(artists.columns) == 9
    same(artists, records)


def test_preview(spark, root, model):
    first = sorted(model.songs, key=lambda s: s["source_file"])[:5]
    assert [tuple(r) for r in notebooks.preview_songs(spark, root).collect()] == [tuple(s[c] for c in SONG_COLUMNS) for s in first]


@pytest.mark.parametrize("feature", ["tempo", "duration", "loudness"])
def test_feature_vs_score(spark, root, feature):
    scatter = dashboard.audio_scatter(spark, root)
    want = [{"feature_value": r[feature], "song_hotttnesss": r.song_hotttnesss} for r in scatter.collect() if r[feature] is not None]
    same(dashboard_plan.feature_vs_score(scatter, feature), want)


def test_anti_join_keeps_rows_without_a_match(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3), ("c", None)], "k string, n int")
    unwanted = spark.createDataFrame([("a", 9), ("a", 9), (None, 9)], "k string, other int")
    assert sorted(anti_join(rows, unwanted, ["k"]).collect(), key=str) == sorted(rows.where("k is null or k != 'a'").collect(), key=str)
    assert anti_join(rows, unwanted.limit(0), ["k"]).count() == 5
