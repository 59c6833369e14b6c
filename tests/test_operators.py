"""The general operators on small built tables, including skewed keys."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.operators import (
    exact_lower_quantile,
    hash_sample,
    keep_first,
    row_index,
    union_by_name,
    zip_by_position,
)
from tracklake.plans import dashboard, explore
from tracklake.plans.explore import ExploreParams
from tracklake.plans.indicators import clean_indicators
from tracklake.plans.records import dedup_songs

SONGS_DDL = (
    "song_id string, title string, artist_id string, artist_name string, release string, "
    "artist_location string, song_hotttnesss double, year int, artist_familiarity double, "
    "artist_hotttnesss double, tempo double, duration double, loudness double, key int, "
    "mode int, time_signature int, source_file string"
)


def song(spark, rows):
    base = dict(song_id=None, title=None, artist_id=None, artist_name=None, release=None,
                artist_location=None, song_hotttnesss=None, year=None, artist_familiarity=None,
                artist_hotttnesss=None, tempo=None, duration=None, loudness=None, key=None,
                mode=None, time_signature=None, source_file=None)
    cols = list(base)
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], SONGS_DDL)


def test_dedup_keeps_smallest_file_and_collapses_nulls(spark):
    df = song(spark, [
        {"song_id": "S1", "source_file": "b"}, {"song_id": "S1", "source_file": "a"},
        {"song_id": None, "source_file": "c"}, {"song_id": None, "source_file": "d"},
    ])
    got = sorted((r["song_id"] or "", r["source_file"]) for r in dedup_songs(df).collect())
    assert got == [("", "c"), ("S1", "a")]
    again = dedup_songs(dedup_songs(df))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, dedup_songs(df).collect()), key=str)


def test_keep_first_under_a_hot_key(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id"),
    )
    out = keep_first(df.repartition(16), ["k"], [F.desc("id")])
    assert out.where("k = 'hot'").first()["id"] == 19998
    assert out.count() == 20000 - 6667 + 1


def test_row_index_dense_and_stable(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    for parts in (1, 4, 7):
        idx = row_index(df.repartition(parts), ["v"], buckets=5).collect()
        assert sorted((r["row_number"], r["v"]) for r in idx) == [(i, i) for i in range(1000)]
    empty = row_index(df.where("v < 0"), ["v"])
    assert empty.count() == 0


def test_zip_by_position(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, x int")
    right = spark.createDataFrame([("z", 10), ("y", 20)], "k2 string, y int")
    got = zip_by_position(left, right, ["k"], ["k2"]).orderBy("row_number").collect()
    assert [(r["k"], r["k2"]) for r in got] == [("a", "y"), ("b", "z")]


def test_exact_lower_quantile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert spark.range(1).select(exact_lower_quantile(df, "v")).first()[0] == 2.0
    tempos = spark.createDataFrame([(0.0,), (0.0,), (100.0,), (200.0,)], "v double")
    assert spark.range(1).select(exact_lower_quantile(tempos, "v")).first()[0] == 0.0


def test_hash_sample_independent_of_layout(spark):
    df = spark.range(0, 10000).select(F.format_string("f%05d", "id").alias("file"))
    one = {r[0] for r in hash_sample(df.coalesce(1), 0.35, 7, "file").collect()}
    many = {r[0] for r in hash_sample(df.repartition(8), 0.35, 7, "file").collect()}
    assert one == many
    assert abs(len(one) - 3500) < 4 * (10000 * 0.35 * 0.65) ** 0.5
    capped = hash_sample(df, 0.35, 7, "file", cap=100).collect()
    assert len(capped) == 100 and {r[0] for r in capped} <= one


def test_union_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "a int, s string")
    b = spark.createDataFrame([(2.0, "y"), (3.0, "z")], "b double, s string")
    out = union_by_name(a, b)
    assert out.columns == ["a", "s", "b"] and out.count() == 3


def test_audio_overview_edge_cases(spark):
    df = song(spark, [{"tempo": 0.0, "mode": 1, "source_file": "a"}, {"tempo": 0.0, "mode": 1, "source_file": "b"},
                      {"tempo": 100.0, "mode": 0, "source_file": "c"}, {"tempo": 200.0, "mode": -1, "source_file": "d"}])
    row = dashboard.audio_overview(df, exact=True).first()
    assert row["songs_with_tempo"] == 2 and row["avg_tempo"] == 150.0 and row["median_tempo"] == 0.0
    assert row["major_share"] == 0.667
    only_odd = dashboard.audio_overview(song(spark, [{"mode": -1, "source_file": "a"}])).first()
    assert only_odd["major_share"] is None and only_odd["median_tempo"] is None


def test_track_count_counts_rows_or_ids(spark):
    df = song(spark, [{"song_id": "S1", "artist_name": "A", "song_hotttnesss": 0.5, "year": 2000, "source_file": "a"},
                      {"song_id": None, "artist_name": "A", "song_hotttnesss": 0.4, "year": 2001, "source_file": "b"}])
    assert dashboard.top_artists(df).first()["track_count"] == 2
    explored = explore.explore(df)
    assert explore.explore_artists(explored).first()["track_count"] == 1


def test_sample_titles(spark):
    titles = ["f", "a", "a", "e", "d", "c", "b"]
    df = song(spark, [{"title": t, "artist_name": "X", "song_hotttnesss": 0.1, "song_id": f"S{i}", "source_file": str(i)}
                      for i, t in enumerate(titles)])
    assert dashboard.top_artists(df).first()["sample_titles"] == "a, b, c, d, e"


def test_thresholds_see_raw_or_displayed_scores(spark):
    df = song(spark, [{"song_id": "S1", "song_hotttnesss": 0.4996, "year": 2000, "source_file": "a"}])
    assert dashboard.popular_by_year(df).count() == 0
    assert explore.explore(df, ExploreParams(floor=0.5)).count() == 1


def test_year_filter_defaults(spark):
    df = song(spark, [{"song_id": "S1", "year": 1999, "source_file": "a"}, {"song_id": "S2", "source_file": "b"}])
    assert explore.explore(df).count() == 1
    no_years = song(spark, [{"song_id": "S1", "source_file": "a"}, {"song_id": "S2", "source_file": "b"}])
    assert explore.explore(no_years).count() == 2
    assert explore.explore(df, ExploreParams(floor=0.05)).count() == 0


def test_search(spark):
    df = song(spark, [{"song_id": "S1", "artist_name": "BJÖRK", "year": 1, "source_file": "a"},
                      {"song_id": "S2", "title": "abc", "year": 1, "source_file": "b"},
                      {"song_id": "S3", "title": "a.c", "artist_name": "Z", "year": 1, "source_file": "c"}])
    assert explore.explore(df, ExploreParams(term=" björk ")).count() == 1
    assert explore.explore(df, ExploreParams(term="a.c")).count() == 2
    assert explore.explore(df, ExploreParams(term="a.c", regex=False)).count() == 1
    assert explore.explore(df, ExploreParams(term="unknown")).count() == 1  # only S2 has no artist


def test_top_songs_null_artist_first(spark):
    df = song(spark, [{"song_id": "S1", "artist_name": "A", "song_hotttnesss": 0.9, "source_file": "a"},
                      {"song_id": "S2", "artist_name": None, "song_hotttnesss": 0.9, "source_file": "b"}])
    got = [r["artist_name"] for r in dashboard.top_songs(df).collect()]
    assert got == ["Unknown artist", "A"]


def test_empty_inputs(spark):
    empty = song(spark, [])
    assert dashboard.overview(empty).first()["song_count"] == 0
    assert dashboard.location_coverage(dashboard.overview(empty)).first()[0] == 0.0
    assert dashboard.top_artists(empty).count() == 0
    assert explore.explore_summary(explore.explore(empty)).first().asDict() == {
        "song_count": 0, "artist_count": 0, "avg_song_hotttnesss": None}
    with pytest.raises(Exception, match="no songs"):
        dashboard.table_shape(empty, fail_when_empty=True, what="songs").collect()


def test_indicator_cleaning(spark):
    sheet = spark.createDataFrame(
        [("Units", "Thousands", "%"), ("1990", "57000", "7.1"), (None, "1", "2"), ("1991", None, "8"),
         ("1992", "", "9"), ("1990", "57000", "7.1"), ("units", "x", "y")],
        "description string, population_gb_ni string, unemployment_rate string",
    )
    got = sorted(map(tuple, clean_indicators(sheet).collect()), key=str)
    assert got == sorted([("1990", "57000", "7.1"), ("1990", "57000", "7.1"), ("1992", "", "9"), ("units", "x", "y")], key=str)


def test_filter_valid(spark):
    from tracklake.operators import drop_index_column, filter_valid

    df = spark.createDataFrame([(1, 2.0, None), (None, 1.0, 1), (1, 0.0, 1), (1, 3.0, 1)], "a int, b double, c int")
    assert filter_valid(df, present=["a"], positive=["b"], any_of=["c"]).count() == 1
    assert filter_valid(df).count() == 4
    assert drop_index_column(spark.createDataFrame([(0, 1)], "_c0 int, x int")).columns == ["x"]


def test_rankings_with_a_hot_artist(spark):
    # one artist holds a third of the rows, each under its own title
    rows = []
    for i in range(3000):
        artist = "Hot" if i % 3 == 0 else f"A{i % 50}"
        rows.append({"song_id": f"S{i}", "artist_name": artist, "title": f"t{i:05d}",
                     "song_hotttnesss": (i % 997) / 997, "source_file": f"f{i:05d}"})
    df = song(spark, rows).repartition(8)
    got = {r["artist_name"]: r for r in dashboard.top_artists(df, k=51).collect()}
    hot = [r for r in rows if r["artist_name"] == "Hot"]
    assert got["Hot"]["track_count"] == len(hot)
    assert got["Hot"]["sample_titles"] == ", ".join(sorted(r["title"] for r in hot)[:5])
    assert got["Hot"]["peak_song_hotttnesss"] == float(np.round(max(r["song_hotttnesss"] for r in hot), 3))
