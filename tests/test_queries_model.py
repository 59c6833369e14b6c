"""Every query over whole tables, checked against the brute-force model."""

from __future__ import annotations

import math

import pytest

from tests.model import Model, dec
from tracklake.jobs import dashboard, explore, indicators, notebooks
from tracklake.plans.explore import ExploreParams


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def same_rows(got, want):
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(close(x, y) for x, y in zip(g, w)), (g, w)


def norm(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def models():
    return {}


def model_for(models, root):
    if root not in models:
        models[root] = Model(root)
    return models[root]


SONG_COLS = ["song_id", "title", "artist_id", "artist_name", "release", "artist_location",
             "song_hotttnesss", "year", "artist_familiarity", "artist_hotttnesss", "tempo",
             "duration", "loudness", "key", "mode", "time_signature", "source_file"]


def test_overview_and_audio(spark, root, models):
    m = model_for(models, root)
    assert dashboard.overview(spark, root).first().asDict() == m.overview()
    got = dashboard.audio_overview_exact(spark, root).first().asDict()
    want = m.audio_overview_exact()
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want), (got, want)
    approx = dashboard.audio_overview(spark, root).first().asDict()
    assert approx["songs_with_tempo"] == want["songs_with_tempo"]
    cov = dashboard.location_coverage(spark, root).first()[0]
    o = m.overview()
    assert close(cov, o["songs_with_location"] / o["song_count"])


def test_rankings(spark, root, models):
    m = model_for(models, root)
    same_rows([tuple(r) for r in dashboard.top_artists(spark, root).collect()], m.top_artists())
    same_rows([tuple(r) for r in dashboard.top_songs(spark, root).collect()], m.top_songs())
    same_rows([tuple(r) for r in dashboard.top_fast_tracks(spark, root).collect()], m.top_fast_tracks())


def test_trends_and_distributions(spark, root, models):
    m = model_for(models, root)
    same_rows([tuple(r) for r in dashboard.yearly_peak(spark, root).collect()], m.yearly_peak())
    same_rows([tuple(r) for r in dashboard.popular_by_year(spark, root).collect()], m.popular_by_year())
    keys = m.distribution("key")
    got = [tuple(r) for r in dashboard.key_distribution(spark, root).collect()]
    assert [(k, n) for k, n, _ in got] == sorted(keys.items(), key=lambda kv: (-kv[1], kv[0]))
    modes = m.distribution("mode")
    got = [(r["mode"], r["song_count"]) for r in dashboard.mode_distribution(spark, root).collect()]
    assert got == sorted(modes.items(), key=lambda kv: (-kv[1], kv[0]))
    ts = m.distribution("time_signature")
    got = [tuple(r) for r in dashboard.time_signature_distribution(spark, root).collect()]
    assert got == [(k, n, f"{k}/4") for k, n in sorted(ts.items())]
    got = [tuple(r)[:3] for r in dashboard.tempo_bands(spark, root).collect()]
    same_rows(got, m.bands("tempo", 20))
    got = [tuple(r)[:3] for r in dashboard.duration_bands(spark, root).collect()]
    same_rows(got, m.bands("duration", 60))


CAT_COLS = ["song_id", "title", "artist_name", "release", "artist_location", "song_hotttnesss",
            "year", "artist_familiarity", "artist_hotttnesss", "tempo", "duration", "loudness",
            "key", "mode", "time_signature", "duration_minutes", "key_label", "mode_label"]


def test_catalog(spark, root, models):
    m = model_for(models, root)
    got = [tuple(r) for r in explore.sorted_catalog(spark, root).collect()]
    same_rows(got, [tuple(c[k] for k in CAT_COLS) for c in m.sorted_catalog()])


@pytest.mark.parametrize(
    "params",
    [
        ExploreParams(),
        ExploreParams(lo=1990, hi=2000, floor=0.3),
        ExploreParams(term="unknown"),
        ExploreParams(term=" a.c ", floor=0.05),
        ExploreParams(term="the", regex=False),
        ExploreParams(lo=3000, hi=3001),
    ],
)
def test_explore(spark, root, models, params):
    m = model_for(models, root)
    want = m.explore(params.lo, params.hi, params.floor, params.term, params.regex)
    got = [tuple(r) for r in explore.explore_catalog(spark, root, params).collect()]
    same_rows(norm(got), norm([tuple(c[k] for k in CAT_COLS) for c in want]))
    summary = explore.explore_summary(spark, root, params).first()
    assert summary["song_count"] == len(want)
    assert summary["artist_count"] == len({c["artist_name"] for c in want})
    same_rows([tuple(r) for r in explore.explore_artists(spark, root, params).collect()],
              m.explore_artists(want))
    page = [tuple(r) for r in explore.explore_page(spark, root, params).collect()]
    order = sorted(want, key=lambda c: (c["_raw"] is None, -(c["_raw"] or 0), c["year"] is None,
                                        c["year"] or 0, c["_file"]))[:250]
    assert [p[0:2] for p in page] == [(c["title"], c["artist_name"]) for c in order]
    top = [tuple(r) for r in explore.explore_top_songs(spark, root, params).collect()]
    scored = sorted([c for c in want if c["song_hotttnesss"] is not None],
                    key=lambda c: (-c["song_hotttnesss"], c["artist_name"], c["_file"]))[:20]
    assert [t[:2] for t in top] == [(c["title"], c["artist_name"]) for c in scored]


def test_notebook_tables(spark, root, models):
    m = model_for(models, root)
    got = {r["title"]: r["source_file"] for r in notebooks.dedup_titles(spark, root).collect()}
    assert got == {t: r["source_file"] for t, r in m.dedup_titles().items()}
    ranking = [tuple(r) for r in notebooks.artist_ranking_job(spark, root).collect()]
    same_rows(ranking, [(a, s, t) for a, s, t in m.artist_ranking()])
    genres = {r[0] for r in notebooks.distinct_genres(spark, root).collect()}
    assert genres == {dec(r["genre"]) for r in m.rows("song_metadata")}
    all_rows = [tuple(r) for r in notebooks.scan_all_rows(spark, root).collect()]
    same_rows(norm(all_rows), norm(m.all_rows()))
    dated = [tuple(r) for r in notebooks.dated_songs(spark, root).collect()]
    same_rows(norm(dated), norm(m.dated()))
    top = [tuple(r) for r in notebooks.top_dated_songs(spark, root).collect()]
    same_rows(top, sorted(m.dated(), key=lambda r: (-r[4], r[0], r[1]))[:10])
    tracks = [tuple(r) for r in notebooks.track_table(spark, root).collect()]
    same_rows(norm(tracks), norm(m.track_rows()))
    assert notebooks.join_track_rhythm(spark, root).count() == m.join_track_rhythm_count()
    assert notebooks.song_wide_table(spark, root).count() == m.wide_count()


def test_indicators(spark, root, models):
    m = model_for(models, root)
    got = [tuple(r) for r in indicators.clean_indicator_csv(spark, root).collect()]
    assert sorted(got, key=str) == sorted(m.indicators(), key=str)
    units = indicators.indicator_units_row(spark, root).collect()
    assert all(r["description"] == "Units" for r in units)


def _arrays_as_tuples(rows):
    return [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows]


def test_rhythm_tables(spark, root, models):
    m = model_for(models, root)
    got = _arrays_as_tuples([tuple(r) for r in notebooks.scan_rhythm(spark, root).collect()])
    same_rows(norm(got), norm(_arrays_as_tuples(m.scan_rhythm())))
    got = _arrays_as_tuples([tuple(r) for r in notebooks.join_track_rhythm(spark, root).collect()])
    same_rows(norm(got), norm(_arrays_as_tuples(m.join_track_rhythm())))


def test_artist_title_ranks(spark, root, models):
    m = model_for(models, root)
    want = [(a, s, i + 1, t) for a, s, titles in m.artist_ranking() for i, t in enumerate(titles)]
    got = [(r["artist_name"], r["max_song_hotttnesss"], r["title_rank"], r["title"])
           for r in notebooks.artist_title_ranks(spark, root).collect()]
    same_rows(norm(got), norm(want))
