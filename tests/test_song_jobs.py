"""Song reports, compared with plain Python over the same rows."""

from __future__ import annotations

import gzip
import io
import statistics
import tarfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.model import Model, nan_none
from tracklake.jobs import bundles, dashboard, songs
from tracklake.plans import songs as plan
from tracklake.sources.archive import unpack_archives


@pytest.fixture(scope="module")
def model(root):
    return Model(root)


def test_artist_profiles(spark, root, model):
    groups = defaultdict(list)
    for song in model.songs:
        if song["artist_id"] is not None:
            groups[song["artist_id"]].append(song)
    rows = {r.artist_id: r for r in songs.artist_profiles(spark, root).collect()}
    assert rows.keys() == groups.keys()
    for artist, own in groups.items():
        usual = lambda c: min(((-n, v) for v, n in Counter(s[c] for s in own if s[c] is not None).items()), default=(0, None))[1]
        scores = [s["song_hotttnesss"] for s in own if s["song_hotttnesss"] is not None]
        years = [s["year"] for s in own if s["year"] is not None]
        row = rows[artist]
        assert (row.artist_name, row.artist_location) == (usual("artist_name"), usual("artist_location"))
        assert row.name_count == len({s["artist_name"] for s in own} - {None})
        assert (row.song_count, row.scored_song_count) == (len(own), len(scores))
        assert row.peak_song_hotttnesss == max(scores, default=None)
        assert row.avg_song_hotttnesss == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert (row.first_year, row.last_year) == (min(years, default=None), max(years, default=None))


def test_predicted_scores(spark, root, model):
    measured = [s for s in model.songs if s["loudness"] is not None and (s["tempo"] or 0) > 0 and (s["duration"] or 0) > 0]
    x = lambda rows: np.array([[1, s["tempo"], s["duration"], s["loudness"]] for s in rows])
    known = [s for s in measured if s["song_hotttnesss"] is not None]
    weights = np.linalg.lstsq(x(known), np.array([s["song_hotttnesss"] for s in known]), rcond=None)[0]
    unknown = [s for s in measured if s["song_hotttnesss"] is None]
    want = dict(zip([s["source_file"] for s in unknown], x(unknown) @ weights, strict=True))
    got = {r.source_file: r.predicted_score for r in songs.predict_song_scores(spark, root).collect()}
    assert got == pytest.approx(want, rel=1e-8)


def test_scores_stay_open_when_songs_do_not_determine_them(spark):
    rows = [(str(i), str(i), "t", "a", 100.0 + i, 200.0 + 2 * i, -5.0 - i % 3, None if i % 2 else 0.5) for i in range(20)]
    table = spark.createDataFrame(
        rows, "source_file string, song_id string, title string, artist_name string, tempo double, duration double, loudness double, song_hotttnesss double"
    )
    for part in (table, table.limit(0)):  # duration follows from tempo; no songs
        assert plan.fit_scores(part) is None
        assert plan.predict_scores(part, None).where("predicted_score is not null").isEmpty()


def test_song_history(spark, root, model):
    records = {r["source_file"]: r["song_id"] for r in model.scan_songs}
    arrivals = defaultdict(set)
    for row in model.rows("track_deliveries"):
        if row["path"] in records:
            arrivals[row["delivered_at"]].add(row["path"])
    stands, want = {}, {}
    for time in sorted(arrivals):
        new = dict(stands)
        for path in arrivals[time]:
            new[records[path]] = min(path, new.get(records[path], path))
        for song, path in new.items():
            if stands.get(song) != path:
                want[path] = [time, None]
                if song in stands:
                    want[stands[song]][1] = time
        stands = new
    plain = lambda t: t and t.replace(tzinfo=None)
    rows = songs.song_history(spark, root).selectExpr("source_file", "string(valid_from) a", "string(valid_to) b").collect()
    text = lambda t: t and str(plain(t))
    seconds = lambda t: t and t[:19]
    assert {r.source_file: (seconds(r.a), seconds(r.b)) for r in rows} == {
        path: (seconds(text(a)), seconds(text(b))) for path, (a, b) in want.items()
    }
    assert len(rows) == len(want)


def test_beat_tempo_check(spark, root, model):
    beats = {r["source_file"]: r["beats_start"] for r in model.rows("song_rhythm") if r["row_index"] == 0}
    rows = {r.source_file: r for r in songs.beat_tempo_check(spark, root).collect()}
    assert rows.keys() == beats.keys() & model.analysis0.keys()
    for file, row in rows.items():
        gaps = [b - a for a, b in zip(beats[file], beats[file][1:]) if 0 < b - a < float("inf")]
        implied = 60 / statistics.median(gaps) if gaps else None
        tempo = nan_none(model.analysis0[file]["tempo"])
        stated = tempo if tempo and tempo > 0 else None
        ratio = stated / implied if stated and implied else None
        assert (row.beat_count, row.stated_tempo) == (len(beats[file]), stated)
        assert (row.beat_tempo, row.tempo_ratio) == (pytest.approx(implied) if implied else None, pytest.approx(ratio) if ratio else None)


def test_dashboard_report_holds_every_value(spark, root, model):
    cells = defaultdict(dict)
    for r in bundles.dashboard_report(spark, root).collect():
        cells[r.result, r.row_number][r.field] = r.text_value if r.text_value is not None else r.number_value
    assert len({name for name, _ in cells}) == 14
    for name in ("overview", "top_artists", "yearly_peak", "key_distribution", "tempo_bands", "top_songs"):
        want = [r.asDict() for r in getattr(dashboard, name)(spark, root).collect()]
        assert [cells[name, i + 1] for i in range(len(want))] == want
        assert (name, len(want) + 1) not in cells
    assert sum(name == "sorted_catalog" for name, _ in cells) == len(model.songs)
    assert {n for name, n in cells if name == "sorted_catalog"} == set(range(1, len(model.songs) + 1))


def archive(*members: tuple[str, bytes]) -> bytes:
    data = io.BytesIO()
    with tarfile.open(fileobj=data, mode="w") as tar:
        for name, content in members:
            info = tarfile.TarInfo(name)
            info.size = len(content)
            tar.addfile(info, io.BytesIO(content))
    return data.getvalue()


def test_unpacking_archives(spark):
    # made-up archives, some damaged on purpose
    good = archive(("a/./x.h5", b"old"), ("a/b/../x.h5", b"new"), ("a/._x.h5", b"fork"), ("a/README.txt", b"hi"), ("y.h5", b""))
    cases = {
        "good.tar": good,
        "good.TGZ": gzip.compress(good),
        "good.tar.bak": good,
        "empty.tar": archive(),
        "nothing.tar": b"",
        "absolute.tar": archive(("x.h5", b"1"), ("/etc/x.h5", b"1")),
        "outside.tar": archive(("a/../../x.h5", b"1")),
        "short.tar": good[:1300],
        "short.tar.gz": gzip.compress(good)[:-9],
        "text.tar": b"no archive" * 100,
    }
    rows = unpack_archives(spark.createDataFrame(list(cases.items()), "archive string, content binary")).collect()
    files = [("a/x.h5", 3, b"new"), ("y.h5", 0, b"")]
    assert sorted((r.archive, r.path, r.length, bytes(r.content)) for r in rows if not r.rejected) == sorted(
        (name, *file) for name in ("good.tar", "good.TGZ") for file in files
    )
    assert {r.archive for r in rows if r.rejected} == cases.keys() - {"good.tar", "good.TGZ", "good.tar.bak"}
