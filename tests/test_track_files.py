"""Decoding track files and archives, with a JSON stand-in for HDF5.

These tests write small made-up track files as JSON with the same dataset
layout and decode them with a JSON decoder; the listing, batching, schemas,
cleaning and error handling are the real ones.
"""

from __future__ import annotations

import io
import json
import os
import tarfile

import pytest

from tracklake.plans.records import scan_songs, songs_table
from tracklake.sources.archive import is_safe_member, scan_archives
from tracklake.sources.tables import read_tables
from tracklake.sources.trackfiles import (
    METADATA_RECORD,
    decode_files,
    read_track_files,
    write_record_tables,
)

TEXT = {"analyzer_version", "artist_id", "artist_location", "artist_mbid", "artist_name", "genre",
        "release", "song_id", "title", "audio_md5", "track_id"}


def json_decoder(content: bytes) -> dict:
    """Test decoder: JSON with the HDF5 dataset layout; text becomes bytes."""
    doc = json.loads(content.decode("utf-8"))
    if "metadata" not in doc:
        raise KeyError("/metadata/songs")

    def fix(rec):
        return {k: (v.encode("utf-8") if k in TEXT and isinstance(v, str) else
                    (float("nan") if v == "NaN" else v)) for k, v in rec.items()}

    return {
        "metadata": [fix(r) for r in doc["metadata"]],
        "analysis": [fix(r) for r in doc.get("analysis", [])],
        "musicbrainz": [fix(r) for r in doc["musicbrainz"]] if "musicbrainz" in doc else None,
        "bars_start": doc.get("bars_start", []),
        "beats_start": doc.get("beats_start", []),
        "tatums_start": doc.get("tatums_start", []),
    }


def meta(i, **over):
    rec = {f: 0 for f in METADATA_RECORD.fieldNames()}
    rec.update({
        "analyzer_version": "", "artist_7digitalid": -1, "artist_familiarity": 0.5,
        "artist_hotttnesss": 0.25, "artist_id": f"AR{i % 3}", "artist_latitude": "NaN",
        "artist_location": "", "artist_longitude": "NaN", "artist_mbid": "",
        "artist_name": f" Artist {i % 3}\t", "artist_playmeid": -1, "genre": "",
        "release": f"Release {i}", "release_7digitalid": -1, "song_hotttnesss": i / 20,
        "song_id": f"SO{i:04d}", "title": f"Song {i}\u0000", "track_7digitalid": -1,
    })
    rec.update(over)
    return rec


def analysis(i):
    names = ["analysis_sample_rate", "audio_md5", "danceability", "duration", "end_of_fade_in",
             "energy", "key", "key_confidence", "loudness", "mode", "mode_confidence",
             "start_of_fade_out", "tempo", "time_signature", "time_signature_confidence", "track_id"]
    rec = {n: 0 for n in names}
    rec.update({"analysis_sample_rate": 22050, "audio_md5": "x", "duration": 100.0 + i,
                "tempo": 90.0 + i, "loudness": -5.0, "key": i % 12, "mode": i % 2,
                "time_signature": 4, "track_id": f"TR{i:04d}"})
    for n in ("idx_bars_confidence", "idx_bars_start", "idx_beats_confidence", "idx_beats_start",
              "idx_sections_confidence", "idx_sections_start", "idx_segments_confidence",
              "idx_segments_loudness_max", "idx_segments_loudness_max_time",
              "idx_segments_loudness_start", "idx_segments_pitches", "idx_segments_start",
              "idx_segments_timbre", "idx_tatums_confidence", "idx_tatums_start"):
        rec[n] = 0
    return rec


def write_dataset(root):
    """20 regular files plus odd ones: corrupt, no analysis, no year, two rows, a .txt."""
    paths = {}
    for i in range(20):
        d = os.path.join(root, "A", chr(ord("A") + i % 3), "C")
        os.makedirs(d, exist_ok=True)
        doc = {"metadata": [meta(i)], "analysis": [analysis(i)], "musicbrainz": [{"year": 1990 + i, "idx_artist_mbtags": 0}],
               "bars_start": [0.0, 2.0], "beats_start": [0.0, 0.5, 1.0], "tatums_start": [0.0, 0.25]}
        if i == 7:  # a song repeated in a later file
            doc["metadata"][0]["song_id"] = "SO0003"
        paths[i] = os.path.join(d, f"TR{i:04d}.h5")
        with open(paths[i], "w") as fh:
            json.dump(doc, fh)
    odd = os.path.join(root, "B", "B", "B")
    os.makedirs(odd, exist_ok=True)
    with open(os.path.join(odd, "TRBAD1.h5"), "w") as fh:
        fh.write("{not json")  # deliberately corrupt, made up for the test
    with open(os.path.join(odd, "TRNOAN.h5"), "w") as fh:
        json.dump({"metadata": [meta(50)]}, fh)
    with open(os.path.join(odd, "TRNOYR.h5"), "w") as fh:
        json.dump({"metadata": [meta(51)], "analysis": [analysis(51)]}, fh)
    with open(os.path.join(odd, "TRTWO.h5"), "w") as fh:
        json.dump({"metadata": [meta(52), meta(53)], "analysis": [analysis(52), analysis(53)],
                   "musicbrainz": [{"year": 0, "idx_artist_mbtags": 0}, {"year": 2001, "idx_artist_mbtags": 0}]}, fh)
    with open(os.path.join(odd, "README.txt"), "w") as fh:
        fh.write("not a track file")
    return paths


@pytest.fixture(scope="module")
def decoded_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tracks"))
    write_dataset(root)
    target = str(tmp_path_factory.mktemp("records"))
    write_record_tables(spark, read_track_files(spark, root), target, decoder=json_decoder)
    return root, target


def test_decode_writes_record_tables(spark, decoded_root):
    _, target = decoded_root
    errors = spark.read.parquet(f"{target}/decode_errors.parquet").collect()
    assert sorted(os.path.basename(r["source_file"]) for r in errors) == ["TRBAD1.h5"]
    meta_rows = spark.read.parquet(f"{target}/song_metadata.parquet")
    assert meta_rows.count() == 20 + 1 + 1 + 2
    two = meta_rows.where("source_file like '%TRTWO.h5'").orderBy("row_index").collect()
    assert [r["row_index"] for r in two] == [0, 1]


def test_songs_from_decoded_files(spark, decoded_root):
    _, target = decoded_root
    # the decode job writes song_* tables; the listing is not needed for songs
    tables = read_tables(spark, target)
    scanned = {os.path.basename(r["source_file"]): r for r in scan_songs(tables).collect()}
    assert "TRBAD1.h5" not in scanned and "TRNOAN.h5" not in scanned
    assert scanned["TRNOYR.h5"]["year"] is None
    assert scanned["TRTWO.h5"]["year"] is None  # row 0 has year 0
    r = scanned["TR0001.h5"]
    assert r["title"] == "Song 1" and r["artist_name"] == "Artist 1" and r["artist_location"] is None
    songs = {r["song_id"]: r for r in songs_table(tables).collect()}
    assert os.path.basename(songs["SO0003"]["source_file"]) == "TR0003.h5"
    assert len(songs) == len(scanned) - 1


def test_fail_mode_raises(spark, decoded_root):
    root, _ = decoded_root
    with pytest.raises(Exception):
        decode_files(read_track_files(spark, root), json_decoder, on_error="fail").collect()


def _tar(path, members, mode):
    with tarfile.open(path, mode) as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_archives(spark, tmp_path, decoded_root):
    root, _ = decoded_root
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(root) for f in fs if f.endswith(".h5"))
    members = [(os.path.relpath(p, root), open(p, "rb").read()) for p in files]
    half = len(members) // 2
    good = [str(tmp_path / "a.tar"), str(tmp_path / "b.tar.gz"), str(tmp_path / "c.tgz")]
    _tar(good[0], members[:half], "w")
    _tar(good[1], members[half:-2], "w:gz")
    _tar(good[2], members[-2:] + [("notes.txt", b"x")], "w:gz")
    with tarfile.open(str(tmp_path / "link.tar"), "w") as tar:
        link = tarfile.TarInfo("A/link.h5")
        link.type = tarfile.SYMTYPE
        link.linkname = "../../etc/passwd"
        tar.addfile(link)
        info = tarfile.TarInfo("A/real.h5")
        data = members[0][1]
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    listing = spark.createDataFrame([(p,) for p in good + [str(tmp_path / "link.tar")]], "path string")
    rows = scan_archives(spark, listing)
    got = rows.select("path", "length").collect()
    assert len(got) == len(members) + 1  # the symlink is not a regular file
    decoded = decode_files(rows, json_decoder).where("error is null").count()
    assert decoded == len(members) + 1 - 1

    for bad in (("../x.h5", b"{}"), ("/x.h5", b"{}")):
        p = str(tmp_path / f"bad{len(bad[0])}.tar")
        _tar(p, [bad], "w")
        with pytest.raises(Exception, match="unsafe"):
            scan_archives(spark, spark.createDataFrame([(p,)], "path string")).collect()
    empty = str(tmp_path / "empty.tar")
    _tar(empty, [], "w")
    with pytest.raises(Exception, match="no"):
        scan_archives(spark, spark.createDataFrame([(empty,)], "path string")).collect()


def test_member_names():
    assert is_safe_member("A/B/C/TR1.h5")
    assert not is_safe_member("../x.h5")
    assert not is_safe_member("/x.h5")
    assert not is_safe_member("a/../../x.h5")


def test_songs_from_nested_records_equal_joined_records(spark, tmp_path):
    from tracklake.plans.records import dedup_songs, song_rows, songs_table

    root = str(tmp_path / "tracks")
    write_dataset(root)
    target = str(tmp_path / "decoded")
    write_record_tables(spark, read_track_files(spark, root), target, decoder=json_decoder)
    tables = read_tables(spark, target)
    nested = songs_table(read_tables(spark, target, nested=True))
    joined = dedup_songs(song_rows(tables))
    plan = nested._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1 and "musicbrainz" in scans[0], scans
    assert sorted(map(tuple, nested.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
