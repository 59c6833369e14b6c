"""Raw HDF5 track files and archives of them, read from their bytes."""

from __future__ import annotations

import pytest
from tracklake.sources.hdf5 import TrackFile, decode_track
from tests.conftest import dataset


@pytest.fixture(scope="module")
def contents(spark):
    rows = spark.read.parquet(f"{dataset('sf0.01')}/track_contents.parquet").collect()
    return {r.path: bytes(r.content) for r in rows}


def test_damaged_bytes_raise_value_error(contents):
    whole = max((c for c in contents.values() if c[:4] == b"\x89HDF"), key=len)
    damaged = [b"", b"some text", whole[:50], whole[:-1], whole + b"x"]
    for at in range(60, len(whole), len(whole) // 150):  # a changed byte may go unseen, but must not do worse
        damaged.append(whole[:at] + bytes([whole[at] ^ 0xFF]) + whole[at + 1 :])
    for n, content in enumerate(damaged):
        try:
            decode_track(content)
            assert n >= 5
        except ValueError:
            pass


def test_absent_datasets_are_none(contents):
    whole = max((c for c in contents.values() if c[:4] == b"\x89HDF"), key=len)
    file = TrackFile(whole)
    assert file.dataset("/metadata/songs") is not None
    assert file.dataset("/metadata/none") is None and file.dataset("/none/songs") is None
