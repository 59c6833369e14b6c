"""Exports, merges and stored tables: exact round trips on whole tables."""

from __future__ import annotations

import datetime as dt
import os
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.conftest import dataset
from tracklake.jobs import dashboard, explore
from tracklake.plans.records import SONG_COLUMNS, scan_songs
from tracklake.sources.tables import read_tables
from tracklake.streaming.incremental import committed_runs, ingest_increment, replay_ingest, stored_songs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small_root(request):
    if request.param == "odd":
        from tests.conftest import data_dir

        path = data_dir() / "odd"
        if not path.exists():
            path = data_dir().parent / "odd"
        if not path.exists():
            pytest.skip("odd dataset not available")
        return str(path)
    return dataset(request.param)


def test_incremental_runs_equal_full_ingest(spark, small_root, tmp_out):
    tables = read_tables(spark, small_root)
    want = rows(dashboard.songs(spark, small_root))
    store = os.path.join(tmp_out, "store")
    assert rows(replay_ingest(spark, tables, store, runs=3)) == want
    # a later run with nothing new changes nothing
    assert rows(ingest_increment(spark, tables, store)) == want


def test_incremental_resumes_after_a_stop(spark, small_root, tmp_out):
    tables = read_tables(spark, small_root)
    want = rows(dashboard.songs(spark, small_root))
    store = os.path.join(tmp_out, "store2")
    lo, hi = tables.files.agg(F.min("modified_at"), F.max("modified_at")).first()
    mid = lo + (hi - lo) / 2
    ingest_increment(spark, tables, store, mid)
    # a run that stops after writing its data but before its commit marker
    partial = spark.read.parquet(f"{store}/processed/run=0").limit(3)
    partial.write.mode("overwrite").parquet(f"{store}/processed/run=1")
    spark.createDataFrame([], ",".join(f"{c} string" for c in ["x"])).write.mode("overwrite").parquet(f"{store}/songs/run=1")
    assert stored_songs(spark, store).count() == spark.read.parquet(f"{store}/songs/run=0").count()
    final = ingest_increment(spark, tables, store, hi + dt.timedelta(seconds=1))
    assert rows(final) == want
    assert final.columns == SONG_COLUMNS


def test_a_run_rewrites_only_buckets_with_new_songs(spark, small_root, tmp_out):
    tables, store = read_tables(spark, small_root), os.path.join(tmp_out, "store3")
    times = [r[0] for r in tables.files.select("modified_at").distinct().orderBy("modified_at").collect()]
    ingest_increment(spark, tables, store, times[-4], buckets=50)
    final = ingest_increment(spark, tables, store, buckets=7)  # the store keeps its fifty
    first, second = committed_runs(spark, store).orderBy("run").collect()
    assert first.bucket_count == second.bucket_count == 50
    new = {r.path for r in spark.read.parquet(f"{store}/processed/run=1").collect()}
    ids = {r.song_id or "" for r in scan_songs(tables).collect() if r.source_file in new}
    folders = {int(f.split("=")[1]) for f in os.listdir(f"{store}/songs/run=1") if f.startswith("bucket=")}
    assert folders == set(second.buckets) == {crc32(i.encode()) % 50 for i in ids}
    assert len(folders) <= len(new) < 50
    assert rows(final) == rows(dashboard.songs(spark, small_root))
