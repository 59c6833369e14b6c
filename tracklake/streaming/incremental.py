"""Incremental ingest in runs: only newly listed files, upserted by song id.

Each run sees the listed track files modified at or before its cutoff that
no committed run processed (compared by path), so a late file listed after
the run that covered its modification time is picked up by the next run.
A run writes, under its own run id:

- ``songs/run=N/bucket=B``: the whole new content of each bucket of song ids that the
  new files' songs fall into (the smallest ``source_file`` of an id stands). Other
  buckets stay as the last run that touched them left them;
- ``processed/run=N``: every path the run handled, readable or not;
- a row of ``commits``, written last, which also names the buckets written.

Readers and later runs only trust committed runs. A run stopped before its
marker is simply redone under the same id (its folders are overwritten), so
no file is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans.records import SONG_COLUMNS, dedup_songs, song_rows_for
from tracklake.sources.manifest import is_track_file
from tracklake.sources.tables import TrackTables
from tracklake.sources.workspace import path_exists, shared_dir

BUCKETS = 64  # of a new store; more of them rewrite less for each run
_COMMITS = "run long, cutoff timestamp, new_files long, bucket_count int, buckets array<int>"


def committed_runs(spark: SparkSession, store: str) -> DataFrame:
    """One row per committed run: run, cutoff, new_files, bucket_count and the buckets it wrote."""
    path = f"{store}/commits"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _COMMITS)
    return spark.read.schema(_COMMITS).parquet(path)


def stored_songs(spark: SparkSession, store: str, buckets: list[int] | None = None) -> DataFrame:
    """The songs table after the latest committed run, or only some buckets of it."""
    written = committed_runs(spark, store).select("run", F.explode("buckets").alias("bucket"))
    latest = written.groupBy("bucket").agg(F.max("run").alias("run")).collect()  # at most one row per bucket
    paths = [f"{store}/songs/run={r.run}/bucket={r.bucket}" for r in latest if buckets is None or r.bucket in buckets]
    if not paths:
        return spark.createDataFrame([], song_rows_schema(spark))
    return spark.read.schema(song_rows_schema(spark)).parquet(*paths)


def song_rows_schema(spark: SparkSession):
    types = {
        "song_hotttnesss": "double", "year": "int", "artist_familiarity": "double",
        "artist_hotttnesss": "double", "tempo": "double", "duration": "double",
        "loudness": "double", "key": "int", "mode": "int", "time_signature": "int",
    }
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in SONG_COLUMNS)


def ingest_increment(
    spark: SparkSession, tables: TrackTables, store: str, cutoff: dt.datetime | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Run one increment up to ``cutoff`` (default: now); returns the new table.

    ``buckets`` is how many buckets a new store gets; a store keeps its number.
    """
    cutoff = cutoff or dt.datetime.now(dt.timezone.utc)
    last, count = committed_runs(spark, store).agg(F.max("run"), F.max("bucket_count")).first()
    run, count = (0, buckets) if last is None else (last + 1, count)
    listed = tables.files.where(F.col("modified_at") <= F.lit(cutoff)).select("path")
    if last is not None:
        done = spark.read.parquet(f"{store}/processed").where(F.col("run") <= last).select("path")
        listed = listed.join(done, "path", "left_anti")
    shared_dir(spark)
    new = listed.checkpoint(eager=True)

    bucket = (F.crc32(F.coalesce("song_id", F.lit(""))) % count).cast("int")
    fresh = song_rows_for(new.where(is_track_file("path")).select(F.col("path").alias("source_file")), tables).checkpoint()
    touched = sorted(r[0] for r in fresh.select(bucket).distinct().collect())
    merged = dedup_songs(stored_songs(spark, store, touched).unionByName(fresh)).withColumn("bucket", bucket)
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/songs/run={run}")
    new.write.mode("overwrite").parquet(f"{store}/processed/run={run}")
    marker = spark.createDataFrame([(run, cutoff, new.count(), count, touched)], _COMMITS)
    marker.write.mode("append").parquet(f"{store}/commits")
    return stored_songs(spark, store)


def replay_ingest(spark: SparkSession, tables: TrackTables, store: str, runs: int = 4) -> DataFrame:
    """Backfill in ``runs`` increments with cutoffs spread over the listing's
    modification times, the last covering every file; returns the table."""
    bounds = tables.files.agg(F.min("modified_at"), F.max("modified_at")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return stored_songs(spark, store)
    result = None
    for i in range(1, runs + 1):
        cutoff = hi if i == runs else lo + (hi - lo) * i / runs
        result = ingest_increment(spark, tables, store, cutoff)
    return result
