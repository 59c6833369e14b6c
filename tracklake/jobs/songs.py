"""Jobs that report on the songs of a dataset root."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.jobs.dashboard import shared_songs, songs
from tracklake.plans import clusters, profiles, rhythm
from tracklake.plans import songs as plan
from tracklake.plans.records import scan_songs
from tracklake.sources.tables import read_tables, table_path
from tracklake.sources.workspace import scratch_path

log = logging.getLogger(__name__)


def artist_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per artist id, whatever the spelling of the name."""
    return plan.artist_profiles(songs(spark, root))


def predict_song_scores(spark: SparkSession, root: str) -> DataFrame:
    """Estimated popularity of the songs without a score; the fit is logged."""
    table = shared_songs(spark, root)
    fit = plan.fit_scores(table)
    if fit:
        log.info("score = %r + %s, explained share of variance %r", fit.intercept, dict(zip(plan.AUDIO, fit.weights)), fit.explained)
    else:
        log.warning("the scored songs do not determine an estimate")
    return plan.predict_scores(table, fit)


def similar_songs(spark: SparkSession, root: str) -> DataFrame:
    """The ten songs most like each song in tempo, duration and loudness."""
    return plan.similar_songs(shared_songs(spark, root))


def cluster_songs(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Songs in ``k`` kinds of sound; the size and centre of each kind are logged."""
    table, path = shared_songs(spark, root), scratch_path(spark, "scaled")
    scaled = plan.scaled_audio(table)
    scaled.write.parquet(path)
    scaled = spark.read.schema(scaled.schema).parquet(path)
    before, centres, sizes = clusters.find_centres(scaled, k)
    result = clusters.cluster_songs(scaled, before, centres)
    means = plan.measured(table).join(result.select("source_file", "cluster"), "source_file").groupBy("cluster")
    for row in means.agg(*[F.avg(c).alias(c) for c in plan.AUDIO]).orderBy("cluster").collect():
        log.info("cluster %d: %d songs, %.1f BPM, %.1f s, %.1f dB", row.cluster, sizes[row.cluster], *row[1:])
    return result


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How strongly popularity, year, artist scores and audio features go together, pair by pair."""
    return profiles.feature_correlations(shared_songs(spark, root))


def profile_track_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which fields of the track files are filled, constant or useless for analysis."""
    return profiles.profile_fields(read_tables(spark, root))


def cover_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs that may be covers: another artist released the title first."""
    return plan.cover_songs(shared_songs(spark, root))


def song_history(spark: SparkSession, root: str) -> DataFrame:
    """Which record stood for each song, from when to when, by the deliveries of its files."""
    return plan.song_history(scan_songs(read_tables(spark, root)), spark.read.parquet(table_path(root, "track_deliveries")))


def beat_tempo_check(spark: SparkSession, root: str) -> DataFrame:
    """Stated tempo of every track beside the tempo of its beats."""
    return rhythm.beat_tempo_check(read_tables(spark, root))
