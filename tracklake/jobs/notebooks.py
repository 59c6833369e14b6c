"""Jobs for the per-file tables, joins and rankings of the notebooks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.dashboard import songs
from tracklake.operators.topk import preview
from tracklake.plans import notebooks as plan
from tracklake.plans.records import analysis_records, metadata_records, scan_songs as scan
from tracklake.sources.tables import read_tables
from tracklake.sources.workspace import shared_dir

logger = logging.getLogger(__name__)


def scan_songs(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned 17-column record per readable track file, before dedup."""
    return scan(read_tables(spark, root))


def scan_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Row-0 metadata record of every file, decoded but not cleaned."""
    return metadata_records(read_tables(spark, root))


def scan_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Row-0 audio analysis record of every file."""
    return analysis_records(read_tables(spark, root))


def scan_all_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every metadata row of every file with the year at the same position."""
    return plan.scan_all_rows(read_tables(spark, root))


def scan_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Tempo, meter, key and the bar, beat and tatum series per file."""
    return plan.scan_rhythm(read_tables(spark, root))


def artist_table(spark: SparkSession, root: str) -> DataFrame:
    """The eight artist columns of each file, keyed by song id."""
    return plan.artist_table(read_tables(spark, root))


def track_table(spark: SparkSession, root: str) -> DataFrame:
    """Track id, title, duration, own year and score per file."""
    return plan.track_table(read_tables(spark, root))


def _per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per-file records written once to the shared folder, so the artist,
    track and rhythm branches read the metadata and analysis only once."""
    shared_dir(spark)
    return plan.per_file_records(read_tables(spark, root)).checkpoint(eager=True)


def join_track_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Track rows joined to rhythm rows on the cleaned song id, with fan-out."""
    return plan.join_track_rhythm(_per_file(spark, root), read_tables(spark, root).rhythm)


def song_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Artist, track and rhythm rows joined on the cleaned song id, with fan-out."""
    return plan.song_wide_table(_per_file(spark, root), read_tables(spark, root).rhythm)


def dated_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every scored file row with a known year, without song dedup."""
    return plan.dated_songs(plan.scan_all_rows(read_tables(spark, root)))


def top_dated_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The highest-scoring dated rows."""
    return plan.top_dated_songs(dated_songs(spark, root), k)


def dated_yearly_peak(spark: SparkSession, root: str) -> DataFrame:
    """Peak score per year over all dated rows."""
    return plan.dated_yearly_peak(dated_songs(spark, root))


def dated_popular_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Popular dated rows per year."""
    return plan.dated_popular_by_year(dated_songs(spark, root))


def dedup_titles(spark: SparkSession, root: str) -> DataFrame:
    """One metadata record per exact title, the one with the smallest file."""
    return plan.dedup_titles(metadata_records(read_tables(spark, root)))


def artist_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Artists ranked by their hottest song, with every remaining title."""
    records = metadata_records(read_tables(spark, root))
    logger.info("ranking artists from %d metadata records", records.count())
    return plan.artist_ranking(records)


def artist_title_ranks(spark: SparkSession, root: str) -> DataFrame:
    """The artist ranking in long form, one row per (artist, title), rank 1 best."""
    return plan.artist_title_ranks(metadata_records(read_tables(spark, root)))


def distinct_genres(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw genre values."""
    return plan.distinct_genres(read_tables(spark, root).metadata)


def metadata_shape(spark: SparkSession, root: str) -> DataFrame:
    """Number of metadata records and of metadata fields."""
    return plan.metadata_shape(metadata_records(read_tables(spark, root)))


def preview_songs(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first songs by file path."""
    return preview(songs(spark, root), ["source_file"], n)
