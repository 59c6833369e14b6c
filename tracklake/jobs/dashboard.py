"""Dashboard jobs over a dataset root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import dashboard as plan
from tracklake.plans.records import songs_table
from tracklake.sources.tables import read_tables
from tracklake.sources.workspace import scratch_path


def songs(spark: SparkSession, root: str, nested: bool = False) -> DataFrame:
    """The cleaned songs table, one row per song id.

    ``nested`` reads the nested per-file table, which only roots of the decode job hold.
    """
    return songs_table(read_tables(spark, root, nested))


def shared_songs(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """The songs table written once, as Parquet, so that each reader takes only its columns.

    For queries that read songs in more than one branch (a ranking and its
    samples, a filter and its default bounds, exact medians), so the ingest
    runs once instead of once per branch. ``stored`` names a songs table that an
    ingest or conversion job has written; it is read as it is, and ``root`` is not.
    """
    if stored:
        return spark.read.parquet(stored)
    table, path = songs(spark, root), scratch_path(spark, "songs")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def overview(spark: SparkSession, root: str) -> DataFrame:
    """Song count, distinct artist ids and coverage of score, year and location."""
    return plan.overview(songs(spark, root))


def location_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of songs whose artist location is known."""
    return plan.location_coverage(plan.overview(songs(spark, root)))


def audio_overview(spark: SparkSession, root: str) -> DataFrame:
    """Tempo, duration, loudness and major-mode summary with approximate medians."""
    return plan.audio_overview(songs(spark, root))


def audio_overview_exact(spark: SparkSession, root: str) -> DataFrame:
    """The audio summary with exact lower medians."""
    return plan.audio_overview(shared_songs(spark, root), exact=True)


def top_artists(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k artists with the hottest songs, with song counts and five sample titles."""
    return plan.top_artists(shared_songs(spark, root), k)


def yearly_peak(spark: SparkSession, root: str) -> DataFrame:
    """Highest popularity score per release year."""
    return plan.yearly_peak(songs(spark, root))


def popular_by_year(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Songs per year whose score reaches the threshold."""
    return plan.popular_by_year(songs(spark, root), threshold)


def key_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Songs per musical key, with the key's name."""
    return plan.key_distribution(songs(spark, root))


def mode_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Songs per mode (major, minor, other values)."""
    return plan.mode_distribution(songs(spark, root))


def time_signature_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Songs per time signature, labelled 'n/4'."""
    return plan.time_signature_distribution(songs(spark, root))


def tempo_bands(spark: SparkSession, root: str) -> DataFrame:
    """Histogram by 20-BPM tempo band with the mean score."""
    return plan.tempo_bands(songs(spark, root))


def duration_bands(spark: SparkSession, root: str) -> DataFrame:
    """Histogram by one-minute duration band with the mean score."""
    return plan.duration_bands(songs(spark, root))


def top_songs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k highest-scoring songs."""
    return plan.top_songs(songs(spark, root), k)


def top_fast_tracks(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k fastest songs by tempo."""
    return plan.top_fast_tracks(songs(spark, root), k)


def audio_scatter(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sample of scored songs with audio features (at most 1,500)."""
    return plan.audio_scatter(songs(spark, root))


def feature_vs_score(spark: SparkSession, root: str, feature: str = "tempo") -> DataFrame:
    """One audio feature against the score over the scatter sample."""
    return plan.feature_vs_score(plan.audio_scatter(songs(spark, root)), feature)


def songs_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the songs table; running it fails on zero songs."""
    return plan.table_shape(songs(spark, root), fail_when_empty=True, what="songs")
