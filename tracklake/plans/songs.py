"""Reports on the cleaned songs: artist profiles, estimated scores and the table's history."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.neighbours import CELL_ROWS, nearest_rows

AUDIO = ("tempo", "duration", "loudness")
SCORE = "song_hotttnesss"
PARTS = 64  # a song's records are first compared within so many parts


def artist_profiles(songs: DataFrame) -> DataFrame:
    """One row per artist id: usual name and location, catalogue size, scores and active years.

    The songs are read once and counted by (artist, name) and by (artist, location), so
    an artist with very many songs is spread over all tasks before its row is made.
    """
    counted = (
        songs.where("artist_id is not null")
        .groupingSets([["artist_id", "artist_name"], ["artist_id", "artist_location"]], "artist_id", "artist_name", "artist_location")
        .agg(
            F.grouping("artist_name").alias("by_location"),
            F.count("*").alias("n"),
            F.count(SCORE).alias("scored"),
            F.max(SCORE).alias("peak"),
            F.sum(SCORE).alias("total"),
            F.min("year").alias("first"),
            F.max("year").alias("last"),
        )
    )
    by_name = F.col("by_location") == 0

    def usual(column: str) -> Column:
        """The value with the most songs; of several, the smallest."""
        return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col("n"), column)))[column]

    return counted.groupBy("artist_id").agg(
        usual("artist_name").alias("artist_name"),
        usual("artist_location").alias("artist_location"),
        F.count("artist_name").alias("name_count"),
        F.sum(F.when(by_name, F.col("n"))).alias("song_count"),
        F.sum(F.when(by_name, F.col("scored"))).alias("scored_song_count"),
        F.max("peak").alias("peak_song_hotttnesss"),
        F.try_divide(F.sum(F.when(by_name, F.col("total"))), F.sum(F.when(by_name, F.col("scored")))).alias("avg_song_hotttnesss"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )


def finite(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.isnan(column) & (F.abs(column) < float("inf"))


def measured(songs: DataFrame) -> DataFrame:
    """Songs with a tempo, a duration and a loudness."""
    return songs.where(finite("tempo") & finite("duration") & finite("loudness") & (F.col("tempo") > 0) & (F.col("duration") > 0))


@dataclass(frozen=True)
class ScoreFit:
    """score = intercept + weights x (tempo, duration, loudness); ``explained`` is the share of variance."""

    intercept: float
    weights: tuple[float, ...]
    explained: float | None

    def column(self) -> Column:
        return sum((F.col(name) * weight for name, weight in zip(AUDIO, self.weights, strict=True)), F.lit(self.intercept))


def fit_scores(songs: DataFrame) -> ScoreFit | None:
    """Least squares over all scored songs; None if they leave the weights open.

    One aggregate gives the means and covariances, which are all that the fit needs.
    """
    columns = [*AUDIO, SCORE]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    row = measured(songs).where(finite(SCORE)).agg(*[F.avg(c) for c in columns], *[F.covar_pop(a, b) for a, b in pairs]).first()
    if row[0] is None:
        return None
    means, covariance = np.array(row[:4]), np.zeros((4, 4))
    for (a, b), value in zip(pairs, row[4:], strict=True):
        i, j = columns.index(a), columns.index(b)
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(np.diag(covariance))[:3]
    if (spread <= 1e-12 * np.abs(means[:3])).any():
        return None
    scaled = covariance[:3, :3] / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < 1e-10:
        return None
    weights = np.linalg.solve(scaled, covariance[:3, 3] / spread) / spread
    explained = float(weights @ covariance[:3, 3] / covariance[3, 3]) if covariance[3, 3] > 0 else None
    return ScoreFit(float(means[3] - weights @ means[:3]), tuple(map(float, weights)), explained)


def predict_scores(songs: DataFrame, fit: ScoreFit | None) -> DataFrame:
    """The estimated score of each measured song without one; NULL without a fit."""
    estimate = fit.column() if fit else F.lit(None).cast("double")
    return measured(songs).where(F.col(SCORE).isNull()).select(
        "source_file", "song_id", "title", "artist_name", estimate.alias("predicted_score")
    )


def song_history(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Which record stood for each song in the songs table, from when to when.

    A record stands from its file's first delivery if no file with a smaller path had
    delivered the song by then. That is first decided within parts of a song's
    records, which leaves few of them, so a song (or the songs without an id) may have
    any number of records.
    """
    known = deliveries.groupBy(F.col("path").alias("source_file")).agg(F.min("delivered_at").alias("valid_from"))
    rows = records.join(known, "source_file").withColumn("part", F.pmod(F.xxhash64("source_file"), F.lit(PARTS)))

    def standing(rows: DataFrame, *keys: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("valid_from", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("least", F.min("source_file").over(before))
        return rows.where("least is null or source_file < least").drop("least")

    rows = standing(standing(rows, "song_id", "part"), "song_id")
    following = Window.partitionBy("song_id").orderBy("valid_from")
    return rows.select(*records.columns, "valid_from", F.lead("valid_from").over(following).alias("valid_to"))


def scaled_audio(songs: DataFrame) -> DataFrame:
    """(source_file, song_id, tempo, duration, loudness) of the measured songs, in standard deviations from the mean."""
    rows = measured(songs).select("source_file", "song_id", *AUDIO)
    stats = rows.agg(*[f(c) for c in AUDIO for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()

    def scaled(name: str, mean: float | None, spread: float | None, least: float | None, most: float | None) -> Column:
        return ((F.col(name) - mean) / spread if spread and least < most else F.lit(0.0)).alias(name)

    return rows.select("source_file", "song_id", *[scaled(c, *stats[4 * i : 4 * i + 4]) for i, c in enumerate(AUDIO)])


def similar_songs(songs: DataFrame, k: int = 10, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` songs most like each measured song in tempo, duration and loudness; rank 1 is the nearest."""
    near = nearest_rows(scaled_audio(songs), "source_file", list(AUDIO), k, cell_rows)
    return near.select("source_file", "song_id", F.posexplode("similar").alias("place", "other")).select(
        "source_file",
        (F.col("place") + 1).alias("rank"),
        "song_id",
        F.col("other.row.source_file").alias("similar_source_file"),
        F.col("other.row.song_id").alias("similar_song_id"),
        "other.distance",
    )


def cover_songs(songs: DataFrame) -> DataFrame:
    """Songs whose title another artist released first, beside that original.

    Titles are compared in lower case. The original is the version of the smallest year,
    of several the one with the smallest file path. It is found by an aggregate, so a
    title may have any number of versions.
    """
    versions = songs.where("title is not null and artist_id is not null and year is not null").withColumn("key", F.lower("title"))
    first = versions.groupBy("key").agg(
        F.min(F.struct("year", "source_file", "artist_id", "artist_name")).alias("original"), F.count("*").alias("n")
    )
    covers = versions.join(first.where("n > 1"), "key").where("artist_id != original.artist_id")
    return covers.select(
        *["source_file", "song_id", "title", "artist_name", "year"],
        *[F.col(f"original.{c}").alias(f"original_{c}") for c in ("source_file", "artist_name", "year")],
    )
