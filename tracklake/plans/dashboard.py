"""The dashboard's results, all computed from the cleaned songs table.

Each function is a lazy plan over ``songs``. Aggregates fuse their measures
into one pass with partial (map-side) aggregation; rankings are top-k plans
whose tasks keep only k rows each; the one global sort is the sorted catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.display import (
    band_label,
    exact_mean,
    fill_display,
    key_label,
    mode_label,
    round_half_even,
    safe_share,
    time_signature_label,
)
from tracklake.operators.counts import band_histogram, value_counts
from tracklake.operators.filters import filter_valid
from tracklake.operators.quantile import exact_lower_quantile
from tracklake.operators.ranking import rank_with_samples
from tracklake.operators.sampling import hash_sample
from tracklake.operators.topk import top_k
from tracklake.plans.records import SONGS_SQL

SCORE = "song_hotttnesss"
AUDIO_FEATURES = ("tempo", "duration", "loudness")
MEDIAN_ACCURACY = 10000  # percentile_approx rank error is at most n / accuracy


def overview(songs: DataFrame) -> DataFrame:
    """Headline counts: songs, distinct artist ids, and coverage of key fields."""
    return songs.agg(
        F.count("*").alias("song_count"),
        F.count_distinct("artist_id").alias("artist_count"),
        F.count(SCORE).alias("songs_with_hotness"),
        F.count("year").alias("songs_with_year"),
        F.count("artist_location").alias("songs_with_location"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def location_coverage(overview_row: DataFrame) -> DataFrame:
    """Share of songs with a known artist location; 0.0 for no songs."""
    return overview_row.select(
        F.coalesce(safe_share("songs_with_location", "song_count"), F.lit(0.0)).alias(
            "location_coverage"
        )
    )


def audio_overview(songs: DataFrame, exact: bool = False) -> DataFrame:
    """Tempo, duration, loudness and major-mode summary in one row.

    Medians run over every non-NULL value, zeros included; the tempo and
    duration means use only positive values. With ``exact`` the medians are
    exact lower medians from a distributed sort instead of approximations.
    """
    measures = [
        F.count_if(F.col("tempo") > 0).alias("songs_with_tempo"),
        F.count_if(F.col("duration") > 0).alias("songs_with_duration"),
        F.count("loudness").alias("songs_with_loudness"),
        round_half_even(exact_mean(F.when(F.col("tempo") > 0, F.col("tempo"))), 1).alias("avg_tempo"),
        round_half_even(exact_mean(F.when(F.col("duration") > 0, F.col("duration"))), 1).alias(
            "avg_duration"
        ),
        round_half_even(exact_mean("loudness"), 1).alias("avg_loudness"),
        round_half_even(
            safe_share(
                F.count_if(F.col("mode") == 1),
                F.count_if(F.col("mode") == 0) + F.count_if(F.col("mode") == 1),
            ),
            3,
        ).alias("major_share"),
    ]
    if exact:
        median_tempo = round_half_even(exact_lower_quantile(songs, "tempo"), 1)
        median_duration = round_half_even(exact_lower_quantile(songs, "duration"), 1)
    else:
        measures += [
            F.percentile_approx("tempo", 0.5, MEDIAN_ACCURACY).alias("__median_tempo"),
            F.percentile_approx("duration", 0.5, MEDIAN_ACCURACY).alias("__median_duration"),
        ]
        median_tempo = round_half_even("__median_tempo", 1)
        median_duration = round_half_even("__median_duration", 1)
    row = songs.agg(*measures)
    return row.select(
        "songs_with_tempo",
        "songs_with_duration",
        "songs_with_loudness",
        median_tempo.alias("median_tempo"),
        "avg_tempo",
        median_duration.alias("median_duration"),
        "avg_duration",
        "avg_loudness",
        "major_share",
    )


def top_artists(songs: DataFrame, k: int = 20, samples: int = 5) -> DataFrame:
    """The k artists with the hottest songs among scored songs.

    Artists are grouped by filled name (exact text). Peak is the unrounded
    maximum score, rounded only for display after ranking.
    """
    scored = songs.where(F.col(SCORE).isNotNull()).select(
        fill_display("artist_name").alias("artist_name"),
        fill_display("title").alias("title"),
        F.col(SCORE),
    )
    ranked = rank_with_samples(
        scored,
        "artist_name",
        [F.max(SCORE).alias("peak_song_hotttnesss"), F.count("*").alias("track_count")],
        [F.desc("peak_song_hotttnesss"), F.desc("track_count"), F.asc("artist_name")],
        k,
        "title",
        "sample_titles",
        samples,
    )
    return ranked.select(
        "artist_name",
        round_half_even("peak_song_hotttnesss", 3).alias("peak_song_hotttnesss"),
        "track_count",
        "sample_titles",
    )


def yearly_peak(songs: DataFrame, score: str = SCORE, digits: int | None = 3) -> DataFrame:
    """Maximum score per year over rows with both; year ascending."""
    peak = F.max(score)
    if digits is not None:
        peak = round_half_even(peak, digits)
    return (
        songs.where(F.col("year").isNotNull() & F.col(score).isNotNull())
        .groupBy("year")
        .agg(peak.alias("peak_song_hotttnesss"))
        .orderBy("year")
    )


def popular_by_year(songs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Songs per year whose unrounded score reaches ``threshold``."""
    return (
        songs.where(F.col("year").isNotNull() & (F.col(SCORE) >= threshold))
        .groupBy("year")
        .agg(F.count("*").alias("popular_song_count"))
        .orderBy("year")
    )


def key_distribution(songs: DataFrame) -> DataFrame:
    """Songs per key value (odd values kept), with the key's name."""
    return (
        value_counts(songs, "key")
        .withColumn("key_label", key_label("key"))
        .orderBy(F.desc("song_count"), F.asc("key"))
    )


def mode_distribution(songs: DataFrame) -> DataFrame:
    """Songs per mode value (odd values kept), with the mode's name."""
    return (
        value_counts(songs, "mode")
        .withColumn("mode_label", mode_label("mode"))
        .orderBy(F.desc("song_count"), F.asc("mode"))
    )


def time_signature_distribution(songs: DataFrame) -> DataFrame:
    """Songs per time signature, 0 included, labelled 'n/4'."""
    return (
        value_counts(songs, "time_signature")
        .withColumn("time_signature_label", time_signature_label("time_signature"))
        .orderBy("time_signature")
    )


def tempo_bands(songs: DataFrame, width: int = 20) -> DataFrame:
    """Histogram of positive tempos by 20-BPM band with the mean score."""
    bands = band_histogram(songs, "tempo", width, "tempo_band_start", SCORE, mean_name="avg_song_hotttnesss")
    return bands.withColumn("tempo_band_label", band_label("tempo_band_start", "tempo", width)).orderBy(
        "tempo_band_start"
    )


def duration_bands(songs: DataFrame, width: int = 60) -> DataFrame:
    """Histogram of positive durations by one-minute band with the mean score."""
    bands = band_histogram(
        songs, "duration", width, "duration_band_start", SCORE, mean_name="avg_song_hotttnesss"
    )
    return bands.withColumn(
        "duration_band_label", band_label("duration_band_start", "duration", width)
    ).orderBy("duration_band_start")


def top_songs(songs: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring songs; filled and rounded after ranking."""
    ranked = top_k(
        songs.where(F.col(SCORE).isNotNull()),
        [F.desc(SCORE), F.asc_nulls_first("artist_name"), F.asc("source_file")],
        k,
    )
    return ranked.select(
        fill_display("title").alias("title"),
        fill_display("artist_name").alias("artist_name"),
        fill_display("release").alias("release"),
        "year",
        round_half_even(SCORE, 3).alias(SCORE),
    )


def top_fast_tracks(songs: DataFrame, k: int = 20) -> DataFrame:
    """The k fastest songs by tempo; filled and rounded after ranking."""
    ranked = top_k(
        songs.where(F.col("tempo") > 0),
        [F.desc("tempo"), F.asc_nulls_first("artist_name"), F.asc("source_file")],
        k,
    )
    return ranked.select(
        fill_display("title").alias("title"),
        fill_display("artist_name").alias("artist_name"),
        fill_display("release").alias("release"),
        round_half_even("tempo", 1).alias("tempo"),
        round_half_even("duration", 1).alias("duration"),
        round_half_even(SCORE, 3).alias(SCORE),
    )


def audio_scatter(songs: DataFrame, fraction: float = 0.35, seed: int = 7, cap: int = 1500) -> DataFrame:
    """A reproducible sample of scored songs with audio features, for scatter plots."""
    return scatter_points(hash_sample(scatter_songs(songs), fraction, seed, "source_file", cap))


def scatter_songs(songs: DataFrame) -> DataFrame:
    """Songs that a scatter plot can show: scored, with any audio feature."""
    return filter_valid(songs, present=[SCORE], any_of=list(AUDIO_FEATURES))


def scatter_points(songs: DataFrame) -> DataFrame:
    """The plotted columns, rounded for display."""
    return songs.select(
        fill_display("title").alias("title"),
        fill_display("artist_name").alias("artist_name"),
        round_half_even("tempo", 1).alias("tempo"),
        round_half_even("duration", 1).alias("duration"),
        round_half_even("loudness", 1).alias("loudness"),
        round_half_even(SCORE, 3).alias(SCORE),
    )


def feature_vs_score(scatter: DataFrame, feature: str = "tempo") -> DataFrame:
    """Pairs of one audio feature and the score over the scatter sample."""
    if feature not in AUDIO_FEATURES:
        raise ValueError(f"feature must be one of {AUDIO_FEATURES}, got {feature!r}")
    return scatter.where(F.col(feature).isNotNull() & F.col(SCORE).isNotNull()).select(
        F.col(feature).alias("feature_value"), F.col(SCORE)
    )


def table_shape(df: DataFrame, fail_when_empty: bool = False, what: str = "rows") -> DataFrame:
    """Row count and column count; optionally an error when there are no rows.

    The check is an expression, so the plan stays lazy and fails only when run.
    """
    rows = F.count("*")
    if fail_when_empty:
        rows = F.when(rows == 0, F.raise_error(F.lit(f"no {what}: the table is empty"))).otherwise(rows)
    return df.agg(rows.cast("bigint").alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


# DuckDB SQL stating what the counting and trend queries return, over the
# record tables registered as views (see tracklake.plans.records.SONGS_SQL).
def _over_songs(body: str) -> str:
    return SONGS_SQL + body


OVERVIEW_SQL = _over_songs("""
SELECT count(*)::BIGINT AS song_count, count(DISTINCT artist_id)::BIGINT AS artist_count,
       count(song_hotttnesss)::BIGINT AS songs_with_hotness, count(year)::BIGINT AS songs_with_year,
       count(artist_location)::BIGINT AS songs_with_location,
       min(year)::INTEGER AS min_year, max(year)::INTEGER AS max_year
FROM songs
""")

LOCATION_COVERAGE_SQL = _over_songs("""
SELECT coalesce(count(artist_location)::DOUBLE / nullif(count(*), 0), 0.0)::DOUBLE AS location_coverage FROM songs
""")

SONGS_SHAPE_SQL = _over_songs("SELECT count(*)::BIGINT AS row_count, 17::INTEGER AS column_count FROM songs")

YEARLY_PEAK_SQL = _over_songs("""
SELECT year::INTEGER AS year, (round_even(max(song_hotttnesss) * 1000, 0) / 1000)::DOUBLE AS peak_song_hotttnesss
FROM songs WHERE year IS NOT NULL AND song_hotttnesss IS NOT NULL GROUP BY year ORDER BY year
""")

POPULAR_BY_YEAR_SQL = _over_songs("""
SELECT year::INTEGER AS year, count(*)::BIGINT AS popular_song_count
FROM songs WHERE year IS NOT NULL AND song_hotttnesss >= 0.5 GROUP BY year ORDER BY year
""")

KEY_DISTRIBUTION_SQL = _over_songs("""
SELECT key::INTEGER AS key, count(*)::BIGINT AS song_count,
       CASE WHEN key BETWEEN 0 AND 11
            THEN ['C', 'C#/Db', 'D', 'D#/Eb', 'E', 'F', 'F#/Gb', 'G', 'G#/Ab', 'A', 'A#/Bb', 'B'][key + 1]
            ELSE 'Unknown' END AS key_label
FROM songs WHERE key IS NOT NULL GROUP BY key ORDER BY song_count DESC, key
""")

MODE_DISTRIBUTION_SQL = _over_songs("""
SELECT mode::INTEGER AS mode, count(*)::BIGINT AS song_count,
       CASE mode WHEN 0 THEN 'Minor' WHEN 1 THEN 'Major' ELSE 'Unknown' END AS mode_label
FROM songs WHERE mode IS NOT NULL GROUP BY mode ORDER BY song_count DESC, mode
""")

TIME_SIGNATURE_DISTRIBUTION_SQL = _over_songs("""
SELECT time_signature::INTEGER AS time_signature, count(*)::BIGINT AS song_count,
       time_signature::VARCHAR || '/4' AS time_signature_label
FROM songs WHERE time_signature IS NOT NULL GROUP BY time_signature ORDER BY time_signature
""")

TEMPO_BANDS_SQL = _over_songs("""
SELECT b AS tempo_band_start, count(*)::BIGINT AS song_count,
       (round_even(avg(song_hotttnesss::DECIMAL(38, 12)) * 1000, 0) / 1000)::DOUBLE AS avg_song_hotttnesss,
       b::VARCHAR || '-' || (b + 19)::VARCHAR || ' BPM' AS tempo_band_label
FROM (SELECT (floor(tempo / 20) * 20)::INTEGER AS b, song_hotttnesss FROM songs WHERE tempo > 0)
GROUP BY b ORDER BY b
""")

DURATION_BANDS_SQL = _over_songs("""
SELECT b AS duration_band_start, count(*)::BIGINT AS song_count,
       (round_even(avg(song_hotttnesss::DECIMAL(38, 12)) * 1000, 0) / 1000)::DOUBLE AS avg_song_hotttnesss,
       (b // 60)::VARCHAR || '-' || (b // 60 + 1)::VARCHAR || ' min' AS duration_band_label
FROM (SELECT (floor(duration / 60) * 60)::INTEGER AS b, song_hotttnesss FROM songs WHERE duration > 0)
GROUP BY b ORDER BY b
""")

AUDIO_OVERVIEW_EXACT_SQL = _over_songs("""
SELECT count_if(tempo > 0)::BIGINT AS songs_with_tempo,
       count_if(duration > 0)::BIGINT AS songs_with_duration,
       count(loudness)::BIGINT AS songs_with_loudness,
       (round_even(quantile_disc(tempo, 0.5) * 10, 0) / 10)::DOUBLE AS median_tempo,
       (round_even(avg(CASE WHEN tempo > 0 THEN tempo::DECIMAL(38, 12) END) * 10, 0) / 10)::DOUBLE AS avg_tempo,
       (round_even(quantile_disc(duration, 0.5) * 10, 0) / 10)::DOUBLE AS median_duration,
       (round_even(avg(CASE WHEN duration > 0 THEN duration::DECIMAL(38, 12) END) * 10, 0) / 10)::DOUBLE AS avg_duration,
       (round_even(avg(loudness::DECIMAL(38, 12)) * 10, 0) / 10)::DOUBLE AS avg_loudness,
       (round_even(count_if(mode = 1)::DOUBLE / nullif(count_if(mode = 0) + count_if(mode = 1), 0) * 1000, 0) / 1000)::DOUBLE AS major_share
FROM songs
""")
