"""Per-file tables and rankings of the exploration notebooks.

These work on decoded but uncleaned records: text is UTF-8 with U+FFFD for
invalid bytes and otherwise as stored (padding and NULs kept), numbers are
as stored (NaN kept) unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.cleaning import clean_number, decode_text, join_key
from tracklake.operators.dedup import keep_first
from tracklake.operators.position import row_index
from tracklake.operators.topk import top_k
from tracklake.plans.records import METADATA_FIELDS, decoded, first_rows, metadata_records
from tracklake.sources.tables import TrackTables

ARTIST_COLUMNS = [
    "song_id", "artist_name", "artist_familiarity", "artist_hotttnesss", "artist_latitude",
    "artist_longitude", "artist_location", "artist_id",
]
PARTS = 32  # that the rows of each artist are dealt into when their ranks are joined
TRACK_COLUMNS = ["track_id", "title", "duration", "year", "song_hotttnesss"]
RHYTHM_COLUMNS = [
    "tempo", "bars_start", "beats_start", "time_signature", "tatums_start", "mode", "key",
]
DATED_COLUMNS = ["source_file", "row_index", "song_id", "title", "song_hotttnesss", "year", "genre"]


def artist_table(tables: TrackTables) -> DataFrame:
    """The eight artist columns per file with metadata, keyed by song id."""
    return metadata_records(tables).select("source_file", *ARTIST_COLUMNS)


def per_file_records(tables: TrackTables) -> DataFrame:
    """Row 0 of metadata, analysis and years per file, joined on the file.

    One row per file with metadata; analysis and year fields are NULL where
    the file lacks them (``has_analysis`` tells which). ``key`` is the cleaned song id
    used to join files of the same song.
    """
    meta = decoded(
        first_rows(tables.metadata),
        ["source_file", "song_id", "title", "song_hotttnesss", *ARTIST_COLUMNS[1:]],
    ).withColumn("key", join_key("song_id"))
    audio = decoded(
        first_rows(tables.analysis),
        ["source_file", "track_id", "duration", "tempo", "time_signature", "mode", "key"],
    ).withColumnRenamed("key", "music_key").withColumn("has_analysis", F.lit(True))
    years = first_rows(tables.years).select("source_file", "year")
    rows = meta.join(audio, "source_file", "left").join(years, "source_file", "left")
    return rows.dropDuplicates(["source_file"]).select(
        *[c for c in rows.columns if c != "has_analysis"],
        F.coalesce("has_analysis", F.lit(False)).alias("has_analysis"),
    )


def track_table(tables: TrackTables) -> DataFrame:
    """Track id, title, duration, year and score per file with metadata and analysis.

    Each file carries its own year row (0 kept), NULL when it has none.
    """
    return track_rows(per_file_records(tables)).select(
        "source_file", "song_id", *TRACK_COLUMNS
    )


def track_rows(per_file: DataFrame) -> DataFrame:
    return per_file.where(F.col("has_analysis"))


def onset_series(rhythm: DataFrame) -> DataFrame:
    """The three onset arrays of row 0 per file, as stored."""
    return first_rows(rhythm).select("source_file", "bars_start", "beats_start", "tatums_start")


def scan_rhythm(tables: TrackTables) -> DataFrame:
    """Tempo, meter, key and full onset series per file, arrays as stored."""
    meta = decoded(first_rows(tables.metadata), ["source_file", "song_id"])
    audio = first_rows(tables.analysis).select("source_file", "tempo", "time_signature", "mode", "key")
    per_file = meta.join(audio, "source_file").dropDuplicates(["source_file"])
    return per_file.join(onset_series(tables.rhythm), "source_file").select(
        "source_file", "song_id", "tempo", "time_signature", "mode", "key",
        "bars_start", "beats_start", "tatums_start",
    )


def _track_rhythm_pairs(per_file: DataFrame) -> DataFrame:
    """Matching (track row, rhythm row) pairs on the cleaned id, without arrays.

    The arrays are attached afterwards by the rhythm row's file, so the bulk
    of the bytes is shuffled once, by file, however the ids fan out.
    """
    tracks = track_rows(per_file).where(F.col("key").isNotNull()).select(
        F.col("key").alias("song_id"), *TRACK_COLUMNS
    )
    rhythm_files = track_rows(per_file).where(F.col("key").isNotNull()).select(
        F.col("key").alias("song_id"),
        F.col("source_file").alias("__rhythm_file"),
        "tempo", "time_signature", "mode", F.col("music_key").alias("key"),
    )
    return tracks.join(rhythm_files, "song_id")


def _with_series(pairs: DataFrame, rhythm: DataFrame) -> DataFrame:
    series = onset_series(rhythm).withColumnRenamed("source_file", "__rhythm_file")
    return pairs.join(series, "__rhythm_file")


def join_track_rhythm(per_file: DataFrame, rhythm: DataFrame) -> DataFrame:
    """Track rows joined to rhythm rows on the cleaned song id, with fan-out.

    An id held by t track rows and r rhythm rows gives t * r rows; blank ids
    are NULL keys and never match. Skewed ids are split by AQE's skew join.
    """
    return _with_series(_track_rhythm_pairs(per_file), rhythm).select(
        "song_id", *TRACK_COLUMNS, *RHYTHM_COLUMNS
    )


def song_wide_table(per_file: DataFrame, rhythm: DataFrame) -> DataFrame:
    """Artist, track and rhythm rows joined on the cleaned song id.

    A key held by a, t and r files gives a * t * r rows.
    """
    artists = per_file.where(F.col("key").isNotNull()).select(
        F.col("key").alias("song_id"), *ARTIST_COLUMNS[1:]
    )
    triples = artists.join(_track_rhythm_pairs(per_file), "song_id")
    return _with_series(triples, rhythm).select(
        "song_id", *ARTIST_COLUMNS[1:], *TRACK_COLUMNS, *RHYTHM_COLUMNS
    )


def scan_all_rows(tables: TrackTables) -> DataFrame:
    """Every (file, row) of the metadata with the year at the same position.

    Year is NULL where the file has no year row at that index.
    """
    meta = tables.metadata.select(
        "source_file", "row_index",
        decode_text("song_id").alias("song_id"),
        decode_text("title").alias("title"),
        "song_hotttnesss",
        decode_text("genre").alias("genre"),
    )
    years = tables.years.select("source_file", "row_index", "year")
    rows = meta.join(years, ["source_file", "row_index"], "left")
    return rows.dropDuplicates(["source_file", "row_index"]).select(
        "source_file", "row_index", "song_id", "title", "song_hotttnesss", "genre", "year"
    )


def dated_songs(all_rows: DataFrame) -> DataFrame:
    """Scored rows with a known (non-zero) year; no song deduplication."""
    s = F.col("song_hotttnesss")
    return all_rows.where(
        s.isNotNull() & ~F.isnan(s) & F.col("year").isNotNull() & (F.col("year") != 0)
    ).select(*DATED_COLUMNS)


def top_dated_songs(dated: DataFrame, k: int = 10) -> DataFrame:
    return top_k(dated, [F.desc("song_hotttnesss"), F.asc("source_file"), F.asc("row_index")], k)


def dated_yearly_peak(dated: DataFrame) -> DataFrame:
    return dated.groupBy("year").agg(F.max("song_hotttnesss").alias("peak_song_hotttnesss")).orderBy("year")


def dated_popular_by_year(dated: DataFrame, threshold: float = 0.5) -> DataFrame:
    return (
        dated.where(F.col("song_hotttnesss") >= threshold)
        .groupBy("year")
        .agg(F.count("*").alias("popular_song_count"))
        .orderBy("year")
    )


def dedup_titles(records: DataFrame) -> DataFrame:
    """One metadata record per exact title, the one with the smallest file."""
    kept = keep_first(records, ["title"], ["source_file"])
    return kept.select("title", "source_file", "song_id", "artist_name", "song_hotttnesss")


def artist_ranking(records: DataFrame) -> DataFrame:
    """Artists by their hottest song, after one record per exact title.

    ``sorted_songs`` lists every remaining title of the artist by score
    descending, then title; the list is as long as the artist's catalogue.
    Artists come by ``max_song_hotttnesss`` descending, then name.
    """
    scored = scored_titles(records)
    entry = F.struct((-F.col("song_hotttnesss")).alias("neg_score"), F.col("title").alias("title"))
    ranked = scored.groupBy("artist_name").agg(
        F.max("song_hotttnesss").alias("max_song_hotttnesss"),
        F.sort_array(F.collect_list(entry)).alias("__entries"),
    )
    return ranked.select(
        "artist_name",
        "max_song_hotttnesss",
        F.transform("__entries", lambda e: e["title"]).alias("sorted_songs"),
    ).orderBy(F.desc("max_song_hotttnesss"), F.asc("artist_name"))


def scored_titles(records: DataFrame) -> DataFrame:
    """Title-deduplicated records with a score (NaN counts as missing)."""
    cleaned = records.withColumn("song_hotttnesss", clean_number("song_hotttnesss"))
    return dedup_titles(cleaned).where(F.col("song_hotttnesss").isNotNull())


def artist_title_ranks(records: DataFrame) -> DataFrame:
    """The artist ranking in long form: one row per (artist, title).

    ``title_rank`` is 1 for an artist's best-scoring title (ties by title),
    and every row carries the artist's ``max_song_hotttnesss``. The ranks
    come from one range-partitioned sort by (artist, score desc, title) and
    each artist's first position, so an artist holding a large share of all
    titles is spread over many tasks instead of being sorted in one.
    """
    scored = scored_titles(records).select("artist_name", "title", "song_hotttnesss")
    order = [F.asc("artist_name"), F.desc("song_hotttnesss"), F.asc("title")]
    placed = row_index(scored, order, name="__title_position")
    firsts = placed.groupBy("artist_name").agg(
        F.min("__title_position").alias("__first"), F.max("song_hotttnesss").alias("max_song_hotttnesss")
    )
    # each artist's row is copied to every part, so that no task gets all of an artist's titles
    placed = placed.withColumn("__part", F.pmod("__title_position", F.lit(PARTS)))
    firsts = firsts.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint"))))
    return placed.join(firsts, ["artist_name", "__part"]).select(
        "artist_name",
        "max_song_hotttnesss",
        (F.col("__title_position") - F.col("__first") + 1).alias("title_rank"),
        "title",
        "song_hotttnesss",
    )


def distinct_genres(metadata: DataFrame) -> DataFrame:
    """Distinct decoded genre values; '' and case or spacing variants count."""
    return metadata.select(decode_text("genre").alias("genre")).distinct()


def metadata_shape(records: DataFrame) -> DataFrame:
    """Metadata records and the number of metadata fields (20)."""
    return records.agg(F.count("*").alias("row_count")).withColumn(
        "column_count", F.lit(len(METADATA_FIELDS)).cast("int")
    )


# DuckDB SQL for the dated-row trends and the metadata count.
_DATED_SQL = """
WITH all_rows AS (
    SELECT DISTINCT ON (m.source_file, m.row_index) m.source_file, m.row_index, m.song_hotttnesss, y.year
    FROM song_metadata m LEFT JOIN song_years y USING (source_file, row_index)
),
dated AS (
    SELECT * FROM all_rows
    WHERE NOT lower(song_hotttnesss::VARCHAR) = 'nan' AND year IS NOT NULL AND year <> 0
)
"""
DATED_YEARLY_PEAK_SQL = _DATED_SQL + """
SELECT year::INTEGER AS year, max(song_hotttnesss)::DOUBLE AS peak_song_hotttnesss
FROM dated GROUP BY year ORDER BY year
"""
DATED_POPULAR_BY_YEAR_SQL = _DATED_SQL + """
SELECT year::INTEGER AS year, count(*)::BIGINT AS popular_song_count
FROM dated WHERE song_hotttnesss >= 0.5 GROUP BY year ORDER BY year
"""
METADATA_SHAPE_SQL = """
SELECT count(DISTINCT source_file)::BIGINT AS row_count, 20::INTEGER AS column_count
FROM song_metadata WHERE row_index = 0
"""

# DuckDB SQL for the distinct raw genres.
DISTINCT_GENRES_SQL = "SELECT DISTINCT decode(genre) AS genre FROM song_metadata"
