"""From decoded record tables to the cleaned ``songs`` table.

A track file's song is row 0 of its ``/metadata/songs`` and
``/analysis/songs`` datasets, plus row 0 of ``/musicbrainz/songs`` for the
release year when that dataset exists. Files without metadata or analysis
give no song. Extractions that were re-run leave identical copies of a
record; they count once.

Shuffles: every per-file join is keyed on ``source_file``, so the metadata,
analysis, year and listing inputs are each hash-partitioned once on that key
and the joins and the per-file dedup reuse that partitioning. The song dedup
is the only other exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tracklake.functions.cleaning import clean_number, clean_text, clean_year, decode_text
from tracklake.operators.dedup import keep_first
from tracklake.sources.tables import TrackTables

# The 20 fields of /metadata/songs, in stored order.
METADATA_FIELDS = [
    "analyzer_version", "artist_7digitalid", "artist_familiarity", "artist_hotttnesss",
    "artist_id", "artist_latitude", "artist_location", "artist_longitude", "artist_mbid",
    "artist_name", "artist_playmeid", "genre", "idx_artist_terms", "idx_similar_artists",
    "release", "release_7digitalid", "song_hotttnesss", "song_id", "title", "track_7digitalid",
]

# The 31 fields of /analysis/songs, in stored order.
ANALYSIS_FIELDS = [
    "analysis_sample_rate", "audio_md5", "danceability", "duration", "end_of_fade_in",
    "energy", "idx_bars_confidence", "idx_bars_start", "idx_beats_confidence",
    "idx_beats_start", "idx_sections_confidence", "idx_sections_start",
    "idx_segments_confidence", "idx_segments_loudness_max", "idx_segments_loudness_max_time",
    "idx_segments_loudness_start", "idx_segments_pitches", "idx_segments_start",
    "idx_segments_timbre", "idx_tatums_confidence", "idx_tatums_start", "key",
    "key_confidence", "loudness", "mode", "mode_confidence", "start_of_fade_out", "tempo",
    "time_signature", "time_signature_confidence", "track_id",
]

# The cleaned songs table, in order.
SONG_COLUMNS = [
    "song_id", "title", "artist_id", "artist_name", "release", "artist_location",
    "song_hotttnesss", "year", "artist_familiarity", "artist_hotttnesss", "tempo",
    "duration", "loudness", "key", "mode", "time_signature", "source_file",
]

_TEXT = ["song_id", "title", "artist_id", "artist_name", "release", "artist_location"]
_META_NUMBERS = ["song_hotttnesss", "artist_familiarity", "artist_hotttnesss"]
_AUDIO_NUMBERS = ["tempo", "duration", "loudness"]
_AUDIO_INTS = ["key", "mode", "time_signature"]


def first_rows(df: DataFrame) -> DataFrame:
    """Row 0 of every file (the filter is pushed into the Parquet scan)."""
    return df.where(F.col("row_index") == 0)


def decoded(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Select ``columns`` with every binary column decoded as UTF-8 text.

    Invalid byte sequences become U+FFFD; the text is otherwise unchanged.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            decode_text(c).alias(c) if isinstance(types[c], BinaryType) else F.col(c)
            for c in columns
        ]
    )


def metadata_records(tables: TrackTables) -> DataFrame:
    """Row 0 of /metadata/songs per file, decoded but not cleaned, one per file.

    Copies left by a re-run extraction are removed by keeping one row per
    file. Deduplicating on the file alone (not on every column) lets Catalyst
    prune the columns a query does not use, down to the Parquet scan.
    """
    rows = decoded(first_rows(tables.metadata), ["source_file", *METADATA_FIELDS])
    return rows.dropDuplicates(["source_file"])


def analysis_records(tables: TrackTables) -> DataFrame:
    """Row 0 of /analysis/songs per file, text decoded, numbers unchanged."""
    return decoded(first_rows(tables.analysis), ["source_file", *ANALYSIS_FIELDS])


def _song_parts(tables: TrackTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned row-0 metadata, analysis and year columns, each keyed by file."""
    meta = first_rows(tables.metadata).select(
        "source_file",
        *[clean_text(c).alias(c) for c in _TEXT],
        *[clean_number(c).alias(c) for c in _META_NUMBERS],
    )
    audio = first_rows(tables.analysis).select(
        "source_file",
        *[clean_number(c).alias(c) for c in _AUDIO_NUMBERS],
        *[F.col(c).cast("int").alias(c) for c in _AUDIO_INTS],
    )
    years = first_rows(tables.years).select("source_file", clean_year("year").alias("year"))
    return meta, audio, years


def song_rows(tables: TrackTables, listing: DataFrame | None = None) -> DataFrame:
    """Cleaned 17-column song records, one per file plus re-run copies.

    With ``listing`` (a DataFrame with ``path``), only listed files are read.
    """
    meta, audio, years = _song_parts(tables)
    rows = meta.join(audio, "source_file")
    if listing is not None:
        rows = rows.join(listing.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    rows = rows.join(years, "source_file", "left")
    return rows.select(*SONG_COLUMNS)


def song_rows_for(paths: DataFrame, tables: TrackTables, broadcast: bool = True) -> DataFrame:
    """Cleaned song records of the files in ``paths`` (column ``source_file``).

    The paths are joined to each record table in turn, with ``paths`` on the
    left, so a small set of new files (a micro-batch, an increment) probes
    the records instead of the records being joined with each other first.
    This also works when ``paths`` is a stream. Without ``broadcast`` no side of a join is
    sent whole to every task, however small its compressed files make it look.
    """
    meta, audio, years = _song_parts(tables)
    if not broadcast:
        meta, audio, years = (part.hint("merge") for part in (meta, audio, years))
    rows = paths.select("source_file").join(meta, "source_file").join(audio, "source_file")
    return rows.join(years, "source_file", "left").select(*SONG_COLUMNS)


def scan_songs(tables: TrackTables, listing: DataFrame | None = None) -> DataFrame:
    """One cleaned record per readable track file, before song deduplication."""
    return song_rows(tables, listing).dropDuplicates(["source_file"])


def dedup_songs(rows: DataFrame) -> DataFrame:
    """One row per song_id: the record with the smallest source_file.

    All NULL ids form one group, as ``dropDuplicates`` does.
    """
    return keep_first(rows, ["song_id"], ["source_file"])


def songs_table(tables: TrackTables, listing: DataFrame | None = None) -> DataFrame:
    """The cleaned songs table every dashboard and explore query reads.

    Re-run copies need no separate pass: they tie on ``source_file`` and are
    identical, so the song dedup removes them too. Tables opened with
    ``nested`` give the same result from the decode job's nested per-file table,
    with one scan and no join.
    """
    if tables.nested:
        rows = song_rows_from_decoded(tables.track_records)
        if listing is not None:
            rows = rows.join(listing.select(F.col("path").alias("source_file")), "source_file", "left_semi")
        return dedup_songs(rows)
    return dedup_songs(song_rows(tables, listing))


# The songs table in DuckDB SQL, as a WITH prefix defining `songs`. It keeps
# the id, location and measure columns the counting queries need; ids are
# ASCII, so stripping ASCII white space and NULs cleans them, and a location
# whose bytes are not valid UTF-8 is non-empty text after cleaning. NaN is
# tested on the text form because DuckDB folds isnan() from Parquet
# statistics that do not record NaN.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(0)"
SONGS_SQL = f"""
WITH meta AS (
    SELECT DISTINCT ON (source_file) source_file,
        NULLIF(trim(decode(song_id), {_WS}), '') AS song_id,
        NULLIF(trim(decode(artist_id), {_WS}), '') AS artist_id,
        CASE WHEN try(decode(artist_location)) IS NULL THEN 'invalid'
             ELSE NULLIF(trim(decode(artist_location), {_WS}), '') END AS artist_location,
        CASE WHEN lower(song_hotttnesss::VARCHAR) = 'nan' THEN NULL ELSE song_hotttnesss END AS song_hotttnesss
    FROM song_metadata WHERE row_index = 0
),
audio AS (
    SELECT source_file,
        CASE WHEN lower(tempo::VARCHAR) = 'nan' THEN NULL ELSE tempo END AS tempo,
        CASE WHEN lower(duration::VARCHAR) = 'nan' THEN NULL ELSE duration END AS duration,
        CASE WHEN lower(loudness::VARCHAR) = 'nan' THEN NULL ELSE loudness END AS loudness,
        key, mode, time_signature
    FROM song_analysis WHERE row_index = 0
),
yr AS (SELECT source_file, CASE WHEN year > 0 THEN year END AS year FROM song_years WHERE row_index = 0),
song_rows AS (
    SELECT m.*, a.tempo, a.duration, a.loudness, a.key, a.mode, a.time_signature, y.year
    FROM meta m JOIN audio a USING (source_file) LEFT JOIN yr y USING (source_file)
),
songs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file) AS rn FROM song_rows
    ) WHERE rn = 1
)
"""


def song_rows_from_decoded(decoded: DataFrame) -> DataFrame:
    """Cleaned song records straight from decoded files (one row per file).

    ``decoded`` has the layout of :func:`tracklake.sources.trackfiles.decode_files`:
    arrays of metadata, analysis and musicbrainz records. Row 0 of each is
    used; files without metadata or analysis give nothing.
    """
    m, a = F.col("metadata")[0], F.col("analysis")[0]
    year = F.when(F.size("musicbrainz") > 0, F.col("musicbrainz")[0]["year"])
    rows = decoded.where((F.size("metadata") > 0) & (F.size("analysis") > 0))
    return rows.select(
        *[clean_text(m[c]).alias(c) for c in _TEXT],
        *[clean_number(m[c]).alias(c) for c in _META_NUMBERS],
        clean_year(year).alias("year"),
        *[clean_number(a[c]).alias(c) for c in _AUDIO_NUMBERS],
        *[a[c].cast("int").alias(c) for c in _AUDIO_INTS],
        "source_file",
    ).select(*SONG_COLUMNS)


# DuckDB SQL for the row-0 analysis records (its two text fields are decoded).
SCAN_ANALYSIS_SQL = "SELECT source_file, " + ", ".join(
    f"decode({c}) AS {c}" if c in ("audio_md5", "track_id") else c for c in ANALYSIS_FIELDS
) + " FROM song_analysis WHERE row_index = 0"
