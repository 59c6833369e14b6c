"""Declared schemas of the decoded record tables.

Text read from track files is kept as raw bytes (``binary``); the cleaning
functions decode it. Numbers are as stored: NaN for a missing float, 0 for a
missing year, -1 for a missing external id.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"s": StringType(), "b": BinaryType(), "d": DoubleType(), "i": IntegerType(), "l": LongType(),
          "t": TimestampType(), "a": ArrayType(DoubleType())}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split():
        name, code = item.rsplit(":", 1)
        fields.append(StructField(name, _TYPES[code]))
    return StructType(fields)


TRACK_FILES = _schema("path:s length:l modified_at:t archive:s")

SONG_METADATA = _schema(
    "source_file:s row_index:i analyzer_version:b artist_7digitalid:l artist_familiarity:d "
    "artist_hotttnesss:d artist_id:b artist_latitude:d artist_location:b artist_longitude:d "
    "artist_mbid:b artist_name:b artist_playmeid:l genre:b idx_artist_terms:i "
    "idx_similar_artists:i release:b release_7digitalid:l song_hotttnesss:d song_id:b title:b "
    "track_7digitalid:l"
)

SONG_ANALYSIS = _schema(
    "source_file:s row_index:i analysis_sample_rate:i audio_md5:b danceability:d duration:d "
    "end_of_fade_in:d energy:d idx_bars_confidence:i idx_bars_start:i idx_beats_confidence:i "
    "idx_beats_start:i idx_sections_confidence:i idx_sections_start:i idx_segments_confidence:i "
    "idx_segments_loudness_max:i idx_segments_loudness_max_time:i idx_segments_loudness_start:i "
    "idx_segments_pitches:i idx_segments_start:i idx_segments_timbre:i idx_tatums_confidence:i "
    "idx_tatums_start:i key:i key_confidence:d loudness:d mode:i mode_confidence:d "
    "start_of_fade_out:d tempo:d time_signature:i time_signature_confidence:d track_id:b"
)

SONG_YEARS = _schema("source_file:s row_index:i year:i idx_artist_mbtags:i")

SONG_RHYTHM = _schema("source_file:s row_index:i bars_start:a beats_start:a tatums_start:a")

INDICATORS_RAW = _schema(
    "description:s population_gb_ni:s unemployment_rate:s real_gdp_growth:s notes:s"
)

SCHEMAS = {
    "track_files": TRACK_FILES,
    "song_metadata": SONG_METADATA,
    "song_analysis": SONG_ANALYSIS,
    "song_years": SONG_YEARS,
    "song_rhythm": SONG_RHYTHM,
    "indicators_raw": INDICATORS_RAW,
}
