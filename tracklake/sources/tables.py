"""The decoded record tables of a dataset, stored as Parquet.

A dataset root holds one Parquet table per source:

- ``track_files``: the listing (path, length, modified_at, archive);
- ``song_metadata``: ``/metadata/songs`` records, one per (file, row);
- ``song_analysis``: ``/analysis/songs`` records;
- ``song_years``: ``/musicbrainz/songs`` records (release year);
- ``song_rhythm``: the bar, beat and tatum onset series;
- ``indicators_raw``: an economic indicator sheet, all text.

Records of one file align by ``row_index``; ``source_file`` is the file path.
The decode job in :mod:`tracklake.sources.trackfiles` writes the same tables
from the track files themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracklake.sources.schemas import SCHEMAS

TABLES = (
    "track_files",
    "song_metadata",
    "song_analysis",
    "song_years",
    "song_rhythm",
    "indicators_raw",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class TrackTables:
    """Lazy handles on the record tables under ``root``.

    With ``nested``, songs are read from the decode job's nested per-file table.
    """

    spark: SparkSession
    root: str
    nested: bool = False

    def table(self, name: str) -> DataFrame:
        """A record table; the declared schema spares reading file footers."""
        schema: StructType | None = SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(table_path(self.root, name))

    @cached_property
    def files(self) -> DataFrame:
        return self.table("track_files")

    @cached_property
    def metadata(self) -> DataFrame:
        return self.table("song_metadata")

    @cached_property
    def analysis(self) -> DataFrame:
        return self.table("song_analysis")

    @cached_property
    def years(self) -> DataFrame:
        return self.table("song_years")

    @cached_property
    def rhythm(self) -> DataFrame:
        return self.table("song_rhythm")

    @cached_property
    def indicators(self) -> DataFrame:
        return self.table("indicators_raw")

    @cached_property
    def track_records(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, "track_records"))


def read_tables(spark: SparkSession, root: str, nested: bool = False) -> TrackTables:
    return TrackTables(spark, root, nested)
