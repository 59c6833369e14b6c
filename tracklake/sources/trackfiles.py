"""Decode track files into the record tables.

Track files are HDF5 files with three record datasets (``/metadata/songs``,
``/analysis/songs``, optional ``/musicbrainz/songs``) and the rhythm series.
A file without metadata fails to decode; one without analysis keeps its
metadata records (so reports can say why it gives no song).
This job reads the files' bytes with the ``binaryFile`` source and decodes
them on the executors with ``mapInArrow``, one Arrow batch of a few files at
a time, into one row per file holding every dataset. The four record tables
are then plain projections and ``posexplode``s of that row, written once as
Parquet so every later query skips decoding.

The decoder is a function ``bytes -> dict`` with keys ``metadata``,
``analysis``, ``musicbrainz`` (lists of records, None if absent) and
``bars_start``, ``beats_start``, ``tatums_start`` (lists of floats). The
default one reads the HDF5 bytes itself; pass another for files of other
layouts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tracklake.sources.hdf5 import decode_track
from tracklake.sources.schemas import SONG_ANALYSIS, SONG_METADATA, SONG_RHYTHM, SONG_YEARS
from tracklake.sources.workspace import shared_dir

Decoder = Callable[[bytes], dict]

SKIPPED_ERRORS = (KeyError, OSError, ValueError)
FILES_PER_BATCH = 16  # each row is a whole file, so Arrow batches stay small


def _fields(schema: StructType) -> list[StructField]:
    return [f for f in schema.fields if f.name not in ("source_file", "row_index")]


METADATA_RECORD = StructType(_fields(SONG_METADATA))
ANALYSIS_RECORD = StructType(_fields(SONG_ANALYSIS))
YEAR_RECORD = StructType(_fields(SONG_YEARS))

DECODED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("error", StringType()),
        StructField("metadata", ArrayType(METADATA_RECORD)),
        StructField("analysis", ArrayType(ANALYSIS_RECORD)),
        StructField("musicbrainz", ArrayType(YEAR_RECORD)),
        *[StructField(f.name, f.dataType) for f in _fields(SONG_RHYTHM)],
    ]
)


def _decode_batches(decoder: Decoder, on_error: str):
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in DECODED.fields]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                try:
                    d = decoder(content)
                    rows.append({
                        "source_file": path,
                        "error": None,
                        "metadata": d["metadata"],
                        "analysis": d["analysis"],
                        "musicbrainz": d.get("musicbrainz"),
                        "bars_start": d.get("bars_start", []),
                        "beats_start": d.get("beats_start", []),
                        "tatums_start": d.get("tatums_start", []),
                    })
                except SKIPPED_ERRORS as exc:
                    if on_error != "skip":
                        raise
                    rows.append({"source_file": path, "error": f"{type(exc).__name__}: {exc}"})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return run


def _arrow_type(t):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(t)


def read_track_files(spark: SparkSession, root: str, glob: str = "*.h5") -> DataFrame:
    """``path, length, modified_at, content`` of every track file under ``root``.

    Contents are read lazily by the tasks that decode them.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modified_at"), "content")
    )


def decode_files(files: DataFrame, decoder: Decoder = decode_track, on_error: str = "skip") -> DataFrame:
    """One row per file with every decoded dataset, or the decode error.

    ``on_error="skip"`` records files raising KeyError, OSError or ValueError
    with their error and no records; ``"fail"`` fails the job instead.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError("on_error must be 'skip' or 'fail'")
    return files.select("path", "content").mapInArrow(_decode_batches(decoder, on_error), DECODED)


def _exploded(decoded: DataFrame, dataset: str, fields: list[str]) -> DataFrame:
    rows = decoded.select("source_file", F.posexplode(dataset).alias("row_index", "r"))
    return rows.select("source_file", F.col("row_index").cast("int"), *[F.col(f"r.{f}").alias(f) for f in fields])


def record_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """The record tables from decoded files.

    Besides the four per-dataset tables and the decode errors, ``track_records``
    keeps one row per file with its datasets nested (without the rhythm
    arrays), so the songs table can be built from it with one scan and no join.
    """
    rhythm = decoded.where(F.size("analysis") > 0).select(
        "source_file", F.lit(0).alias("row_index"), "bars_start", "beats_start", "tatums_start"
    )
    return {
        "track_records": decoded.select("source_file", "metadata", "analysis", "musicbrainz"),
        "song_metadata": _exploded(decoded, "metadata", METADATA_RECORD.fieldNames()),
        "song_analysis": _exploded(decoded, "analysis", ANALYSIS_RECORD.fieldNames()),
        "song_years": _exploded(decoded, "musicbrainz", YEAR_RECORD.fieldNames()),
        "song_rhythm": rhythm,
        "decode_errors": decoded.where(F.col("error").isNotNull()).select("source_file", "error"),
    }


def track_rows(decoded: DataFrame) -> DataFrame:
    """One row for each metadata record, with the other datasets' fields at the same position.

    Fields are NULL where their dataset is absent or shorter; every row has the
    file's whole rhythm series. Files that could not be decoded give no row.
    """
    series = [f.name for f in _fields(SONG_RHYTHM)]
    rows = decoded.select("*", F.posexplode("metadata").alias("row_index", "m"))
    rows = rows.withColumns({"a": F.get("analysis", "row_index"), "y": F.get("musicbrainz", "row_index")})
    records = [F.col(f"{at}.{f}") for at, kind in (("m", METADATA_RECORD), ("a", ANALYSIS_RECORD), ("y", YEAR_RECORD)) for f in kind.fieldNames()]
    return rows.select("source_file", "row_index", *records, *series)


def decode_once(files: DataFrame, decoder: Decoder = decode_track, on_error: str = "skip") -> DataFrame:
    """Decoded files as a reliable checkpoint, so that what reads them doesn't decode again.

    Arrow batches are capped at a few files while this job runs.
    """
    spark = files.sparkSession
    shared_dir(spark)
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(conf, None)
    spark.conf.set(conf, str(FILES_PER_BATCH))
    try:
        return decode_files(files, decoder, on_error).checkpoint(eager=True)
    finally:
        if previous is None:
            spark.conf.unset(conf)
        else:
            spark.conf.set(conf, previous)


def write_record_tables(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    decoder: Decoder = decode_track,
    on_error: str = "skip",
    decoded: DataFrame | None = None,
) -> dict[str, str]:
    """Decode ``files`` once and write the record tables under ``target``.

    Pass ``decoded`` if they are decoded already. Files that could not be read
    are listed with the reason in ``decode_errors``.
    """
    if decoded is None:
        decoded = decode_once(files, decoder, on_error)
    paths = {}
    listing = files.select(
        "path", "length",
        (F.col("modified_at") if "modified_at" in files.columns else F.current_timestamp()).alias("modified_at"),
        (F.col("archive") if "archive" in files.columns else F.lit(None).cast("string")).alias("archive"),
    )
    tables = {"track_files": listing, **record_tables(decoded)}
    for name, table in tables.items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        table.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
