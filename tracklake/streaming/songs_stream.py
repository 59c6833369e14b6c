"""Structured Streaming ingest: keep the songs table and its overview current.

Two sources feed the same stateful step. :func:`start_file_stream` reads
track files as they land in a folder and decodes only the new ones;
:func:`start_song_stream` reads listing batches (``path, length,
modified_at, archive``) landing as Parquet files and joins each new entry
to the already decoded records of that file. Records are cleaned as in
:func:`scan_songs`. A
streaming aggregate keyed by song id holds the current record of each song,
the one with the smallest ``source_file``, and when it arrived.
When a micro-batch improves it, the new record is emitted. Choosing the smallest file is idempotent and
order-free, so late files (an old ``modified_at`` seen after newer ones) and
files delivered twice give the same final table; no watermark drops anything.

Each micro-batch then

- appends its new records to a changelog partitioned by batch id; the current
  songs table is the changelog deduplicated on read;
- folds them (sign +1) and the records they replace (sign -1) into a small state
  table (song totals, songs per artist id, songs per year), so the overview is
  maintained from changes only. The changelog is read just when a batch replaces
  records of earlier ones.

Both writes replace only the batch's own partition, so a batch replayed after
a restart from the checkpoint leaves exactly one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tracklake.operators.dedup import keep_first
from tracklake.plans.records import SONG_COLUMNS, song_rows_for, song_rows_from_decoded
from tracklake.sources.trackfiles import decode_files, decode_track
from tracklake.sources.manifest import is_track_file
from tracklake.sources.tables import TrackTables
from tracklake.sources.workspace import path_exists

LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("archive", StringType()),
    ]
)

BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

_DOUBLES = {"song_hotttnesss", "artist_familiarity", "artist_hotttnesss", "tempo", "duration", "loudness"}
_INTS = {"year", "key", "mode", "time_signature"}


def _type(name: str):
    return DoubleType() if name in _DOUBLES else IntegerType() if name in _INTS else StringType()


SONG_SCHEMA = StructType([StructField(c, _type(c)) for c in SONG_COLUMNS])

# Overview state: one row per (kind, name, year) with a count n.
TOTALS = ("song_count", "songs_with_hotness", "songs_with_year", "songs_with_location")
OVERVIEW_STATE_SCHEMA = "kind string, name string, year int, n long"


def listing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Listing entries as they land, oldest landing file first."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _new_records(records: DataFrame) -> DataFrame:
    """Streaming plan: the record of each song id that a micro-batch changes, and whether it replaces an older one."""
    now = F.current_timestamp()  # one time for a whole micro-batch, also when it is replayed
    rest = [c for c in SONG_COLUMNS if c not in ("song_id", "source_file")]
    arrived = records.withColumn("arrived", now)
    best = arrived.groupBy("song_id").agg(
        F.min(F.struct("source_file", "arrived", *rest)).alias("best"), F.min("arrived").alias("first_arrived")
    )
    changed = best.where(F.col("best.arrived") == now)
    return changed.select(
        *[F.col(c if c == "song_id" else f"best.{c}").alias(c) for c in SONG_COLUMNS],
        (F.col("first_arrived") != now).alias("replaces"),
    )


def song_changes(listing: DataFrame, tables: TrackTables) -> DataFrame:
    """Streaming plan: changed records per song id."""
    new_files = listing.where(is_track_file("path")).select(F.col("path").alias("source_file"))
    return _new_records(song_rows_for(new_files, tables, broadcast=False))


def file_stream(spark: SparkSession, dataset_dir: str, glob: str = "*.h5", files_per_trigger: int | None = None) -> DataFrame:
    """Track files as they land under ``dataset_dir``, bytes included."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(dataset_dir)


def decoded_song_changes(files: DataFrame, decoder) -> DataFrame:
    """Streaming plan from file bytes: decode, clean row 0, keep the best per id."""
    return _new_records(song_rows_from_decoded(decode_files(files, decoder)))


def fold_overview(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Previous overview state plus the signed changes of one batch."""
    sign = F.col("sign").cast("long")
    totals = changes.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("name"), (sign * cond.cast("long")).alias("n"))
                    for name, cond in (
                        ("song_count", F.lit(True)),
                        ("songs_with_hotness", F.col("song_hotttnesss").isNotNull()),
                        ("songs_with_year", F.col("year").isNotNull()),
                        ("songs_with_location", F.col("artist_location").isNotNull()),
                    )
                ]
            )
        ).alias("t")
    ).select(F.lit("total").alias("kind"), "t.name", F.lit(None).cast("int").alias("year"), "t.n")
    artists = changes.where(F.col("artist_id").isNotNull()).select(
        F.lit("artist").alias("kind"), F.col("artist_id").alias("name"), F.lit(None).cast("int").alias("year"), sign.alias("n")
    )
    years = changes.where(F.col("year").isNotNull()).select(
        F.lit("year").alias("kind"), F.lit(None).cast("string").alias("name"), "year", sign.alias("n")
    )
    merged = previous.unionByName(totals).unionByName(artists).unionByName(years)
    folded = merged.groupBy("kind", "name", "year").agg(F.sum("n").alias("n"))
    return folded.where((F.col("kind") == "total") | (F.col("n") != 0))


def overview_from_state(state: DataFrame) -> DataFrame:
    """The overview row from the folded state."""
    def total(name):
        return F.coalesce(F.sum(F.when((F.col("kind") == "total") & (F.col("name") == name), F.col("n"))), F.lit(0))

    live_year = F.when((F.col("kind") == "year") & (F.col("n") > 0), F.col("year"))
    return state.agg(
        total("song_count").alias("song_count"),
        F.count_if((F.col("kind") == "artist") & (F.col("n") > 0)).alias("artist_count"),
        total("songs_with_hotness").alias("songs_with_hotness"),
        total("songs_with_year").alias("songs_with_year"),
        total("songs_with_location").alias("songs_with_location"),
        F.min(live_year).alias("min_year"),
        F.max(live_year).alias("max_year"),
    )


def _previous_state(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """The overview state written by the previous micro-batch.

    Executed micro-batches have consecutive ids and each writes its state, so
    the previous state is the partition of ``batch_id - 1``, read directly
    without listing the whole history. Without it the counts would start again from
    zero, so a missing one is an error.
    """
    path = f"{store}/overview_state/batch_id={batch_id - 1}"
    if batch_id and not path_exists(spark, path):
        raise RuntimeError(f"the overview state {path} is missing")
    if batch_id == 0:
        return spark.createDataFrame([], OVERVIEW_STATE_SCHEMA)
    return spark.read.schema(OVERVIEW_STATE_SCHEMA).parquet(path)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _signed(changes: DataFrame, store: str, batch_id: int) -> DataFrame:
    """The new records of a batch with sign +1, and those of earlier batches that they replace with sign -1."""
    signed = changes.select(*SONG_COLUMNS, F.lit(1).alias("sign"))
    replaced = changes.where("replaces").select(F.col("song_id").alias("replaced_id"))
    if replaced.isEmpty():
        return signed
    log = changes.sparkSession.read.schema(StructType([*SONG_SCHEMA.fields, StructField("batch_id", LongType())])).parquet(f"{store}/changelog")
    log = log.where(F.col("batch_id") < batch_id)
    log = log.join(replaced, F.col("song_id").eqNullSafe(F.col("replaced_id")), "left_semi")
    old = keep_first(log, ["song_id"], ["source_file"])
    return signed.union(old.select(*SONG_COLUMNS, F.lit(-1)))


def _sink(store: str):
    def write_batch(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        changes = changes.checkpoint(eager=True)
        _write_partition(changes.select(*SONG_COLUMNS), f"{store}/changelog", batch_id)
        state = fold_overview(_previous_state(spark, store, batch_id), _signed(changes, store, batch_id)).checkpoint(eager=True)
        # written by its path, so that an empty state is there too
        state.write.mode("overwrite").parquet(f"{store}/overview_state/batch_id={batch_id}")
        _write_partition(overview_from_state(state), f"{store}/overview", batch_id)

    return write_batch


def _start(changes: DataFrame, store: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_sink(store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_file_stream(
    spark: SparkSession,
    dataset_dir: str,
    store: str,
    checkpoint: str,
    decoder=None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest track files as they land in a folder; each batch decodes only new files.

    Files that fail to decode give no song and are not retried. The store
    layout and the results are those of :func:`start_song_stream`.
    """
    files = file_stream(spark, dataset_dir, files_per_trigger=files_per_trigger)
    return _start(decoded_song_changes(files, decoder or decode_track), store, checkpoint, available_now)


def start_song_stream(
    spark: SparkSession,
    landing: str,
    tables: TrackTables,
    store: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once caught up."""
    changes = song_changes(listing_stream(spark, landing, files_per_trigger), tables)
    return _start(changes, store, checkpoint, available_now)


def current_songs(spark: SparkSession, store: str) -> DataFrame:
    """The songs table now: the changelog deduplicated by song id on read."""
    log = spark.read.schema(SONG_SCHEMA).parquet(f"{store}/changelog").select(*SONG_COLUMNS)
    return keep_first(log, ["song_id"], ["source_file"])


def current_overview(spark: SparkSession, store: str) -> DataFrame:
    """The overview row stored after the latest micro-batch."""
    stored = spark.read.parquet(f"{store}/overview")
    last = stored.agg(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == last).drop("batch_id").select(
        "song_count", "artist_count", "songs_with_hotness", "songs_with_year", "songs_with_location",
        "min_year", "max_year",
    )
