"""Whole-page jobs: every dashboard result, and one explore interaction.

The shared input (songs, or the explored selection) is written once as a
reliable checkpoint in the shared folder, so each result reads it instead
of decoding and deduplicating again, and a lost executor costs no recompute
of the ingest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.errors import NoSongsError
from tracklake.jobs.dashboard import shared_songs
from tracklake.operators.position import number_rows
from tracklake.plans import dashboard as dash
from tracklake.plans import explore as expl
from tracklake.plans.explore import ExploreParams
from tracklake.sinks.csv import write_csv
from tracklake.sources.manifest import dataset_footprint, file_manifest
from tracklake.sources.tables import read_tables
from tracklake.sources.workspace import scratch_path


def _stored_songs(spark: SparkSession, root: str) -> DataFrame:
    """The songs table written once; the dashboard refuses to go on without songs."""
    songs = shared_songs(spark, root)
    if songs.isEmpty():
        raise NoSongsError(f"no songs could be read from {root}")
    return songs


def dashboard(songs: DataFrame) -> dict[str, DataFrame]:
    """The fourteen dashboard results over one songs table."""
    over = dash.overview(songs)
    scatter = dash.audio_scatter(songs)
    return {
        "overview": over,
        "audio_overview": dash.audio_overview(songs),
        "top_songs": dash.top_songs(songs),
        "top_artists": dash.top_artists(songs),
        "yearly_peak": dash.yearly_peak(songs),
        "popular_by_year": dash.popular_by_year(songs),
        "key_distribution": dash.key_distribution(songs),
        "mode_distribution": dash.mode_distribution(songs),
        "time_signature_distribution": dash.time_signature_distribution(songs),
        "tempo_bands": dash.tempo_bands(songs),
        "duration_bands": dash.duration_bands(songs),
        "top_fast_tracks": dash.top_fast_tracks(songs),
        "audio_scatter": scatter,
        "catalog": expl.sorted_catalog(songs),
    }


def collect_dashboard(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every dashboard result over one stored songs table, as lazy frames.

    Besides the fourteen results it holds the location coverage and the
    dataset footprint (one-row frames). Raises NoSongsError on no songs.
    """
    results = dashboard(_stored_songs(spark, root))
    results["location_coverage"] = dash.location_coverage(results["overview"])
    results["footprint"] = dataset_footprint(file_manifest(read_tables(spark, root).files))
    return results


def write_results(spark: SparkSession, results: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each result as Parquet under ``base``; one row each: name, row count and path.

    The counts are taken from the files, so they tell what a reader will find.
    """
    counts = []
    for name, df in results.items():
        path = f"{base}/{name}"
        df.write.parquet(path)
        written = spark.read.schema(df.schema).parquet(path).agg(F.count("*").alias("row_count"))
        counts.append(written.select(F.lit(name).alias("result"), "row_count", F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, counts)


def dashboard_bundle(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compute and store the fourteen dashboard results from one stored songs table."""
    return write_results(spark, dashboard(_stored_songs(spark, root)), target or scratch_path(spark, "dashboard"))


def in_long_form(result: DataFrame, name: str) -> DataFrame:
    """One row per row and column of a sorted result, with its value as text or as a number."""
    fields = [
        F.struct(
            F.lit(field.name).alias("field"),
            (F.col(field.name) if text else F.lit(None)).cast("string").alias("text_value"),
            (F.lit(None) if text else F.col(field.name)).cast("double").alias("number_value"),
        )
        for field in result.schema.fields
        for text in [field.dataType.simpleString() == "string"]
    ]
    place = (F.col("__place") + 1).alias("row_number")
    rows = number_rows(result, "__place").select(F.lit(name).alias("result"), place, F.explode(F.array(*fields)).alias("cell"))
    return rows.select("result", "row_number", "cell.*")


def dashboard_report(spark: SparkSession, root: str) -> DataFrame:
    """Everything that the dashboard shows as one table, value by value.

    Medians are exact, and the scatter plot shows every song that it can.
    """
    songs = _stored_songs(spark, root)
    results = dashboard(songs) | {
        "audio_overview": dash.audio_overview(songs, exact=True),
        "audio_scatter": dash.scatter_points(dash.scatter_songs(songs).orderBy("source_file")),
    }
    results["sorted_catalog"] = results.pop("catalog")
    return reduce(DataFrame.unionByName, [in_long_form(result, name) for name, result in results.items()])


def explore_tab(explored: DataFrame) -> dict[str, DataFrame]:
    return {
        "summary": expl.explore_summary(explored),
        "top_songs": expl.explore_top_songs(explored),
        "top_artists": expl.explore_artists(explored),
        "yearly_peak": expl.explore_yearly_peak(explored),
        "page": expl.explore_page(explored),
        "songs_csv": expl.export_rows(explored),
    }


def explore_tab_bundle(
    spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), target: str | None = None
) -> DataFrame:
    """One explore interaction end to end: every result stored, and both CSV downloads."""
    explored = expl.explore(shared_songs(spark, root), params).checkpoint(eager=True)
    results = explore_tab(explored)
    base = target or scratch_path(spark, "explore")
    write_csv(results["songs_csv"], f"{base}/songs")
    write_csv(results["top_artists"], f"{base}/artists", single_file=True)
    return write_results(spark, results, f"{base}/results")
