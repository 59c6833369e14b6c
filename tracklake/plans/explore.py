"""The display catalog and the interactive explore view over it.

The catalog is the songs table with filled text, rounded numbers and labels.
Explore filters it by year range, minimum displayed score and a search term,
then summarises, ranks and pages the selection. Filters see display values:
a raw score of 0.4996 shows as 0.5 and passes a 0.5 floor, and a search for
"unknown" finds the 'Unknown artist' placeholder.

Internally the catalog also carries the unrounded score and the source file,
which the page order and the tie-breaks need; public results drop them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.display import (
    exact_mean,
    fill_display,
    key_label,
    mode_label,
    round_half_even,
    to_minutes,
)
from tracklake.operators.ranking import rank_with_samples
from tracklake.operators.topk import top_k
from tracklake.plans.records import SONGS_SQL

SCORE = "song_hotttnesss"
RAW_SCORE = "__raw_score"
SOURCE = "__source_file"

CATALOG_COLUMNS = [
    "song_id", "title", "artist_name", "release", "artist_location", "song_hotttnesss", "year",
    "artist_familiarity", "artist_hotttnesss", "tempo", "duration", "loudness", "key", "mode",
    "time_signature", "duration_minutes", "key_label", "mode_label",
]

# Columns of the song download, in order.
EXPORT_COLUMNS = [
    "song_id", "title", "artist_name", "release", "artist_location", "year", "song_hotttnesss",
    "tempo", "duration", "loudness", "key_label", "mode_label", "time_signature",
]

PAGE_COLUMNS = [
    "title", "artist_name", "release", "artist_location", "year", "song_hotttnesss", "tempo",
    "duration_minutes", "loudness", "key_label", "mode_label", "time_signature",
]

FILTER_VIEW_COLUMNS = ["song_id", "title", "artist_name", "year", "song_hotttnesss"]


def catalog_with_order(songs: DataFrame) -> DataFrame:
    """The display catalog plus the hidden order columns (raw score, file)."""
    return songs.select(
        "song_id",
        fill_display("title").alias("title"),
        fill_display("artist_name").alias("artist_name"),
        fill_display("release").alias("release"),
        fill_display("artist_location").alias("artist_location"),
        round_half_even(SCORE, 3).alias(SCORE),
        "year",
        "artist_familiarity",
        "artist_hotttnesss",
        round_half_even("tempo", 1).alias("tempo"),
        round_half_even("duration", 1).alias("duration"),
        round_half_even("loudness", 1).alias("loudness"),
        "key",
        "mode",
        "time_signature",
        to_minutes("duration").alias("duration_minutes"),
        key_label("key").alias("key_label"),
        mode_label("mode").alias("mode_label"),
        F.col(SCORE).alias(RAW_SCORE),
        F.col("source_file").alias(SOURCE),
    )


def public(df: DataFrame) -> DataFrame:
    """Drop the hidden order columns."""
    return df.drop(RAW_SCORE, SOURCE)


def format_catalog(songs: DataFrame) -> DataFrame:
    """The 18-column display catalog, one row per song."""
    return catalog_with_order(songs).select(*CATALOG_COLUMNS)


def catalog_order() -> list[Column]:
    """Unrounded score descending, year ascending (NULLs last), then file."""
    return [F.desc_nulls_last(RAW_SCORE), F.asc_nulls_last("year"), F.asc(SOURCE)]


def sorted_catalog(songs: DataFrame) -> DataFrame:
    """Every catalog row, most popular first (unrounded), then by year.

    The one global sort of the workload: range-partitioned, so it spreads
    over all tasks and spills like any sort.
    """
    return catalog_with_order(songs).orderBy(*catalog_order()).select(*CATALOG_COLUMNS)


def year_bounds(catalog: DataFrame) -> DataFrame:
    """Earliest and latest non-NULL year; both NULL without years."""
    return catalog.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def year_range_condition(catalog: DataFrame, lo: int | None = None, hi: int | None = None) -> Column:
    """lo <= year <= hi; missing bounds default to the catalog's own bounds.

    NULL years fail the test, except that it is skipped when no row has a
    year. The defaults come from one scalar subquery, computed once.
    """
    year = F.col("year")
    bounds = catalog.select(F.struct(F.min("year").alias("lo"), F.max("year").alias("hi"))).scalar()
    lo_c = F.lit(lo) if lo is not None else bounds["lo"]
    hi_c = F.lit(hi) if hi is not None else bounds["hi"]
    return year.between(lo_c, hi_c) | bounds["hi"].isNull()


def filter_year_range(catalog: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    return catalog.where(year_range_condition(catalog, lo, hi))


def min_score_condition(floor: float = 0.0) -> Column | None:
    """Displayed score >= floor when floor > 0; no test at 0 (NULLs kept)."""
    if floor and floor > 0:
        return F.col(SCORE) >= F.lit(float(floor))
    return None


def filter_min_score(catalog: DataFrame, floor: float = 0.0) -> DataFrame:
    cond = min_score_condition(floor)
    return catalog if cond is None else catalog.where(cond)


def search_condition(term: str | None, regex: bool = True) -> Column | None:
    """Match on filled artist name or title; None when the term is blank.

    As a regex the match is case-insensitive for all Unicode letters
    (``(?iu)``); otherwise the lower-cased texts must contain the
    lower-cased term literally.
    """
    term = (term or "").strip()
    if not term:
        return None
    if regex:
        pattern = "(?iu)" + term
        return F.col("artist_name").rlike(pattern) | F.col("title").rlike(pattern)
    needle = F.lower(F.lit(term))
    return F.lower("artist_name").contains(needle) | F.lower("title").contains(needle)


def search_catalog(catalog: DataFrame, term: str | None, regex: bool = True) -> DataFrame:
    cond = search_condition(term, regex)
    return catalog if cond is None else catalog.where(cond)


@dataclass(frozen=True)
class ExploreParams:
    """One explore interaction: year range, score floor and search term."""

    lo: int | None = None
    hi: int | None = None
    floor: float = 0.0
    term: str = ""
    regex: bool = True


def explore(songs: DataFrame, params: ExploreParams = ExploreParams()) -> DataFrame:
    """The explored selection, with the hidden order columns kept.

    The three filters are chained ``where`` clauses that Catalyst merges
    into one predicate evaluated in the catalog projection.
    """
    if params.lo is not None and params.hi is not None and "decade" in songs.columns:
        # On the decade-partitioned songs table, this prunes whole partitions.
        if not songs.where(F.col("year").isNotNull()).isEmpty():  # without any year, all rows stay
            songs = songs.where(F.col("decade").between(params.lo // 10 * 10, params.hi // 10 * 10))
    catalog = catalog_with_order(songs)
    out = catalog.where(year_range_condition(catalog, params.lo, params.hi))
    for cond in (min_score_condition(params.floor), search_condition(params.term, params.regex)):
        if cond is not None:
            out = out.where(cond)
    return out


def explore_catalog(songs: DataFrame, params: ExploreParams = ExploreParams()) -> DataFrame:
    return explore(songs, params).select(*CATALOG_COLUMNS)


def explore_summary(explored: DataFrame) -> DataFrame:
    """Visible songs, distinct filled artist names, mean displayed score."""
    return explored.agg(
        F.count("*").alias("song_count"),
        F.count_distinct("artist_name").alias("artist_count"),
        round_half_even(exact_mean(SCORE), 3).alias("avg_song_hotttnesss"),
    )


def explore_artists(explored: DataFrame, k: int = 20, samples: int = 5) -> DataFrame:
    """Top artists of a selection by their highest displayed score.

    ``track_count`` counts rows with a song id.
    """
    scored = explored.where(F.col(SCORE).isNotNull())
    ranked = rank_with_samples(
        scored,
        "artist_name",
        [F.max(SCORE).alias("peak_song_hotttnesss"), F.count("song_id").alias("track_count")],
        [F.desc("peak_song_hotttnesss"), F.desc("track_count"), F.asc("artist_name")],
        k,
        "title",
        "sample_titles",
        samples,
    )
    return ranked.select("artist_name", "peak_song_hotttnesss", "track_count", "sample_titles")


def explore_yearly_peak(explored: DataFrame) -> DataFrame:
    """Highest displayed score per year within the selection."""
    return (
        explored.where(F.col("year").isNotNull() & F.col(SCORE).isNotNull())
        .groupBy("year")
        .agg(F.max(SCORE).alias("peak_song_hotttnesss"))
        .orderBy("year")
    )


def explore_top_songs(explored: DataFrame, k: int = 20) -> DataFrame:
    """The k best displayed scores, ties by filled artist then file."""
    ranked = top_k(
        explored.where(F.col(SCORE).isNotNull()),
        [F.desc(SCORE), F.asc("artist_name"), F.asc(SOURCE)],
        k,
    )
    return ranked.select("title", "artist_name", "release", "year", SCORE, "tempo", "duration")


def explore_page(explored: DataFrame, n: int = 250) -> DataFrame:
    """The first n rows of the selection in catalog order."""
    return top_k(explored, catalog_order(), n).select(*PAGE_COLUMNS)


def export_rows(explored: DataFrame) -> DataFrame:
    """Every explored row with the thirteen download columns."""
    return explored.select(*EXPORT_COLUMNS)


# DuckDB SQL for the catalog's year bounds.
YEAR_BOUNDS_SQL = SONGS_SQL + "SELECT min(year)::INTEGER AS min_year, max(year)::INTEGER AS max_year FROM songs"
