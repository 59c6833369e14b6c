"""Catalog and explore jobs over a dataset root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.jobs.dashboard import shared_songs, songs
from tracklake.plans import explore as plan
from tracklake.plans.explore import ExploreParams


def format_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The display catalog: filled text, rounded numbers, minutes and labels."""
    return plan.format_catalog(songs(spark, root))


def sorted_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog, most popular first, then by year."""
    return plan.sorted_catalog(songs(spark, root))


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest known year of the catalog."""
    return plan.year_bounds(plan.format_catalog(songs(spark, root)))


def filter_year_range(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Catalog rows within a year range (default: the catalog's bounds)."""
    catalog = plan.format_catalog(shared_songs(spark, root) if lo is None or hi is None else songs(spark, root))
    return plan.filter_year_range(catalog, lo, hi).select(*plan.FILTER_VIEW_COLUMNS)


def filter_min_score(spark: SparkSession, root: str, floor: float = 0.0) -> DataFrame:
    """Catalog rows whose displayed score reaches a floor."""
    catalog = plan.format_catalog(songs(spark, root))
    return plan.filter_min_score(catalog, floor).select(*plan.FILTER_VIEW_COLUMNS)


def search_catalog(spark: SparkSession, root: str, term: str = "", regex: bool = True) -> DataFrame:
    """Catalog rows whose artist or title matches a case-insensitive regex."""
    catalog = plan.format_catalog(songs(spark, root))
    return plan.search_catalog(catalog, term, regex).select(*plan.FILTER_VIEW_COLUMNS)


def search_catalog_plain(spark: SparkSession, root: str, term: str = "") -> DataFrame:
    """Catalog rows whose artist or title contains a term literally."""
    return search_catalog(spark, root, term, regex=False)


def explored(spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), stored: str | None = None) -> DataFrame:
    """The explored selection over songs stored once (the filter's default
    year bounds and the results read them in several branches).

    ``stored`` names a songs table written before. If it is partitioned by decade,
    a year range reads only its own decades."""
    return plan.explore(shared_songs(spark, root, stored), params)


def explore_catalog(spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), stored: str | None = None) -> DataFrame:
    """The catalog filtered by year range, score floor and search term."""
    return plan.public(explored(spark, root, params, stored)).select(*plan.CATALOG_COLUMNS)


def explore_summary(spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), stored: str | None = None) -> DataFrame:
    """Visible songs, distinct artists and mean displayed score of a selection."""
    return plan.explore_summary(explored(spark, root, params, stored))


def explore_artists(spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), stored: str | None = None) -> DataFrame:
    """Top artists of a selection by highest displayed score."""
    return plan.explore_artists(explored(spark, root, params, stored))


def explore_yearly_peak(spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), stored: str | None = None) -> DataFrame:
    """Highest displayed score per year within a selection."""
    return plan.explore_yearly_peak(explored(spark, root, params, stored))


def explore_top_songs(spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), stored: str | None = None) -> DataFrame:
    """The best-scoring songs of a selection, with tempo and duration."""
    return plan.explore_top_songs(explored(spark, root, params, stored))


def explore_page(spark: SparkSession, root: str, params: ExploreParams = ExploreParams(), stored: str | None = None) -> DataFrame:
    """The first rows of a selection in catalog order."""
    return plan.explore_page(explored(spark, root, params, stored))
