"""Jobs over the economic indicator sheet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import indicators as plan
from tracklake.plans.dashboard import table_shape
from tracklake.sinks.csv import read_csv, write_csv
from tracklake.sources.tables import read_tables
from tracklake.sources.workspace import scratch_path

log = logging.getLogger(__name__)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The sheet from a headed CSV, every value as text."""
    return plan.normalise_headers(read_csv(spark, path))


def indicator_units_row(spark: SparkSession, root: str) -> DataFrame:
    """The row of the indicator sheet holding units instead of values."""
    return plan.units_rows(read_tables(spark, root).indicators)


def clean_sheet(spark: SparkSession, sheet: DataFrame, target: str) -> DataFrame:
    """Report the sheet's shape, clean it and write one headed CSV file.

    The sheet is a fixed-size table, so the single output file is bounded.
    """
    shape = table_shape(sheet).first()
    log.info("indicator sheet: %d rows, %d columns", shape["row_count"], shape["column_count"])
    cleaned = plan.clean_indicators(sheet)
    write_csv(cleaned, target, single_file=True)
    return cleaned


def clean_indicator_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The indicator sheet cleaned to complete rows, written as one CSV file."""
    return clean_sheet(spark, read_tables(spark, root).indicators, target or scratch_path(spark, "indicators-csv"))


def clean_indicator_file(spark: SparkSession, source_csv: str, target: str) -> DataFrame:
    """The same job for a sheet stored as CSV with its original headers."""
    return clean_sheet(spark, read_sheet(spark, source_csv), target)
