"""Cleaning of the economic indicator sheet.

The sheet's first data row holds each column's unit instead of a value, and
many years lack a value. Cleaning keeps the year, population and
unemployment-rate columns, removes the units row, drops incomplete rows and
renames the columns. Values stay text, exactly as in the sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.filters import filter_equals

# Headers of the original sheet and the column names used here.
SHEET_HEADERS = {
    "Description": "description",
    "Population (GB+NI)": "population_gb_ni",
    "Unemployment rate": "unemployment_rate",
    "Real GDP growth": "real_gdp_growth",
    "Notes": "notes",
}

KEPT = ["description", "population_gb_ni", "unemployment_rate"]
RENAMED = {"description": "year", "population_gb_ni": "population", "unemployment_rate": "unemployment_rate"}
UNITS = "Units"


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns (names may hold spaces, '+' or parentheses), renamed."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items() if src in df.columns])


def normalise_headers(sheet: DataFrame) -> DataFrame:
    """Accept the sheet with its original headers or with the snake-case names."""
    if "Description" in sheet.columns:
        return select_rename(sheet, SHEET_HEADERS)
    return sheet


def units_rows(sheet: DataFrame) -> DataFrame:
    """Rows whose description is exactly 'Units' (case and spaces matter)."""
    return filter_equals(normalise_headers(sheet), "description", UNITS).select(*KEPT)


def anti_join(df: DataFrame, unwanted: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` with no match in ``unwanted``; NULL keys never match, so stay."""
    return df.join(unwanted.select(*on).distinct(), on, "left_anti")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column of ``subset`` (default all)."""
    return df.na.drop(how="any", subset=subset)


def clean_indicators(sheet: DataFrame) -> DataFrame:
    """year, population and unemployment_rate rows with all three present.

    The units row is removed with a NULL-safe inequality, which is what an
    anti-join on the description does (NULL descriptions survive it) without
    a join. Empty strings are values, not NULLs; repeated rows stay.
    """
    rows = normalise_headers(sheet).select(*KEPT)
    rows = rows.where(~F.col("description").eqNullSafe(F.lit(UNITS)))
    rows = drop_incomplete(rows, KEPT)
    return rows.select(*[F.col(src).alias(dst) for src, dst in RENAMED.items()])


# DuckDB SQL for the units row and the cleaned sheet, over `indicators_raw`.
UNITS_ROW_SQL = """
SELECT description, population_gb_ni, unemployment_rate FROM indicators_raw WHERE description = 'Units'
"""
CLEAN_INDICATORS_SQL = """
SELECT description AS year, population_gb_ni AS population, unemployment_rate
FROM indicators_raw
WHERE description IS DISTINCT FROM 'Units'
  AND description IS NOT NULL AND population_gb_ni IS NOT NULL AND unemployment_rate IS NOT NULL
"""
