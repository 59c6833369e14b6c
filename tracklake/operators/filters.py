"""Row guards shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid(
    df: DataFrame,
    present: Sequence[str] = (),
    positive: Sequence[str] = (),
    any_of: Sequence[str] = (),
) -> DataFrame:
    """Keep rows where every ``present`` column is not NULL, every
    ``positive`` column is > 0, and at least one ``any_of`` column is not NULL.

    One predicate, pushed into the scan where the columns allow.
    """
    conds = [F.col(c).isNotNull() for c in present] + [F.col(c) > 0 for c in positive]
    if any_of:
        conds.append(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in any_of]))
    return df if not conds else df.where(reduce(lambda a, b: a & b, conds))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def drop_index_column(df: DataFrame, names: Sequence[str] = ("_c0", "row_number")) -> DataFrame:
    """Drop a CSV export's index column (a blank header reads as ``_c0``)."""
    return df.drop(*[n for n in names if n in df.columns])
