"""Value distributions and fixed-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.display import band_start, exact_mean, round_half_even


def value_counts(df: DataFrame, column: str, count_name: str = "song_count") -> DataFrame:
    """Rows per distinct non-NULL value (partial counts are combined map-side)."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(count_name))


def band_histogram(
    df: DataFrame,
    column: str,
    width: int,
    start_name: str,
    measure: str,
    digits: int = 3,
    mean_name: str | None = None,
) -> DataFrame:
    """Rows with ``column`` > 0 bucketed by fixed width.

    Returns the band start, the row count and the mean of the non-NULL
    ``measure`` values in the band, rounded half to even.
    """
    mean_name = mean_name or f"avg_{measure}"
    banded = df.where(F.col(column) > 0).select(
        band_start(column, width).alias(start_name), F.col(measure)
    )
    return banded.groupBy(start_name).agg(
        F.count("*").alias("song_count"),
        round_half_even(exact_mean(measure), digits).alias(mean_name),
    )


def count_positive(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.count_if(col > 0)
