"""Exact quantiles without collecting a column into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.position import row_index


def exact_lower_quantile(df: DataFrame, column: str, q: float = 0.5) -> Column:
    """The smallest value v with at least q of the non-NULL values <= v.

    For 1, 2, 3, 4 and q = 0.5 that is 2 (no interpolation). The values are
    ranked with a distributed sort (``row_index``) and the value at rank
    ceil(q * n) is returned as a scalar subquery; the sort spills like any
    other, so no task holds the whole column.
    """
    values = df.select(F.col(column).alias("__v")).where(F.col("__v").isNotNull())
    values = values.withColumn("__row", F.monotonically_increasing_id())  # spreads equal values over tasks
    ranked = row_index(values, ["__v", "__row"], name="__rank")
    n = ranked.select(F.count("*")).scalar()
    target = F.greatest(F.ceil(n * F.lit(q)) - 1, F.lit(0))
    return ranked.where(F.col("__rank") == target).select(F.max("__v")).scalar()
