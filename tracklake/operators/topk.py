"""Top-k and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """The first k rows by ``order_by``; planned as TakeOrderedAndProject.

    Each task keeps only its own best k rows, so no stage holds more than
    k rows per partition however large the input is.
    """
    return df.orderBy(*order_by).limit(k)


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first n rows in a stated order, as a notebook shows after a step."""
    return top_k(df, order_by, n)
