"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order_by`` (which should be total).

    NULL keys form a single group, as in ``dropDuplicates``. The
    ``row_number() == 1`` filter is planned with a partial WindowGroupLimit
    before the shuffle, so each map task forwards at most one row per key and
    a hot key costs no more than a cold one after the exchange.
    """
    rank = "__keep_first_rank"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
