"""Group rankings with a few sample values per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.topk import top_k


def top_groups(
    df: DataFrame,
    group: str,
    measures: Sequence[Column],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Aggregate per group, then keep the first k groups by ``order_by``."""
    return df.groupBy(group).agg(*measures).orderBy(*order_by).limit(k)


def smallest_distinct(
    df: DataFrame, group: str, value: str, n: int, name: str, sep: str = ", "
) -> DataFrame:
    """Per group, the n smallest distinct values (code-point order) joined by sep.

    Distinct (group, value) pairs are found first, spreading a hot group over
    many tasks by value; the ``row_number() <= n`` filter then runs partially
    before the shuffle on the group, so no task ever collects more than n
    values per group from each map partition.
    """
    pairs = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    rank = "__sample_rank"
    w = Window.partitionBy(group).orderBy(value)
    firsts = pairs.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
    return firsts.groupBy(group).agg(
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias(name)
    )


def rank_with_samples(
    df: DataFrame,
    group: str,
    measures: Sequence[Column],
    order_by: Sequence[Column | str],
    k: int,
    sample_value: str,
    sample_name: str,
    n_samples: int = 5,
) -> DataFrame:
    """Top-k groups with up to ``n_samples`` sample values each.

    Samples are computed only for the k winning groups: the winners (at most
    k rows, a proven bound) are broadcast into a semi-join that trims the
    input before the sample step. The input is read by both branches; when
    it is expensive, pass a checkpointed or stored table.
    """
    ranked = top_groups(df, group, measures, order_by, k)
    winners = F.broadcast(ranked.select(group))
    samples = smallest_distinct(
        df.join(winners, group, "left_semi"), group, sample_value, n_samples, sample_name
    )
    out = ranked.join(F.broadcast(samples), group, "left").withColumn(
        sample_name, F.coalesce(F.col(sample_name), F.lit(""))
    )
    # At most k rows: a top-k puts them in order without a range-partitioned sort.
    return top_k(out, order_by, k)
