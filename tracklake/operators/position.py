"""Row positions: a dense 0-based index in a stated order, running totals, and zip by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.sources.workspace import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_number",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... in ``order_by`` order, with no gaps.

    ``order_by`` must be total (end with a unique column) for a stable index.
    The rows are range-partitioned and sorted within buckets, then written
    once as a reliable checkpoint, which fixes the bucket bounds for both
    passes that follow: one counts rows per bucket (a table with one row per
    bucket, so its broadcast is bounded by the bucket count), the other adds
    the preceding buckets' total to each row's position in its bucket. No
    window runs over the data without a partition key.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_rows(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by), name)


def number_rows(ordered: DataFrame, name: str = "row_number") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... in the order that the rows of a sorted frame have."""
    shared_dir(ordered.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    mid, bucket, pos = "__row_index_id", "__row_index_bucket", "__row_index_pos"
    if name in (mid, bucket, pos, "__row_index_offset", "__row_index_size"):
        raise ValueError(f"row_index cannot name its output {name!r}")
    tagged = (
        ordered.withColumn(mid, F.monotonically_increasing_id())
        .withColumn(bucket, F.shiftright(F.col(mid), _POSITION_BITS))
        .withColumn(pos, F.col(mid).bitwiseAND((1 << _POSITION_BITS) - 1))
        .drop(mid)
    )
    sizes = tagged.groupBy(bucket).agg(F.count("*").alias("__row_index_size"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        bucket, F.coalesce(F.sum("__row_index_size").over(before), F.lit(0)).alias("__row_index_offset")
    )
    indexed = tagged.join(F.broadcast(offsets), bucket).withColumn(
        name, (F.col("__row_index_offset") + F.col(pos)).cast("bigint")
    )
    return indexed.drop(bucket, pos, "__row_index_offset")


def running_totals(df: DataFrame, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_before`` for each column: its sum over all rows earlier in the order.

    ``order_by`` must be total. Rows are range-partitioned and written once as a
    checkpoint; each bucket is summed on its own, and the totals of the buckets before it
    (a table with one row per bucket) are added.
    """
    shared_dir(df.sparkSession)
    bucket = "__running_bucket"
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(parts, *order_by).withColumn(bucket, F.spark_partition_id()).checkpoint(eager=True)
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(bucket).agg(*[F.sum(c).alias(c) for c in columns])
    before = earlier(Window.orderBy(bucket))
    sums = sums.select(bucket, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__{c}_offset") for c in columns])
    within = earlier(Window.partitionBy(bucket).orderBy(*order_by))
    rows = dealt.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"__{c}_within") for c in columns])
    totals = [(F.col(f"__{c}_offset") + F.col(f"__{c}_within")).alias(f"{c}_before") for c in columns]
    return rows.join(F.broadcast(sums), bucket).select(*df.columns, *totals)


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column | str],
    right_order: Sequence[Column | str],
    name: str = "row_number",
) -> DataFrame:
    """Row i of ``left`` beside row i of ``right``; stops at the shorter side.

    Position is made explicit by ``row_index`` on each side, then an inner
    equi-join on the index pairs the rows.
    """
    return row_index(left, left_order, name).join(row_index(right, right_order, name), name)
