"""Partitioned Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], spread_by: str) -> str:
    """Write ``df`` partitioned by columns, replacing only the partitions written.

    Rows are dealt by ranges of the partition columns and ``spread_by``, so each task
    writes few partition folders, and a large partition is written by several tasks.
    """
    (
        df.repartitionByRange(*partition_by, spread_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path
