"""Reproducible Bernoulli sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_hash(seed: int, key: str):
    """A uniform 32-bit value per row from xxhash64 of the seed and the key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(2**32))


def hash_sample(df: DataFrame, fraction: float, seed: int, key: str, cap: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the seed and a unique row key, so the same data
    and seed give the same rows on every run and on every cluster layout,
    unlike ``DataFrame.sample``, whose result depends on partitioning. With a
    cap, the kept rows with the smallest hash are returned (a top-k, so each
    task forwards at most ``cap`` rows).
    """
    h = "__sample_hash"
    threshold = int(fraction * 2**32)
    kept = df.withColumn(h, sample_hash(seed, key)).where(F.col(h) < threshold)
    if cap is not None:
        kept = kept.orderBy(F.col(h), F.col(key)).limit(cap)
    return kept.drop(h)
