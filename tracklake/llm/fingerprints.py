"""Bottom-k fingerprints of texts, as built-in Spark expressions.

A fingerprint holds the k smallest hashes of a text's distinct shingles, runs of five
words. Fingerprints of parts can be merged into that of the whole, and two of them
tell how alike their texts are, how far one contains the other, and how many distinct
shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 64  # an estimated likeness is off by 0.06 at most two times in three
WIDTH = 5
_SPACE = " \t\n\r\x0b\x0c"


def fingerprint(text: Column, size: int = SIZE, width: int = WIDTH) -> Column:
    """The ``size`` smallest shingle hashes, ascending.

    A text of fewer words has one shingle, all its words; one without words, or
    NULL, has none.
    """
    # single-element arrays bind a value once for the expressions that use it
    words = F.array(F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE)), r"[ \t\n\r\x0b\x0c]+"))
    shingles = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, width)),
        ),
    )[0]
    none = F.xxhash64(F.array(F.lit("")))  # what no words give
    return F.slice(F.sort_array(F.array_distinct(F.array_remove(shingles, none))), 1, size)


def merge(fingerprints: DataFrame, by: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """(by, column): the fingerprint of all shingles of each group of fingerprints."""
    rows = fingerprints.select(F.col(by).alias("part"), F.explode(column).alias("hash")).distinct()
    smallest = rows.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("hash")))
    kept = smallest.filter(F.col("place") <= size).groupBy("part").agg(F.sort_array(F.collect_list("hash")).alias(column))
    return kept.withColumnRenamed("part", by)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without any."""
    both = F.transform(
        F.array(F.slice(F.sort_array(F.array_union(a, b)), 1, size)),
        lambda union: F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union),
    )[0]
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    rank = (F.element_at(a, -1) / F.lit(2.0**64)) + 0.5  # of the largest hash kept, in (0, 1)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / rank)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    alike = resemblance(a, b, size)
    shared = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string, equal for equal fingerprints."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
