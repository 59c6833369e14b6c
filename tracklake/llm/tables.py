"""Reading the corpus tables and splitting labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """crc32 of the key as text, modulo ``folds``: a fixed split into parts."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def chosen(key: str, most: int, total: int) -> Column:
    """Whether a hash of the key falls in the share ``most`` / ``total`` of its range, however small that is."""
    return F.xxhash64(F.lit("sample"), F.col(key)).bitwiseAND((1 << 63) - 1) < min(most * (1 << 63) // total, (1 << 63) - 1)


def about(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of the key; all of them if there are fewer."""
    total = rows.count()
    return rows if total <= most else rows.filter(chosen(key, most, total))


def likely(rows: DataFrame, keys: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """The rows whose key occurs in ``keys``, and a few others.

    Ahead of a join it spares most rows the shuffle. Every task gets one bit for each of the
    2^bits values of a hash, in words of 64 bits, however many keys there are.
    """
    code = F.xxhash64(F.col(key).cast("string")).bitwiseAND((1 << bits) - 1)
    word, bit = F.shiftright(code, 6), code.bitwiseAND(63).cast("int")
    marks = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    found = rows.join(F.broadcast(marks), word == F.col("_word"))
    return found.filter(F.getbit("_marks", bit) == 1).drop("_word", "_marks")


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of about ``most`` labelled documents, at most.

    The labels are chosen before the texts are read. They are few enough to be sent to
    every task, so that no text is shuffled.
    """
    chosen = about(labels.select("doc_id", label).dropna(), "doc_id", most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
