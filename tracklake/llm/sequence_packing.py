"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm import bin_packing, tables
from tracklake.llm.tokens import WordEndEncoder
from tracklake.sources.workspace import scratch_path

LENGTH = 2048
END = 0  # id after each document


def default_tokenizer() -> str:
    """The JSON definition of the tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Tokenise texts and cut those of over ``length`` ids, each text's end id included.

    Rows: doc_id, piece, start, length, ids_crc32, and part and nth, which number the
    pieces of each length that one task made.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]

    def run(batches):
        if "encoder" not in shared.value:  # a broadcast value lives as long as its worker process
            shared.value["encoder"] = WordEndEncoder(shared.value["tokenizer"])
        encoder = shared.value["encoder"]
        part, made = TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.array([END], "<u4"))
                for piece, at in enumerate(range(0, len(ids), length)):
                    own = ids[at : at + length]
                    rows.append((doc, piece, at, len(own), crc32(own), part, made[len(own)]))
                    made[len(own)] += 1
            doc, piece, *others = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.record_batch([batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), *map(pa.array, others)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part long, nth long"
    )


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pack every row's text into few sequences of at most ``length`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), sequence_id and offset. A NULL text is an empty
    one, which has its end id alone; repeated rows are packed each. Other columns are
    neither read nor returned.

    The pieces are written once to the shared folder. Only their number by length
    reaches the driver, and the plan made of it is as small.
    """
    spark = docs.sparkSession
    cut_pieces(docs, tokenizer, length).write.parquet(at := scratch_path(spark, "pieces"))
    pieces = spark.read.parquet(at)
    made = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(length + 1, np.int64)
    for size, n in made.groupBy("length").agg(F.sum("n")).collect():
        counts[size] = n
    runs = spark.sparkContext.broadcast(bin_packing.place_runs(bin_packing.pack_counts(counts, length), length))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )

    def place(batches):
        for batch in batches:
            sizes, ranks = (batch.column(n).to_numpy() for n in (3, 5))
            bins, offsets = bin_packing.places(runs.value, sizes, ranks)
            yield pa.record_batch([*batch.columns[:5], pa.array(bins), pa.array(offsets)], [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 ids."""
    return pack(tables.read(spark, root, "documents"), default_tokenizer())
