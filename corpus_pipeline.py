"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root): the documents that the stage before kept, with
columns doc_id, text, lang, source and n_chars, and the folder of the other tables. All
but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.llm import decontamination, language, near_duplicates, sequence_packing, tables, toxicity
from tracklake.llm.components import stored


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    model = language.train_on(docs.filter(tables.fold("doc_id", 4) != 2))
    return language.keep_identified(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = toxicity.train_on(docs, toxicity.training_labels(spark, root))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items out of documents, and drop those that are mostly such passages."""
    return decontamination.remove_overlaps(docs, tables.read(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return sequence_packing.pack(docs, sequence_packing.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``; each result is written before the next stage."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
