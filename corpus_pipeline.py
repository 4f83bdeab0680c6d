"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the one before it left, decides on all of
them and hands its result on as a Parquet table in the shared folder:

1. quality rules: documents that fail are dropped
2. passage dedup: later copies of repeated passages are cut out of the texts
3. near-duplicates: one document of each group of near copies stays
4. personal data: entities are replaced by consistent surrogates
5. packing: the remaining texts are placed in training sequences
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.packing import pack_documents
from quarry.llm.passages import drop_repeated_passages
from quarry.llm.quality import rate_documents
from quarry.llm.simhash import near_duplicate_groups
from quarry.llm.surrogates import replace_personal_data
from quarry.llm.tokens import default_tokenizer
from quarry.session import read_table, scratch_path


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of text."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rate_documents(docs).where("kept").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without later copies of passages that repeat.

    A document that is nothing but such copies stays with an empty text.
    """
    return with_length(drop_repeated_passages(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Repeated rows count once. Documents without id cannot be told from others of
    their group and stay, unless their texts are equal.
    """
    groups = near_duplicate_groups(docs).groupBy("doc_id").agg(F.max("component_id").alias("first"))
    copies = groups.where("first < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return with_length(replace_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document piece in the training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("passage dedup", cut_repeated_passages),
    ("near-duplicates", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
