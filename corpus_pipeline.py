"""From crawled documents to packed training sequences, in five stages that each write a table.

A stage takes the session, the rows that the one before kept, and the folder of raw tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.llm.exact_duplicates import drop_equal_texts
from sparkfolio.llm.mixing import mix_sources
from sparkfolio.llm.near_duplicates import keep_one_of_each_group
from sparkfolio.llm.packing import TOKENIZER, pack_documents
from sparkfolio.llm.quality import drop_poor_documents
from sparkfolio.session import new_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality ranking puts above its threshold."""
    return drop_poor_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_equal_texts(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most five-word shingles."""
    return keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources more than once, in mixed order."""
    return mix_sources(docs).repartitionByRange("_position", "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of equal length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("n-gram Jaccard join", keep_dissimilar),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's table lies in the shared folder of the session."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/stage-{number}")
        docs = spark.read.parquet(f"{target}/stage-{number}")
    return docs
