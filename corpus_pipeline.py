"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, location)``.  Its result is written as Parquet
and read again as the next stage's documents, so a stage that is lost starts
from the files of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanwise.llm.near_duplicates import keep_one_per_class
from loanwise.llm.packing import pack_documents
from loanwise.llm.quality_model import keep_quality
from loanwise.llm.repeated_text import remove_repeats
from loanwise.llm.source_mixing import mix_documents
from loanwise.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents that the quality classifier, fitted on the labels table, accepts."""
    return keep_quality(docs, spark.read.parquet(f"{location}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_class(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents without passages that earlier ones have."""
    return remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents as often as the source weights ask for them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents' token pieces and their places in fixed-length sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents table in the folder ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
