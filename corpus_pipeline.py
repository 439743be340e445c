"""Prepare a corpus for training: five stages from raw documents to tokens.

``run`` applies the stages to the documents of a folder.  Each stage's result
is written as Parquet in the shared checkpoint folder and read again as the
input of the next, so a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemirror.llm import bpe, exact, language, mixing, near
from tidemirror.session import new_run_dir


def identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return language.drop_unidentified(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact.drop_duplicates_by_content(docs)


def distinct_by_shingles(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near.keep_one_per_class(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Store all documents in the order of the mixed stream, with what the mix does not take at its end."""
    return mixing.mixed_stream(docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each document."""
    return bpe.encode_texts(docs)


STAGES = [
    ("language identification", identified_languages),
    ("exact duplicates", distinct_contents),
    ("near duplicates", distinct_by_shingles),
    ("source mix", mixed_sources),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
