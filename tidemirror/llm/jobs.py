"""The text-preparation operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemirror.llm import align, bpe, counts, exact, language, licences, lines, mixing, near, web_archive


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact.duplicate_groups(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a stream that holds no source above 40 percent."""
    return mixing.mix_sources(documents(spark, folder).select("doc_id", "source"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all pages into web archives, then list the records read back from them."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return web_archive.read_records(web_archive.write_archives(pages))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of documents that repeat a passage of an earlier document or of their own text."""
    return lines.repeated_passages(documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the class of near duplicates that it belongs to."""
    return near.near_duplicates(documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the word-level vocabulary."""
    return bpe.token_digests(documents(spark, folder))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licences.scan_licences(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    unseen = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~unseen))
    return (language.predict_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", unseen.alias("held_out"), "lang_pred", "score"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document by the byte-level vocabulary."""
    return counts.count_tokens(documents(spark, folder))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align.alignment_summary(documents(spark, folder))
