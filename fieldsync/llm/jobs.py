"""Corpus jobs: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsync.llm import (collocations, decontamination, embedding_links, licenses, near_duplicates, packing,
                           page_text, perplexity, quality_rules, token_grammar, toxicity, web_archive, whitening)
from fieldsync.llm.common import table


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, one row per capture."""
    return web_archive.archive_pages(table(spark, folder, "pages"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages inside documents."""
    return decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("items")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as compressed token ids, checked after reading back."""
    return token_grammar.encode_documents(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules."""
    return quality_rules.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of documents."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of pages."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def score_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of documents under a model of trusted text."""
    return perplexity.score_perplexity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.link_documents(table(spark, folder, "documents"))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.find_licences(table(spark, folder, "documents"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_links.link_embeddings(table(spark, folder, "embeddings"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return collocations.mine_phrases(table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along their principal components, scaled to variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"))
