"""Corpus jobs over a folder of tables, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.exact_dedup import exact_duplicates
from tarmac.llm.filter_audit import audit_filters
from tarmac.llm.importance import importance_draw
from tarmac.llm.licences import scan_licences
from tarmac.llm.main_text import main_text
from tarmac.llm.mixing import mix_sources
from tarmac.llm.packing import pack_documents
from tarmac.llm.quality import quality
from tarmac.llm.secrets import scan_secrets
from tarmac.llm.simhash_dedup import simhash_groups
from tarmac.llm.store import table
from tarmac.llm.substring_dedup import repeated_passages
from tarmac.llm.toxicity import toxicity
from tarmac.llm.vector_dedup import similar_vectors

#: Weights that sources take in turn, and the mix's size as a share of the corpus.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of its sources takes."""
    return mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token pieces in sequences of 2048."""
    return pack_documents(table(spark, data_dir, "documents"), length=2048)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    return toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and which one of each group stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at most two bits apart, over three-word shingles."""
    return simhash_groups(table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with sources as their owners."""
    return scan_secrets(table(spark, data_dir, "documents"), repository_col="doc_id", owner_col="source")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier."""
    return repeated_passages(table(spark, data_dir, "documents"), window=20)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95 or more."""
    return similar_vectors(table(spark, data_dir, "embeddings"), least=0.95)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(table(spark, data_dir, "pages"))


def licences_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    return scan_licences(table(spark, data_dir, "documents"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order they can run in."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance_draw(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out fold."""
    return quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
