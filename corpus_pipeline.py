"""Turns raw documents into packed training sequences.

Toxic documents go, then exact and near copies; what is left is mixed to
source weights and packed. ``STAGES`` names the steps in order; each takes
(spark, documents, folder of tables) and works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import jobs
from tarmac.llm.exact_dedup import exact_duplicates
from tarmac.llm.mixing import mix_sources
from tarmac.llm.packing import pack_documents
from tarmac.llm.simhash_dedup import simhash_groups
from tarmac.llm.store import keep_ids, stored, table
from tarmac.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return toxicity(docs, table(spark, data_dir, "labels"), carry_rows=True).where("predicted = 0").select("row.*")


def drop_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal texts.

    A row that repeats another in every column goes as well. Rows that only
    share their id stay or go together.
    """
    groups = exact_duplicates(docs)
    shared = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("shared_id"))
    kept = keep_ids(docs, groups.where("kept").select("doc_id"))
    is_shared = kept["doc_id"].eqNullSafe(shared["shared_id"])
    return kept.join(shared, is_shared, "left_anti").unionByName(kept.join(shared, is_shared, "left_semi").dropDuplicates())


def drop_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    groups = simhash_groups(docs, shingle=3, max_bits=2)
    return keep_ids(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once, or repeated."""
    taken = mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE)
    copies = taken.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # Whole rows are joined, so columns of the documents may have any name.
    rows = docs.select(F.struct("*").alias("document"))
    joined = rows.join(copies, F.col("document.doc_id").eqNullSafe(copies["doc_id"]))
    return joined.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 2048."""
    return pack_documents(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_near),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table, storing what each one returns."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
