"""From raw documents to packed training sequences, in five stages.

Every stage takes all that the one before it kept, and its result is written
before the next begins, so a stage that fails can be run again by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelens.llm.exact_dedup import mark_exact_copies
from hirelens.llm.near_dedup import near_duplicate_groups
from hirelens.llm.packing import pack_documents
from hirelens.llm.personal_data import mask_personal_data
from hirelens.llm.storage import stored
from hirelens.llm.toxicity import without_toxic
from hirelens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are predicted to be toxic, learning from table ``labels``."""
    return without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep one document."""
    # The result has columns of its own, which must not meet those of the documents.
    aside = {c: f"__own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return mark_exact_copies(docs.withColumnsRenamed(aside)).where("kept").select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Rows that share an id stay or go together: they stay if any of them would.
    """
    groups = near_duplicate_groups(docs)
    dropped = stored(groups.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept").select(F.col("doc_id").alias("__dropped")), "dropped")
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("__dropped")), "left_anti")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials by what kind they are."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``; returns the packed pieces with their tokens."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
