"""Turns raw documents into packed training sequences, one stage after another.

Every stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed token pieces.
Stages hand over Parquet tables in the folder that the cluster shares.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import language_id, mixing, packing, private_data, simhash
from claimlake.sources.warehouse import shared_folder


TEXTS_IN_BATCH = 1000


def bound_batches(spark: SparkSession) -> None:
    """Hand Python workers few texts at a time, as texts can be long.

    The setting stays: a stage's rows are computed when they are written.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_IN_BATCH)


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, with the predicted one as their ``lang``; those without letters go.

    If no document has a ``lang`` to learn from, all with letters stay as they are.
    """
    bound_batches(spark)
    model = language_id.train(docs, os.environ["TOKENIZER_DIR"])
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    kept = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return simhash.without_near_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return private_data.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in sequences of at most 4096 tokens."""
    bound_batches(spark)
    return packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", identified_language),
    ("near_copies", one_of_near_copies),
    ("personal_data", without_personal_data),
    ("source_mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
