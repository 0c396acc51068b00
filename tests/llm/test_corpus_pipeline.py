"""The stages in turn over the smallest documents table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_hand_over_their_decisions(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).schema.simpleString() == docs.schema.simpleString(), name
    assert corpus_pipeline.run(spark, small_dir).where("length > 4096").count() == 0


def test_documents_without_any_language_label_stay(spark, small_dir):
    texts = spark.createDataFrame([(1, "some words"), (2, "été"), (3, " 12 !"), (4, ""), (5, None)], "doc_id long, text string")
    docs = texts.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identified_language(spark, docs, small_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns


def test_languages_are_predicted_once_for_each_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.identified_language(spark, docs, small_dir)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
