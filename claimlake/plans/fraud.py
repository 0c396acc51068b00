"""Fraud jobs: train the risk model on closed audits and score every claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.layouts import CLAIMS, FEEDS
from claimlake.operators import fraud, marts
from claimlake.operators.joins import having_key
from claimlake.operators.staging import stage_feed
from claimlake.plans import inputs
from claimlake.plans.defaults import DEFAULT_AS_OF
from claimlake.plans.loads import DEFAULT_CUTOFF
from claimlake.sources.feeds import read_feed, read_table
from claimlake.sources.warehouse import Warehouse, cut_lineage, shared_folder


def _fit(spark: SparkSession, folder: str, as_of):
    # The fact is read for its statistics, their size checks and the features: run it once.
    features = cut_lineage(fraud.base_features(cut_lineage(inputs.fact(spark, folder, as_of))))
    model, report = fraud.train(features, fraud.labels(read_table(spark, folder, "audit_findings")), as_of)
    path = model.save(f"{shared_folder(spark)}/models")
    return features, model, report, path


def fraud_model_train(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train and save the fraud model; one row describing the saved version and its holdout AUC."""
    _, model, report, path = _fit(spark, folder, as_of)
    row = {"model_version": model.version, "model_path": path, **report}
    return spark.createDataFrame([row]).select(
        "model_version", "model_path", "train_claims", "train_positives", "holdout_claims", "holdout_auc")


SCORES_TABLE = "claim_fraud_scores"


def fraud_scoring(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """Fraud risk score of every fact claim, from a model trained on non-holdout audits.

    The model is trained and saved under its version, unless ``model_path``
    names a saved one. The scores are written to a table, which is returned as
    stored.
    """
    if model_path:
        model = fraud.FraudModel.load(spark, model_path)
        features = fraud.base_features(cut_lineage(inputs.fact(spark, folder, as_of)))
    else:
        features, model, _, _ = _fit(spark, folder, as_of)
    wh = Warehouse.create(spark)
    wh.declare(SCORES_TABLE, "claim_id STRING, fraud_score DOUBLE, model_version STRING")
    scores = model.score(features).withColumn("model_version", F.lit(model.version))
    wh.replace_all(SCORES_TABLE, scores)
    return wh.table(SCORES_TABLE).select("claim_id", "fraud_score")


NEW_SCORES_TABLE = "new_claim_fraud_scores"


def train_at_cutoff(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> str:
    """Train on what was known at ``cutoff`` and save the model; returns its folder."""
    limit = F.lit(str(cutoff)).cast("timestamp_ntz")
    staged = (stage_feed(read_feed(spark, folder, f).where(F.col("landed_at") <= limit), f, cutoff) for f in FEEDS)
    features = cut_lineage(fraud.base_features(cut_lineage(marts.claims_fact(*staged, cutoff))))
    audits = read_table(spark, folder, "audit_findings").where(F.col("audited_on") < F.to_date(limit))
    model, _ = fraud.train(features, fraud.labels(audits), cutoff)
    return model.save(f"{shared_folder(spark)}/models/at-cutoff")


def new_claims_fraud_scoring(
    spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF, as_of=DEFAULT_AS_OF, model_path: str | None = None
) -> DataFrame:
    """Fraud risk of every claim first received after ``cutoff``, from a saved model.

    Without ``model_path``, a model is first trained on data known at the cutoff and saved.
    The scores are stored with the model's version.
    """
    model = fraud.FraudModel.load(spark, model_path or train_at_cutoff(spark, folder, cutoff))
    known = read_feed(spark, folder, CLAIMS).where(F.col("landed_at") <= F.lit(str(cutoff)).cast("timestamp_ntz"))
    # A claim is judged against all others, so features come from the whole fact.
    features = fraud.base_features(cut_lineage(inputs.fact(spark, folder, as_of)))
    new = having_key(features, known.select(CLAIMS.key).distinct(), CLAIMS.key, present=False)
    wh = Warehouse.create(spark)
    wh.declare(NEW_SCORES_TABLE, "claim_id STRING, fraud_score DOUBLE, model_version STRING")
    wh.replace_all(NEW_SCORES_TABLE, model.score(new).withColumn("model_version", F.lit(model.version)))
    return wh.table(NEW_SCORES_TABLE)
