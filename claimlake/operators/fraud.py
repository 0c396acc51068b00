"""Fraud risk scoring with Spark ML, trained on closed audit outcomes.

Features describe a claim against its peers: its amount against the mean for
its procedure, the provider's billing profile (volume, markup, denials) and a
smoothed provider fraud rate learned from training labels only. Per-procedure
and per-provider statistics are small aggregates joined back to the claims.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions import is_valid_amount
from claimlake.operators.analytics import latest_closed_audits

FEATURES = (
    "log_amount", "amount_missing", "amount_vs_procedure", "procedure_volume_log",
    "provider_volume_log", "provider_markup", "provider_denied_share", "provider_high_share",
    "provider_fraud_rate", "provider_labelled_log", "in_network", "network_unknown",
    "member_age", "member_unknown", "status_approved", "status_denied", "status_other",
)
# Pseudo-count that pulls a provider's label rate toward the overall rate.
RATE_SMOOTHING = 10.0
MODEL_PARAMS = {"maxIter": 60, "maxDepth": 4, "stepSize": 0.1, "seed": 42}


def is_holdout(claim_id: Column) -> Column:
    """Claims kept out of training for evaluation: ids ending in 0 or 1."""
    return F.substring(claim_id, -1, 1).isin("0", "1")


def labels(audits: DataFrame) -> DataFrame:
    """claim_id, label: is_fraud of the latest closed audit of each claim."""
    return latest_closed_audits(audits).select("claim_id", F.col("is_fraud").cast("double").alias("label"))


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def base_features(fact: DataFrame) -> DataFrame:
    """Label-free features of every fact claim with a claim id."""
    amount = F.when(is_valid_amount("claim_amount"), F.col("claim_amount"))
    rows = fact.where(F.col("claim_id").isNotNull()).withColumn("_amount", amount)
    per_proc = rows.groupBy("procedure_code").agg(
        F.avg("_amount").alias("_proc_mean"), F.count(F.lit(1)).alias("_proc_n"))
    with_proc = rows.join(per_proc, "procedure_code", "left").withColumn(
        "_ratio", F.when(F.col("_proc_mean") > 0, F.col("_amount") / F.col("_proc_mean")))
    per_prov = with_proc.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("_prov_n"),
        F.avg("_ratio").alias("provider_markup"),
        F.avg((F.col("claim_status") == "denied").cast("double")).alias("provider_denied_share"),
        F.avg((F.col("_ratio") > 2.0).cast("double")).alias("provider_high_share"),
    )
    joined = with_proc.join(per_prov, "provider_id", "left")
    status = F.col("claim_status")
    return joined.select(
        "claim_id", "provider_id",
        F.coalesce(_signed_log(F.col("_amount")), F.lit(0.0)).alias("log_amount"),
        F.col("_amount").isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.col("_ratio"), F.lit(1.0)).alias("amount_vs_procedure"),
        F.log1p(F.coalesce(F.col("_proc_n"), F.lit(0))).alias("procedure_volume_log"),
        F.log1p(F.coalesce(F.col("_prov_n"), F.lit(0))).alias("provider_volume_log"),
        F.coalesce(F.col("provider_markup"), F.lit(1.0)).alias("provider_markup"),
        F.coalesce(F.col("provider_denied_share"), F.lit(0.0)).alias("provider_denied_share"),
        F.coalesce(F.col("provider_high_share"), F.lit(0.0)).alias("provider_high_share"),
        F.coalesce((F.col("provider_network_status") == "in-network").cast("double"), F.lit(0.0)).alias("in_network"),
        F.col("provider_network_status").isNull().cast("double").alias("network_unknown"),
        F.coalesce(F.col("member_age_at_service"), F.lit(-1)).cast("double").alias("member_age"),
        F.col("member_age_at_service").isNull().cast("double").alias("member_unknown"),
        F.coalesce((status == "approved").cast("double"), F.lit(0.0)).alias("status_approved"),
        F.coalesce((status == "denied").cast("double"), F.lit(0.0)).alias("status_denied"),
        F.coalesce((~status.isin("approved", "denied", "pending")).cast("double"), F.lit(1.0)).alias("status_other"),
    )


def provider_label_counts(train: DataFrame) -> DataFrame:
    """Fraud findings and labelled claims per provider, from training claims only."""
    return train.groupBy("provider_id").agg(
        F.sum("label").alias("provider_frauds"), F.count(F.lit(1)).alias("provider_labels"))


def with_label_rates(features: DataFrame, counts: DataFrame, prior: float, own_label: str | None = None) -> DataFrame:
    """Add each provider's smoothed fraud rate; a training claim's ``own_label`` is left out of its rate."""
    frauds, labelled = F.col("provider_frauds"), F.col("provider_labels")
    if own_label:
        frauds, labelled = frauds - F.col(own_label), labelled - 1
    frauds, labelled = F.coalesce(frauds, F.lit(0.0)), F.coalesce(labelled, F.lit(0))
    return features.join(counts, "provider_id", "left").withColumns({
        "provider_fraud_rate": (frauds + RATE_SMOOTHING * prior) / (labelled + RATE_SMOOTHING),
        "provider_labelled_log": F.log1p(labelled),
    }).drop("provider_frauds", "provider_labels")


class FraudModel:
    """A fitted pipeline plus the provider label counts it was trained with.

    Labels of one kind, or none, teach no pipeline; a claim's score is then
    its provider's smoothed fraud rate.
    """

    def __init__(self, pipeline: PipelineModel | None, counts: DataFrame, prior: float, version: str):
        self.pipeline = pipeline
        self.counts = counts
        self.prior = prior
        self.version = version

    def score(self, features: DataFrame) -> DataFrame:
        """claim_id and fraud_score in [0, 1] for every featured claim."""
        ready = with_label_rates(features, self.counts, self.prior)
        if self.pipeline is None:
            return ready.select("claim_id", F.col("provider_fraud_rate").alias("fraud_score"))
        scored = self.pipeline.transform(ready)
        return scored.select("claim_id", vector_to_array("probability")[1].alias("fraud_score"))

    def save(self, path: str) -> str:
        """Write the model under ``path``/``version``; returns the model folder."""
        target = f"{path.rstrip('/')}/{self.version}"
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(f"{target}/pipeline")
        self.counts.write.mode("overwrite").parquet(f"{target}/provider_counts")
        spark = self.counts.sparkSession
        about = spark.range(1).select(F.lit(self.prior).alias("prior"), F.lit(self.version).alias("version"),
                                      F.lit(self.pipeline is not None).alias("fitted"))
        about.write.mode("overwrite").parquet(f"{target}/about")
        return target

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FraudModel:
        """The model that ``save`` wrote to ``folder``."""
        about = spark.read.parquet(f"{folder}/about").first()
        counts = spark.read.parquet(f"{folder}/provider_counts")
        pipeline = PipelineModel.load(f"{folder}/pipeline") if about.fitted else None
        return cls(pipeline, counts, about.prior, about.version)


def model_version(as_of) -> str:
    digest = hashlib.sha1(repr((FEATURES, sorted(MODEL_PARAMS.items()), RATE_SMOOTHING)).encode()).hexdigest()[:8]
    return f"fraud-risk-{str(as_of)[:10]}-{digest}"


def train(features: DataFrame, claim_labels: DataFrame, as_of) -> tuple[FraudModel, dict]:
    """Fit on labelled claims outside the holdout; report holdout AUC (NaN if it holds labels of one kind)."""
    labelled = features.join(claim_labels, "claim_id")
    train_rows = labelled.where(~is_holdout(F.col("claim_id")))
    holdout_rows = labelled.where(is_holdout(F.col("claim_id")))
    stats = train_rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    prior = float(stats.pos or 0.0) / max(int(stats.n or 0), 1)
    counts = provider_label_counts(train_rows)
    pipeline = None
    if stats.n and 0 < stats.pos < stats.n:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        gbt = GBTClassifier(featuresCol="features", labelCol="label", **MODEL_PARAMS)
        pipeline = Pipeline(stages=[assembler, gbt]).fit(with_label_rates(train_rows, counts, prior, "label"))
    model = FraudModel(pipeline, counts, prior, model_version(as_of))
    held = holdout_rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    auc = float("nan")
    if held.n and 0 < held.pos < held.n:
        scored = model.score(holdout_rows.drop("label")).join(claim_labels, "claim_id")
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score").evaluate(scored)
    report = {"train_claims": int(stats.n or 0), "train_positives": int(stats.pos or 0),
              "holdout_claims": int(held.n), "holdout_auc": float(auc)}
    return model, report
