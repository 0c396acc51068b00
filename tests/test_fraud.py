"""Fraud scores: one per claim, in [0, 1], and a holdout AUC of at least 0.75."""

from __future__ import annotations

import pytest

from claimlake.operators.fraud import provider_label_counts, with_label_rates
from claimlake.plans import duckdb_sql as sql
from claimlake.plans import fraud
from tests.compare import duckdb_rows


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_scores_cover_claims_and_rank_holdout(spark, mid_dir):
    scores = {r.claim_id: r.fraud_score for r in fraud.fraud_scoring(spark, mid_dir).collect()}
    _, ids = duckdb_rows(mid_dir, sql._FACT_CTES + "SELECT claim_id FROM fact WHERE claim_id IS NOT NULL")
    assert set(scores) == {r[0] for r in ids}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    _, labels = duckdb_rows(mid_dir, """
        SELECT claim_id, is_fraud FROM (SELECT *, row_number() OVER (PARTITION BY claim_id
          ORDER BY audited_on DESC, audit_id DESC) AS r FROM audit_findings WHERE is_fraud IS NOT NULL)
        WHERE r = 1 AND right(claim_id, 1) IN ('0', '1')""")
    pairs = [(scores[c], y) for c, y in labels if c in scores]
    assert len(pairs) > 20
    assert _auc(pairs) >= 0.75


def test_training_report(spark, small_dir):
    row = fraud.fraud_model_train(spark, small_dir).first()
    assert row.model_version.startswith("fraud-risk-")
    assert row.train_claims > 0
    # A saved model gives the scores of the one that was just trained.
    fresh = dict(fraud.fraud_scoring(spark, small_dir).collect())
    assert dict(fraud.fraud_scoring(spark, small_dir, model_path=row.model_path).collect()) == pytest.approx(fresh)


def test_own_label_is_left_out_of_the_provider_rate(spark):
    claims = spark.createDataFrame(
        [("C1", "P1", 1.0), ("C2", "P1", 0.0), ("C3", None, 1.0)], "claim_id string, provider_id string, label double")
    counts = provider_label_counts(claims)
    own = {r.claim_id: r.provider_fraud_rate for r in with_label_rates(claims, counts, 0.1, "label").collect()}
    assert own == pytest.approx({"C1": 1 / 11, "C2": 2 / 11, "C3": 0.1})
    full = {r.claim_id: r.provider_fraud_rate for r in with_label_rates(claims, counts, 0.1).collect()}
    assert full == pytest.approx({"C1": 2 / 12, "C2": 2 / 12, "C3": 0.1})
