"""Refresh, withdrawal, clean publication and the streamed fact: hand-written results, and equality with a full build."""

from __future__ import annotations

import pytest
from claimlake.operators.quality import GateFailure
from claimlake.plans import curated, loads
from claimlake.sources.warehouse import Warehouse
from tests.made_up_feeds import claim, member, provider, write_feeds

TABLES = loads.STAGING_TABLES + loads.CURATED_TABLES
LATER = "2026-08-01 00:00:00"


def reported(df):
    return {r.table_name: tuple(r)[1:] for r in df.collect()}


def test_clean_publication_cascades_and_keeps_reasons(spark, tmp_path):
    claims = [claim("C1"), claim("C2", "M2"), claim("C3", "M9", None), claim("C4", amount="NaN", service_date="x"),
              claim("", provider_id="P2"), claim(None), claim("C5", "m1")]
    members = [member("M1", first_name=""), member("M2", last_name=None, date_of_birth="?")]
    folder = write_feeds(spark, tmp_path, claims, members, [provider("P1"), provider("P2", specialty=None)])
    wh = Warehouse.create(spark)
    assert [r.claim_id for r in loads.clean_claims_publish(spark, folder, warehouse=wh).collect()] == ["C1"]
    held = {r.claim_id: r.reasons for r in wh.table("quarantined_claims").collect()}
    assert held == {
        "C2": ["member_held_back"], "C3": ["missing_provider_id", "unknown_member"], "C4": ["missing_amount", "missing_service_date"],
        "": ["provider_held_back"], None: ["missing_claim_id"], "C5": ["unknown_member"]}
    assert [r.reasons for r in wh.table("quarantined_members").collect()] == [["missing_last_name", "missing_date_of_birth"]]
    assert [r.reasons for r in wh.table("quarantined_providers").collect()] == [["missing_specialty"]]
    assert [r.member_id for r in wh.table("curated_dim_members").collect()] == ["M1"]
    assert [r.total_claims for r in wh.table("curated_claims_summary").collect()] == [1]
    strict = Warehouse.create(spark)
    with pytest.raises(GateFailure, match="member absent: M9"):
        loads.clean_claims_publish(spark, folder, strict=True, warehouse=strict)
    assert strict.table("curated_claims_fact").isEmpty()


def test_published_rows_pass_every_gate(spark, odd_dir):
    wh = Warehouse.create(spark)
    published = loads.clean_claims_publish(spark, odd_dir, warehouse=wh).count()
    held = wh.table("quarantined_claims")
    assert published + held.count() == curated.staged_claims(spark, odd_dir).count()
    rows = wh.table("curated_claims_fact")
    assert rows.where("claim_id is null or member_id is null or provider_id is null or claim_amount is null "
                      "or isnan(claim_amount) or service_date is null").isEmpty()
    assert rows.join(wh.table("curated_dim_members"), "member_id").join(wh.table("curated_dim_providers"), "provider_id").count() == published
