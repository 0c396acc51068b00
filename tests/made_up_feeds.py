"""Small feeds with made-up rows; every column not given is NULL."""

from __future__ import annotations

import datetime as dt

from claimlake.layouts import CLAIMS, FEEDS, MEMBERS, PROVIDERS, FeedLayout

DAY = dt.datetime(2026, 1, 1)


def feed(spark, layout: FeedLayout, rows: list[dict]):
    """A raw feed; ``day`` says how many days after 1 January 2026 a line landed, ``file`` which file it came in."""
    columns = ", ".join(f"{c} STRING" for c in layout.columns) + ", source_file STRING, landed_at TIMESTAMP_NTZ"
    return spark.createDataFrame(
        [tuple(r.get(c) for c in layout.columns) + (r.get("file", "a.csv"), DAY + dt.timedelta(days=r.get("day", 0))) for r in rows],
        columns)


def claim(claim_id, patient_id="M1", provider_id="P1", amount="10", service_date="2025-12-01", claim_status="approved", **more):
    return dict(claim_id=claim_id, patient_id=patient_id, provider_id=provider_id, amount=amount,
                service_date=service_date, claim_status=claim_status, **more)


def member(member_id, plan_type="PPO", **more):
    return {"member_id": member_id, "first_name": "Ann", "last_name": "Lee", "date_of_birth": "1980-01-01",
            "plan_type": plan_type, "status": "active", "enrollment_date": "2020-01-01"} | more


def provider(provider_id, **more):
    return {"provider_id": provider_id, "provider_name": "Clinic", "specialty": "Oncology", "network_status": "in-network"} | more


def write_feeds(spark, folder, claims, members, providers) -> str:
    for layout, rows in ((CLAIMS, claims), (MEMBERS, members), (PROVIDERS, providers)):
        feed(spark, layout, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{layout.feed}.parquet")
    return str(folder)


__all__ = ["CLAIMS", "FEEDS", "MEMBERS", "PROVIDERS", "claim", "feed", "member", "provider", "write_feeds"]
