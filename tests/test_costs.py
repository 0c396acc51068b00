"""Cost and research jobs: hand-written results on made-up rows, and brute force on the odd tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
from collections import defaultdict

import pytest

from claimlake.operators import costs, privacy
from claimlake.plans import curated, history
from claimlake.plans import costs as jobs
from claimlake.plans.costs import MEMBERS
from claimlake.sources.feeds import read_feed
from claimlake.operators.history import member_history
from tests.made_up_feeds import CLAIMS, claim, feed, member, write_feeds

D = dt.date


def test_member_months_count_members_without_claims(spark, tmp_path):
    members = [member("M1"), member("M1", plan_type="HMO", day=40),  # changes plan in February 2026
               member("M2", enrollment_date="2026-02-28"), member("M3", status="Active"), member("M4", None),
               member("M5", day=5), member("M5", status="inactive", day=6), member("M6", enrollment_date=None)]
    claims = [claim("1", amount="10", service_date="2025-12-01"), claim("2", amount="5", service_date="2026-02-01"),
              claim("3", amount="7", service_date="2026-02-03", claim_status="denied"), claim("4", "M3"),
              claim("5", "M4", "P", "NaN", "2026-02-09"), claim("6", "M2", "P", "3", "2025-12-31"), claim("7", service_date="x")]
    got = {tuple(r) for r in jobs.member_month_costs(spark, write_feeds(spark, tmp_path, claims, members, [])).collect()}
    # M5 was first seen as active, which holds for all months before, and left in January.
    assert got == {(2025, 12, "PPO", 2, 10.0, 5.0), (2025, 12, None, 1, 0.0, 0.0), (2026, 2, "HMO", 1, 5.0, 5.0),
                   (2026, 2, "PPO", 1, 0.0, 0.0), (2026, 2, None, 1, 0.0, 0.0)}


def test_member_months_equal_brute_force(spark, odd_dir):
    versions = defaultdict(list)
    for r in member_history(read_feed(spark, odd_dir, MEMBERS)).collect():
        versions[r.member_id].append(r)
    claims = [c for c in curated.staged_claims(spark, odd_dir).collect() if c.service_date]
    want = defaultdict(lambda: [0, 0.0])
    plans = {}
    for year, month in {(c.service_date.year, c.service_date.month) for c in claims}:
        following = dt.datetime(year + month // 12, month % 12 + 1, 1)
        for m, own in versions.items():
            begun = [v for v in own if v.valid_from < following] or [v for v in own if v.version == 1]
            v = max(begun, key=lambda v: (v.valid_from, v.version))
            if v.status == "active" and v.enrollment_date and v.enrollment_date < following.date():
                plans[m, year, month] = v.plan_type
                want[year, month, v.plan_type][0] += 1
    for c in claims:
        key = (c.patient_id, c.service_date.year, c.service_date.month)
        if c.claim_status == "approved" and c.amount is not None and not math.isnan(c.amount) and key in plans:
            want[key[1], key[2], plans[key]][1] += c.amount
    got = {tuple(r)[:3]: r for r in jobs.member_month_costs(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for key, (n, total) in want.items():
        assert got[key].member_count == n and got[key].total_amount == pytest.approx(total)


def test_care_episodes(spark):
    rows = [claim("1", service_date="2026-01-01"), claim("2", service_date="2026-01-31", amount="NaN", provider_id=None),
            claim("3", service_date="2026-01-01", provider_id="P2", amount="2"), claim("4", service_date="2026-03-03", amount=None),
            claim("5", " M1", service_date="2026-01-05"), claim("6", None), claim("7", service_date="never"),
            claim(None, service_date="2026-01-31", amount="4")]
    got = {tuple(r) for r in costs.care_episodes(costs.stage_feed(feed(spark, CLAIMS, rows), CLAIMS, "2026-07-01")).collect()}
    assert got == {("M1", 1, D(2026, 1, 1), D(2026, 1, 31), 4, 2, 16.0), ("M1", 2, D(2026, 3, 3), D(2026, 3, 3), 1, 1, None),
                   (" M1", 1, D(2026, 1, 5), D(2026, 1, 5), 1, 1, 10.0)}


def test_unreported_claims(spark):
    def line(claim_id, service, landed, amount, **more):
        return claim(claim_id, amount=amount, service_date=service, day=(dt.date.fromisoformat(landed) - D(2026, 1, 1)).days, **more)

    rows = [line("1", "2026-01-05", "2026-01-06", "100"), line("2", "2026-01-09", "2026-02-01", "60"),
            line("3", "2026-01-09", "2026-03-31", "40"), line("4", "2026-02-01", "2026-02-02", "100"),
            line("5", "2026-02-02", "2026-03-02", "40"), line("6", "2026-03-01", "2026-03-02", "30"),
            line("4", "2026-02-01", "2026-03-20", "50"),  # corrected later, but first landed in February
            line("7", "2026-03-02", "2026-04-01", "999"), line("8", "2026-04-01", "2026-03-03", "999"),
            line(None, "2026-03-02", "2026-03-03", "999"), line("9", "2026-03-02", "2026-03-03", "NaN")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in costs.unreported_claims_estimate(feed(spark, CLAIMS, rows), "2026-03-31").collect()}
    first, second = (160 + 90) / (100 + 50), 200 / 160
    want = {(2026, 1): (200, 1, 200), (2026, 2): (90, second, 90 * second), (2026, 3): (30, first * second, 30 * first * second)}
    assert got.keys() == want.keys() and all(got[m] == pytest.approx(want[m]) for m in want)


def test_released_claims_hide_small_groups(spark, tmp_path):
    def people(prefix, n, **traits):
        return [member(f"{prefix}{i}", gender="F", **traits) for i in range(n)]

    members = (people("A", 3, state="NY") + people("B", 2, state="TX") + people("C", 1, state=None) +
               people("D", 2, state="NY", date_of_birth="1999-01-01") + people("E", 5, state="WA"))
    claims = [claim(f"{m['member_id']}{i}", m["member_id"]) for m in members if m["member_id"][0] != "E" for i in range(2)]
    claims += [claim("e", "E1", service_date=None), claim("x", "a1")]
    folder = write_feeds(spark, tmp_path, claims, members, [])
    got = jobs.deidentified_claims(spark, folder, 3, b"a made-up secret").collect()
    # B and C share a birth decade and gender, so they stay without their state; D are two of their decade.
    assert {r.person: (r.birth_decade, r.state) for r in got} == {
        hmac.new(b"a made-up secret", m.encode(), hashlib.sha256).hexdigest(): (1980, "NY" if m[0] == "A" else "*")
        for m in ("A0", "A1", "A2", "B0", "B1", "C0")}
    assert len(got) == 12 and not {"claim_id", "member_id", "provider_id"} & set(got[0].asDict())
    assert {r.person for r in jobs.deidentified_claims(spark, folder, 3).collect()}.isdisjoint({r.person for r in got})
    with pytest.raises(ValueError):
        privacy.pseudonym("x", b"k" * 65)


def test_current_versions_equal_staging(spark, odd_dir):
    current = history.member_dimension_history(spark, odd_dir).where("is_current").drop("version", "valid_from", "valid_to", "is_current")
    staged = curated.staged_members(spark, odd_dir).select(*current.columns)
    assert current.exceptAll(staged).isEmpty() and current.count() == staged.count()


def test_forecast_uses_only_what_was_known(spark, tmp_path):
    # M2 has claims all the time, M1 one large claim long ago; amounts that are no money are left out.
    claims = [claim("old", amount="50", service_date="2025-02-01", day=-300), claim("nan", amount="NaN", day=-20),
              claim("late", amount="9999", day=1), claim("stray", "m1", amount="7", day=-20), claim("vast", amount="1e400", day=9),
              *(claim(f"C{i}", "M2", amount="100", service_date=f"2025-{i:02}-01", day=-20) for i in range(1, 13))]
    members = [member("M1", day=-400), member("M2", day=-400), member("M3", day=-400), member("M4", day=2)]
    folder = write_feeds(spark, tmp_path / "feeds", claims, members, [])
    rows = {r.member_id: r for r in jobs.high_cost_member_forecast(spark, folder).collect()}
    assert {k: r.known_amount for k, r in rows.items()} == {"M1": 50.0, "M2": 1200.0, "M3": 0.0}
    assert all(math.isfinite(r.cost_score) for r in rows.values())
    assert max(rows, key=lambda k: rows[k].cost_score) == "M2"
    nobody = write_feeds(spark, tmp_path / "nobody", claims, [], [])
    assert jobs.high_cost_member_forecast(spark, nobody).count() == 0
