"""Routing, report and analysis jobs checked against the plain-Python model."""

import datetime as dt
import json

import pytest

from authtally.plans import analysis, counting, reports
from tests import model


@pytest.fixture(scope="module")
def valid(odd):
    return model.lateness(model.auth_events(odd))


def _branch(tenant):
    if tenant.lower() == "acme":
        return "internal"
    if tenant.lower() != "partner":
        return "hds"
    return None


def test_tenant_day_report(spark, odd, valid):
    final = max(e["event_ms"] for e in valid)
    counts = {k: v for k, v in model.current_counts(valid).items() if k[1] > final - 40 * model.DAY_MS}
    got = {r["request_id"]: r for r in reports.tenant_day_report(spark, odd).collect()}
    for req in model.read(odd, "report_requests"):
        if req["tenant"] is None or req["days"] is None:
            assert req["request_id"] not in got
            continue
        now = model.ms(req["asked_at"])
        lo = now - req["days"] * model.DAY_MS
        hi = now - now % model.DAY_MS + model.DAY_MS - 1000
        days = {
            dt.datetime.fromtimestamp(w / 1000, dt.timezone.utc).strftime("%Y-%m-%d"): c
            for (t, w), c in counts.items()
            if t == req["tenant"] and lo <= w <= hi
        }
        row = got[req["request_id"]]
        assert dict(row["days"]) == days
        assert row["total"] == sum(days.values())
        doc = json.loads(row["report_json"])
        assert list(doc)[-2:] == ["tenant", "Total number of events"]
        assert doc["tenant"] == req["tenant"] and doc["Total number of events"] == row["total"]
        assert list(doc)[:-2] == sorted(days)


def test_count_updates_end_at_current_counts(spark, odd, valid):
    rows = counting.count_updates(spark, odd).collect()
    last = {}
    for r in rows:
        key = (r["tenant_id"], model.ms(r["window_start"]))
        last[key] = max(last.get(key, 0), r["event_count"])
    assert last == dict(model.current_counts(valid))
    want = {}
    seen = {}
    for e in sorted(valid, key=lambda e: e["rec"]["arrival"]):
        if not e["late"]:
            key = (e["values"]["tenantId"], e["window_ms"])
            seen[key] = seen.get(key, 0) + 1
            want[e["rec"]["arrival"]] = seen[key]
    assert {r["arrival"]: r["event_count"] for r in rows} == want


def test_lag_histogram(spark, odd, valid):
    bounds = [lo for _, lo in analysis.LAG_BUCKETS]
    want = [0] * len(bounds)
    for e in valid:
        lag = e["clock"] - e["event_ms"]
        want[max(i for i, lo in enumerate(bounds) if lag >= lo)] += 1
    rows = analysis.lag_histogram(spark, odd).collect()
    assert [r["records"] for r in rows] == want


def test_grace_sensitivity_sums(spark, odd, valid):
    rows = {r["grace_minutes"]: r for r in counting.grace_sensitivity(spark, odd).collect()}
    for g, r in rows.items():
        late = sum(1 for e in model.lateness(model.auth_events(odd), grace_ms=g * 60_000) if e["late"])
        assert r["late"] == late and r["accepted"] + r["late"] == len(valid)


def test_window_close_points(spark, odd, valid):
    want = {}
    for e in valid:
        want.setdefault(e["window_ms"], None)
    for w in want:
        closers = [e["rec"]["arrival"] for e in valid if e["clock"] >= w + model.DAY_MS + model.GRACE_MS]
        want[w] = min(closers) if closers else None
    got = {model.ms(r["window_start"]): r["close_arrival"] for r in counting.window_close_points(spark, odd).collect()}
    assert got == want


def _decodable(base):
    return [e for e in model.auth_events(base) if e["reason"] in (None, "bad_event_date")]


def test_resent_events(spark, odd):
    per_id = {}
    for e in _decodable(odd):
        per_id.setdefault(e["values"]["id"], []).append(e["rec"]["arrival"])
    want = {k: (len(v), min(v), max(v)) for k, v in per_id.items() if len(v) >= 2}
    got = {r["id"]: (r["copies"], r["first_arrival"], r["last_arrival"]) for r in analysis.resent_events(spark, odd).collect()}
    assert got == want


def test_tenant_case_variants(spark, odd):
    import re

    groups = {}
    for e in _decodable(odd):
        t = e["values"]["tenantId"]
        norm = re.sub(r"^\s+|\s+$", "", t).lower()
        groups.setdefault(norm, []).append(t)
    want = {
        k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2
    }
    got = {r["norm"]: (list(r["variants"]), r["records"]) for r in analysis.tenant_case_variants(spark, odd).collect()}
    assert got == want


def test_top_tenants_by_volume(spark, odd, valid):
    counts = {}
    for e in valid:
        counts[e["values"]["tenantId"]] = counts.get(e["values"]["tenantId"], 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r["rank"], r["tenant_id"], r["records"]) for r in counting.top_tenants_by_volume(spark, odd).orderBy("rank").collect()]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]
