"""Counting jobs checked against the plain-Python model on the small tables."""

import pytest

from authtally.plans import counting
from tests import model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def valid(base):
    return model.lateness(model.auth_events(base))


def _ms(ts):
    return model.ms(ts)


def test_flag_late_records(spark, base, valid):
    got = {r["arrival"]: r["is_late"] for r in counting.flag_late_records(spark, base).collect()}
    want = {e["rec"]["arrival"]: e["late"] for e in valid}
    assert got == want


def test_current_window_counts(spark, base, valid):
    got = {
        (r["tenant_id"], _ms(r["window_start"])): r["event_count"]
        for r in counting.current_window_counts(spark, base).collect()
    }
    assert got == dict(model.current_counts(valid))


def test_live_auth_counts_only_closed_windows(spark, base, valid):
    final = max(e["event_ms"] for e in valid)
    want = {
        k: v for k, v in model.current_counts(valid).items() if k[1] + model.DAY_MS + model.GRACE_MS <= final
    }
    rows = counting.final_day_counts(spark, base).collect()
    got = {(r["tenant_id"], _ms(r["window_start"])): r["event_count"] for r in rows}
    assert got == want
    live = counting.live_auth_counts(spark, base).collect()
    assert {(r["tenant_id"], _ms(r["window_start"])): r["event_count"] for r in live} == want
    for r in rows:
        assert _ms(r["window_end"]) - _ms(r["window_start"]) == model.DAY_MS


def test_failure_rate_and_new_users(spark, base, valid):
    rows = counting.failure_rate_per_tenant_day(spark, base).collect()
    assert sum(r["records"] for r in rows) == len(valid)
    fails = sum(1 for e in valid if e["values"]["status"].lower() == "failure")
    assert sum(r["failures"] for r in rows) == fails
    for r in rows:
        assert r["failure_rate"] == r["failures"] / r["records"]
    new = counting.new_users_per_tenant_day(spark, base).collect()
    pairs = {(e["values"]["tenantId"], e["values"]["userId"]) for e in valid}
    assert sum(r["new_users"] for r in new) == len(pairs)
