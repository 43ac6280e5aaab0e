"""Lateness on the shared clock: the scalable plan equals a record-by-record walk.

Events here are made up for the test: random arrivals (with ties) and event
times spread over a few days around window edges.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authtally.functions.eventtime import DAY_MS
from authtally.operators import clock

GRACE = 300_000
BASE = 1_740_787_200_000  # 2025-03-01T00:00:00Z

times = st.integers(min_value=0, max_value=4 * DAY_MS).map(lambda t: BASE + t)
edges = st.sampled_from([DAY_MS - 1, DAY_MS, DAY_MS + GRACE - 1, DAY_MS + GRACE, 2 * DAY_MS + GRACE]).map(lambda t: BASE + t)
events = st.lists(st.tuples(st.integers(0, 40), st.one_of(times, edges)), min_size=1, max_size=60)


def walk(rows):
    out, clock_ms = {}, None
    for arrival in sorted({a for a, _ in rows}):
        group = [r for r in rows if r[0] == arrival]
        for _, t in group:
            clock_ms = t if clock_ms is None else max(clock_ms, t)
        for i, (a, t) in enumerate(rows):
            if a == arrival:
                w = t - t % DAY_MS
                out[i] = (w + DAY_MS + GRACE <= clock_ms, clock_ms)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_flag_late_and_clock_match_walk(spark, rows):
    df = spark.createDataFrame([(i, a, t) for i, (a, t) in enumerate(rows)], "rid int, arrival bigint, event_ms bigint")
    flagged = {r["rid"]: r["is_late"] for r in clock.flag_late(df, DAY_MS, GRACE).collect()}
    clocked = {r["rid"]: r["clock_ms"] for r in clock.stream_clock(df, rows_per_block=7).collect()}
    want = walk(rows)
    assert flagged == {i: late for i, (late, _) in want.items()}
    assert clocked == {i: c for i, (_, c) in want.items()}


tenants = st.sampled_from(["Acme", "acme", "Partner", "Zürich Fintrust"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), tenants, times), min_size=1, max_size=50))
def test_running_counts_blocked_by_arrival(spark, rows):
    from authtally.operators import windows

    df = spark.createDataFrame(
        [(i, a, t, ms) for i, (a, t, ms) in enumerate(rows)], "rid int, arrival bigint, tenant_id string, event_ms bigint"
    )
    got = {r["rid"]: r["event_count"] for r in windows.running_counts(clock.with_window(df), rows_per_block=4).collect()}
    want = {}
    for i, (a, t, ms) in enumerate(rows):
        w = ms - ms % DAY_MS
        want[i] = sum(1 for (a2, t2, ms2) in rows if t2 == t and ms2 - ms2 % DAY_MS == w and a2 <= a)
    assert got == want


values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
FIELD_NAMES = ["id", "eventDate", "userId", "tenantId", "eventType", "status", "clientIp", "extra"]
bodies = st.dictionaries(st.sampled_from(FIELD_NAMES), values, max_size=8)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=40))
def test_conformance_matches_model(spark, sf001, docs):
    """Bodies made up for the test, checked against every registered auth schema."""
    import json

    from authtally.functions import conform as cf
    from authtally.sources.registry import load_registry
    from tests import model

    registry = load_registry(spark, sf001)
    schemas, _ = model.registry(sf001)
    ids = sorted({i for t in ("ldap_auth_topic", "kerberos_auth_topic") for i in registry.ids_of(t + "-value")})
    rows = [(json.dumps(d), sid) for d in docs for sid in ids] + [("{x", ids[0]), ("[1]", ids[0])]
    df = spark.createDataFrame(rows, "body string, sid int")
    got = cf.conform_frame(df, "body", "sid", {i: registry.schemas[i] for i in ids}, [("tenant_id", "tenantId")])
    for r in got.collect():
        reason, values_ = model.conform(r["body"].encode(), schemas[r["sid"]])
        assert r["_reason"] == reason, (r["body"], r["sid"])
        if reason is None:
            assert r["tenant_id"] == values_.get("tenantId")
