"""Decoding jobs checked against the plain-Python model."""

import pytest

from authtally.plans import decoding
from tests import model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(base):
    return model.auth_events(base)


def test_reject_quarantine_reasons(spark, base, events):
    got = {r["arrival"]: r["reason"] for r in decoding.reject_quarantine(spark, base).collect()}
    want = {e["rec"]["arrival"]: e["reason"] for e in events if e["reason"] is not None}
    assert got == want


def test_decode_auth_records_fields(spark, base, events):
    rows = {r["arrival"]: r for r in decoding.decode_auth_records(spark, base).collect()}
    want = [e for e in events if e["reason"] in (None, "bad_event_date")]
    assert set(rows) == {e["rec"]["arrival"] for e in want}
    for e in want:
        r = rows[e["rec"]["arrival"]]
        v = e["values"]
        assert r["schema_id"] == e["sid"]
        assert r["id"] == model.text(v["id"])
        assert r["event_date"] == model.text(v["eventDate"])
        assert r["tenant_id"] == v["tenantId"]
        assert r["status"] == v["status"]
        assert r["client_ip"] == v.get("clientIp")


def test_extract_event_time(spark, base, events):
    rows = {r["arrival"]: r for r in decoding.extract_event_time(spark, base).collect()}
    for e in events:
        if e["reason"] not in (None, "bad_event_date"):
            continue
        r = rows[e["rec"]["arrival"]]
        assert r["rejected"] == (e["reason"] == "bad_event_date")
        if e["event_ms"] is not None:
            assert model.ms(r["event_time"]) == e["event_ms"]


def test_schema_version_mix_totals(spark, base, events):
    rows = decoding.schema_version_mix(spark, base).collect()
    assert sum(r["records"] for r in rows) == len(events)
    assert sum(r["valid"] for r in rows) == sum(e["reason"] in (None, "bad_event_date") for e in events)


def test_latest_schemas_picks_highest_version(spark, sf001):
    rows = {r["subject"]: r["version"] for r in decoding.latest_schemas(spark, sf001).collect()}
    _, subjects = model.registry(sf001)
    assert rows == {s: max(v) for s, v in subjects.items()}


def test_render_then_encode_round_trip(spark, sf001):
    import json

    rendered = {r["arrival"]: r["json"] for r in decoding.render_records_json(spark, sf001).collect()}
    nulls = sum(e["reason"] == "null_value" for e in model.auth_events(sf001))
    assert sum(v == decoding.EMPTY_RECORD_TEXT for v in rendered.values()) == nulls
    encoded = decoding.encode_auth_records(spark, sf001).collect()
    schemas, _ = model.registry(sf001)
    for r in encoded:
        value = bytes(r["value"])
        assert value[0] == 0 and int.from_bytes(value[1:5], "big") == 41
        reason, values = model.conform(value[5:], schemas[41])
        assert reason is None
        assert json.loads(rendered[r["arrival"]]) == values


def test_conform_event_json_reasons(spark, odd):
    rows = decoding.conform_event_json(spark, odd).collect()
    reasons = {r["reject_reason"] for r in rows}
    assert None in reasons and "malformed" in reasons
    assert reasons <= {None, "malformed", "missing", "null", "wrong_type"}


def test_replay_from_offsets_default_positions(spark, base):
    rows = decoding.replay_from_offsets(spark, base).collect()
    recs = model.distinct(model.read(base, "auth_records"))
    arrivals = sorted({r["arrival"] for r in recs})
    median = arrivals[(len(arrivals) + 1) // 2 - 1]
    committed = {}
    for r in recs:
        if r["arrival"] <= median:
            committed[r["topic"]] = max(committed.get(r["topic"], -1), r["offset"])
    want = {r["arrival"] for r in recs if r["topic"] not in committed or r["offset"] > committed[r["topic"]]}
    assert sorted(r["arrival"] for r in rows) == sorted(
        r["arrival"] for r in recs if r["topic"] not in committed or r["offset"] > committed[r["topic"]]
    )
    assert want


def test_replay_from_given_offsets(spark, sf001):
    from authtally.sources.topics import offsets_from_mapping

    committed = offsets_from_mapping(spark, {("ldap_auth_topic", 0): 100})
    rows = decoding.replay_from_offsets(spark, sf001, committed=committed).collect()
    recs = model.distinct(model.read(sf001, "auth_records"))
    want = sorted(r["arrival"] for r in recs if r["topic"] != "ldap_auth_topic" or r["offset"] > 100)
    assert sorted(r["arrival"] for r in rows) == want
