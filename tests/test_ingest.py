"""Ingest jobs: routing by auth method, rejects, stamping and conformed wire values."""

from authtally.plans import ingest
from tests import model


def test_route_requests_by_auth(spark, odd):
    rows = ingest.route_requests_by_auth(spark, odd).collect()
    reqs = {r["request_id"]: r for r in model.read(odd, "ingest_requests")}
    for r in rows:
        ldap = reqs[r["request_id"]]["auth"] == "ldap"
        assert r["topic"] == ("ldap_auth_topic" if ldap else "kerberos_auth_topic")
        assert r["subject"] == r["topic"] + "-value"
    assert len(rows) == len(reqs)


def test_ingest_rejects(spark, odd):
    got = {r["request_id"]: r["reason"] for r in ingest.ingest_rejects(spark, odd).collect()}
    want = {}
    for r in model.read(odd, "ingest_requests"):
        if r["tenant"] is None:
            want[r["request_id"]] = "null_tenant"
        elif r["tenant"] == "":
            want[r["request_id"]] = "empty_tenant"
    assert got == want


def test_ingest_auth_requests_conform_and_unique_ids(spark, odd):
    rows = ingest.ingest_auth_requests(spark, odd).collect()
    reqs = {r["request_id"]: r for r in model.read(odd, "ingest_requests")}
    accepted = {k for k, r in reqs.items() if r["tenant"]}
    assert {r["request_id"] for r in rows} == accepted
    assert len({r["event_id"] for r in rows}) == len(rows)
    _, subjects = model.registry(odd)
    for r in rows:
        req = reqs[r["request_id"]]
        assert r["tenant_id"] == req["tenant"]
        assert r["event_date"] == str(model.ms(req["received_at"]))
        assert r["schema_id"] == subjects[r["topic"] + "-value"][max(subjects[r["topic"] + "-value"])]
        assert r["status"] == "Success" and r["event_type"] == "Auth-Event"


def test_nest_audited_users(spark, odd):
    rows = ingest.nest_audited_users(spark, odd).collect()
    src = {r["id"]: r for r in model.read(odd, "user_audits")}
    for r in rows:
        s = src[r["id"]]
        assert r["username"] == s["username"] and r["username"] is not None
        assert r["audit"]["userId"] == s["audit_user_id"] and s["audit_user_id"] is not None
        assert r["audit"]["ipAddress"] == s["ip_address"]
        assert r["audit"]["requestId"] == s["request_id"] and s["request_id"] is not None


def test_ingest_writes_one_folder_per_topic(spark, odd):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "run")
    rows = ingest.ingest_auth_requests(spark, odd, out_path=out).collect()
    folders = sorted(d for d in os.listdir(os.path.join(out, "topics")) if d.startswith("topic="))
    assert folders == sorted({f"topic={r['topic']}" for r in rows})
    written = spark.read.parquet(os.path.join(out, "topics")).collect()
    for w in written:
        value = bytes(w["value"])
        assert value[0] == 0 and len(value) > 5
        assert bytes(w["key"]).decode() == __import__("json").loads(value[5:])["id"]


def test_events_that_the_newest_schema_rejects_are_not_published(spark, odd, tmp_path):
    import json
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    versions = pq.read_table(f"{odd}/schema_versions.parquet")
    newest = max((r for r in versions.to_pylist() if r["subject"] == "ldap_auth_topic-value"), key=lambda r: r["version"])
    text = next(k for k, v in newest.items() if isinstance(v, str) and v.lstrip().startswith("{"))
    schema = json.loads(newest[text])
    schema["fields"].append({"name": "realm", "type": "string"})
    later = newest | {"version": newest["version"] + 1, "schema_id": 9_999, text: json.dumps(schema)}
    pq.write_table(pa.concat_tables([versions, pa.Table.from_pylist([later], versions.schema)]), tmp_path / "schema_versions.parquet")
    shutil.copy(f"{odd}/ingest_requests.parquet", tmp_path)
    out = str(tmp_path / "out")
    published = ingest.ingest_auth_requests(spark, str(tmp_path), out).collect()
    assert published and {r["topic"] for r in published} == {"kerberos_auth_topic"}
    rejects = {r["request_id"]: r["reason"] for r in spark.read.parquet(f"{out}/rejects").collect()}
    ldap = {r["request_id"] for r in model.read(odd, "ingest_requests") if r["tenant"] and r["auth"] == "ldap"}
    assert ldap and {rejects[i] for i in ldap} == {"nonconforming"}
