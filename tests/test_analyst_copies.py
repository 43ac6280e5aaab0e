"""Pseudonymized copies and undeclared members, against plain loops over the odd tables."""

import hashlib
import hmac
import json
from collections import defaultdict

from authtally.plans import decoding
from tests import model

#: Made up for this test.
SECRET = "not a real secret"


def hidden(user, secret=SECRET):
    return None if user is None else hmac.new(secret.encode(), user if isinstance(user, bytes) else user.encode(), hashlib.sha256).hexdigest()


def json_type(value):
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return names.get(type(value), "number")


def test_undeclared_fields(spark, odd):
    schemas, subjects = model.registry(odd)
    found = defaultdict(list)
    for r in model.distinct(model.read(odd, "auth_records") + model.read(odd, "user_records")):
        value = r["value"] or b""
        sid = int.from_bytes(value[1:5], "big", signed=True)
        if len(value) < 5 or value[0] or sid not in subjects.get(r["topic"] + "-value", {}).values():
            continue
        try:
            body = model._loads_strict(value[5:].decode())
        except ValueError:
            continue
        for name, member in body.items() if isinstance(body, dict) else ():
            if schemas[sid].field(name) is None:
                found[r["topic"], sid, name, json_type(member)].append(model.ms(r["timestamp"]))
    got = {tuple(r)[:4]: (r["records"], model.ms(r["first_sent"]), model.ms(r["last_sent"])) for r in decoding.undeclared_fields(spark, odd).collect()}
    assert found and got == {k: (len(t), min(t), max(t)) for k, t in found.items()}


def test_undeclared_types_and_copies(spark, tmp_path):
    # Records and schema are made up for this test.
    schema = json.dumps({"type": "record", "name": "T", "fields": [{"name": "id", "type": "string"}]})
    spark.createDataFrame([("user-topic-value", 1, 7, "AVRO", schema)], "subject string, version int, schema_id int, schema_type string, schema string").selectExpr(
        "*", "timestamp'2025-01-01' as registered_at").write.parquet(str(tmp_path / "schema_versions.parquet"))
    head = b"\x00\x00\x00\x00\x07"
    bodies = [b'{"id":1,"Id":"a","n":1.5,"o":{"x":1},"l":[],"b":true,"z":null}', b'{"n":2}', b'{"n":3', b"[1]", b'{"n":4} {}']
    rows = [("user-topic", 0, i, head + b) for i, b in enumerate(bodies)] + [("user-topic", 0, 1, head + bodies[1]), ("user-topic", 0, 9, None)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").selectExpr("*", "timestamp'2025-01-01' as timestamp", "cast('k' as binary) as key")
    records.write.parquet(str(tmp_path / "user_records.parquet"))
    records.limit(0).selectExpr("0L as arrival", "*").write.parquet(str(tmp_path / "auth_records.parquet"))
    got = {(r["field"], r["json_type"]): r["records"] for r in decoding.undeclared_fields(spark, str(tmp_path)).collect()}
    assert got == {("Id", "string"): 1, ("n", "number"): 2, ("o", "object"): 1, ("l", "array"): 1, ("b", "boolean"): 1, ("z", "null"): 1}
