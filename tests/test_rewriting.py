"""Topics written anew: values against the record-by-record model, and the laws that a rewrite keeps."""

import json
import os
import shutil
from authtally.plans import decoding
from authtally.sources.registry import load_registry
from tests import model

FIELDS = ["id", "eventDate", "userId", "tenantId", "eventType", "status", "clientIp"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def base_of(spark, odd, written, folder):
    """A folder of tables whose auth records are those at ``written``."""
    folder.mkdir()
    for name in ("schema_versions", "user_records"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), folder)
    spark.read.parquet(written).write.parquet(str(folder / "auth_records.parquet"))
    return str(folder)


def test_every_declared_field_is_rendered_with_its_type(spark, tmp_path):
    # Records and schema are made up for this test: a field that no other schema has, numbers and a nested record.
    fields = [
        {"name": "id", "type": "string"}, {"name": "tries", "type": "long"}, {"name": "ratio", "type": ["null", "double"], "default": None},
        {"name": "where", "type": {"type": "record", "name": "W", "fields": [{"name": "city", "type": "string"}]}}, {"name": "ok", "type": "boolean", "default": True},
    ]
    schema = json.dumps({"type": "record", "name": "T", "fields": fields})
    spark.createDataFrame(
        [("ldap_auth_topic-value", 1, 7, "AVRO", schema)], "subject string, version int, schema_id int, schema_type string, schema string"
    ).selectExpr("*", "timestamp'2025-01-01' as registered_at").write.parquet(str(tmp_path / "schema_versions.parquet"))
    head = b"\x00\x00\x00\x00\x07"
    bodies = [b'{"id":"a\\"\xc3\xa9","tries":3,"ratio":0.5,"where":{"city":"X"},"ok":false,"other":1}', b'{"id":"b","tries":-1,"where":{"city":""}}', b'{"id":"c"}']
    records = [(i, "ldap_auth_topic", 0, i, None, head + b) for i, b in enumerate(bodies)] + [(9, "ldap_auth_topic", 0, 9, None, None)] * 2
    spark.createDataFrame(records, "arrival bigint, topic string, partition int, offset bigint, key binary, value binary").selectExpr(
        "*", "timestamp'2025-01-01' as timestamp"
    ).write.parquet(str(tmp_path / "auth_records.parquet"))
    got = {r["arrival"]: r["json"] for r in decoding.render_records_json(spark, str(tmp_path)).collect()}
    assert got.pop(9) == "Unable to convert empty record."
    assert {k: json.loads(v) for k, v in got.items()} == {
        0: {"id": 'a"é', "tries": 3, "ratio": 0.5, "where": {"city": "X"}, "ok": False},
        1: {"id": "b", "tries": -1, "ratio": None, "where": {"city": ""}, "ok": True},
    }
