"""Avro bodies against a plain writer, and topics that hold them read back."""

import json

import pytest

from authtally.functions import avro
from authtally.operators.avro_bodies import decode_avro_values, with_avro_body
from authtally.sources.registry import Registry, parse_avro_record


def varint(n: int) -> bytes:
    n, out = (n << 1 if n >= 0 else (-n << 1) - 1), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def binary(value, kind) -> bytes:
    if isinstance(kind, list):
        at = kind.index("null") if value is None else next(i for i, k in enumerate(kind) if k != "null")
        return varint(at) + (b"" if value is None else binary(value, kind[at]))
    if kind == "string":
        return varint(len(value.encode())) + value.encode()
    return bytes([value]) if kind == "boolean" else varint(value)


def body(values: dict, fields: list[dict]) -> bytes:
    return b"".join(binary(values[f["name"]], f["type"]) for f in fields)


SCHEMA = [
    {"name": "a", "type": "string"},
    {"name": "n", "type": "long"},
    {"name": "flag", "type": ["boolean", "null"]},
    {"name": "m", "type": ["null", "long"]},
    {"name": "z", "type": ["string", "null"]},
]
ROWS = [
    {"a": "", "n": 0, "flag": None, "m": None, "z": None},
    {"a": "é" * 40, "n": -1, "flag": True, "m": 2**63 - 1, "z": ""},
    {"a": "x" * 63, "n": -(2**63), "flag": False, "m": -64, "z": "x" * 64},
    {"a": "语" * 9000, "n": 64, "flag": None, "m": 8192, "z": "\0\n"},
    {"a": "x" * 1_100_000, "n": 2**35, "flag": True, "m": 63, "z": "end"},
]


def test_numbers_and_texts_of_every_length(spark):
    schema = parse_avro_record(7, json.dumps({"type": "record", "name": "Made", "fields": SCHEMA}))
    registry = Registry({7: schema}, {"t-value": {1: 7}})
    names = [f["name"] for f in SCHEMA]
    texts = [[None if v is None else str(v).lower() if isinstance(v, bool) else str(v) for v in row.values()] for row in ROWS]
    rows = spark.createDataFrame([(i, 7, *t) for i, t in enumerate(texts)], "i int, schema_id int, " + ", ".join(f"`{n}` string" for n in names))
    made = {r["i"]: bytes(r["avro_body"]) for r in with_avro_body(rows, {7: schema}, {n: n for n in names}).collect()}
    assert made == {i: body(row, SCHEMA) for i, row in enumerate(ROWS)}

    header = b"\0\0\0\0\7"
    whole = [(i, "t", header + b) for i, b in made.items()]
    # Bodies cut short, with a byte too many, with a length beyond the end and with an unknown branch.
    broken = [header, header + made[1][:-1], header + made[2] + b"\0", header + b"\xfe\xff\xff\xff\xff\xff\xff\xff\xff\x01", header + made[0][:-1] + b"\x06"]
    values = spark.createDataFrame(whole + [(100 + i, "t", b) for i, b in enumerate(broken)] + [(200, "t", None), (201, "t", b"\0"), (202, "u", header)], "i int, topic string, value binary")
    read = {r["i"]: r for r in decode_avro_values(values, registry, [(n, n) for n in names], ["t"]).collect()}
    for i, text in enumerate(texts):
        assert read[i]["reason"] is None and [read[i][n] for n in names] == text
    assert all(read[100 + i]["reason"] == "malformed_avro" and read[100 + i]["a"] is None for i in range(len(broken)))
    assert [read[i]["reason"] for i in (200, 201, 202)] == ["null_value", "bad_header", "unknown_schema"]


def test_other_types_are_refused():
    schema = parse_avro_record(7, json.dumps({"type": "record", "name": "Made", "fields": [{"name": "x", "type": "double"}]}))
    with pytest.raises(ValueError, match="double"):
        avro.layout(schema.fields[0])
