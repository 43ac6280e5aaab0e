"""A plain-Python model of the job semantics, for checking the Spark jobs on small tables.

It reads whole Parquet files with pyarrow and walks records one by one in
arrival order, the way a single-threaded stream processor would. It is only
meant for the small test tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow.parquet as pq

DAY_MS = 86_400_000
GRACE_MS = 300_000
MAX_MS = 253_402_300_799_999
MS_TEXT = re.compile(r"[+-]?[0-9]+")

CLASSES = {
    "string": {"STRING"},
    "long": {"BIGINT"},
    "int": {"BIGINT"},
    "boolean": {"BOOLEAN"},
    "record": {"OBJECT"},
}


def read(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def ms(ts) -> int:
    """Epoch ms of a timezone-aware datetime, truncating microseconds."""
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def vclass(v) -> str:
    if v is None:
        return "VOID"
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, int):
        return "BIGINT" if -(2**63) <= v < 2**63 else "DECIMAL"
    if isinstance(v, float):
        return "DOUBLE"
    if isinstance(v, str):
        return "STRING"
    if isinstance(v, dict):
        return "OBJECT"
    if isinstance(v, list):
        return "ARRAY"
    return "OTHER"


@dataclass
class Schema:
    sid: int
    fields: list[dict]

    def field(self, name):
        for f in self.fields:
            if f["name"] == name:
                return f
        return None

    def time_from_field(self) -> bool:
        f = self.field("eventDate")
        return f is not None and f["type"] == "string"


def registry(base: str):
    rows = read(base, "schema_versions")
    schemas, subjects = {}, defaultdict(dict)
    for r in rows:
        schemas[r["schema_id"]] = Schema(r["schema_id"], json.loads(r["schema"])["fields"])
        subjects[r["subject"]][r["version"]] = r["schema_id"]
    return schemas, subjects


def _loads_strict(text: str):
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    return json.loads(text, object_pairs_hook=no_dupes)


def conform(body: bytes | None, schema: Schema):
    """(reason, values) where reason is None, malformed, missing, null or wrong_type."""
    try:
        doc = _loads_strict(body.decode("utf-8"))
    except Exception:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    values = {}
    for f in schema.fields:
        t = f["type"]
        branches = t if isinstance(t, list) else [t]
        names = [b if isinstance(b, str) else b.get("type") for b in branches]
        if f["name"] not in doc:
            if "default" not in f:
                return "missing", None
            values[f["name"]] = f["default"]
            continue
        v = doc[f["name"]]
        if v is None:
            if "null" not in names:
                return "null", None
            values[f["name"]] = None
            continue
        ok = any(vclass(v) in CLASSES.get(n, set()) for n in names if n != "null")
        if not ok:
            return "wrong_type", None
        values[f["name"]] = v
    return None, values


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return str(v)


def decode(records, schemas, subjects):
    """Yield (record, reason, values, schema_id) for each record."""
    for r in records:
        v = r["value"]
        if v is None:
            yield r, "null_value", None, None
            continue
        if len(v) < 5 or v[0] != 0:
            yield r, "bad_header", None, None
            continue
        sid = int.from_bytes(v[1:5], "big", signed=True)
        if sid not in subjects.get(r["topic"] + "-value", {}).values():
            yield r, "unknown_schema", None, sid
            continue
        reason, values = conform(v[5:], schemas[sid])
        if reason == "malformed":
            yield r, "malformed_json", None, sid
        elif reason is not None:
            yield r, "nonconforming", None, sid
        else:
            yield r, None, values, sid


def distinct(records):
    seen, out = set(), []
    for r in records:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def auth_events(base: str):
    """All distinct auth records decoded, with event_ms; sorted by arrival."""
    schemas, subjects = registry(base)
    recs = sorted(distinct(read(base, "auth_records")), key=lambda r: (r["arrival"], r["topic"], r["offset"]))
    out = []
    for r, reason, values, sid in decode(recs, schemas, subjects):
        e = {"rec": r, "reason": reason, "sid": sid, "values": values, "event_ms": None}
        if reason is None:
            if schemas[sid].time_from_field():
                t = text(values.get("eventDate"))
                if t is not None and MS_TEXT.fullmatch(t) and 0 <= int(t) <= MAX_MS:
                    e["event_ms"] = int(t)
                else:
                    e["reason"] = "bad_event_date"
            else:
                e["event_ms"] = ms(r["timestamp"])
        out.append(e)
    return out


def lateness(events, grace_ms=GRACE_MS, size_ms=DAY_MS):
    """Mark valid events late or accepted walking arrival order; also return clock values."""
    valid = [e for e in events if e["reason"] is None]
    by_arrival = defaultdict(list)
    for e in valid:
        by_arrival[e["rec"]["arrival"]].append(e)
    clock = None
    for a in sorted(by_arrival):
        group = by_arrival[a]
        for e in group:
            clock = e["event_ms"] if clock is None else max(clock, e["event_ms"])
        for e in group:
            e["clock"] = clock
            w = e["event_ms"] - e["event_ms"] % size_ms
            e["window_ms"] = w
            e["late"] = w + size_ms + grace_ms <= clock
    return valid


def current_counts(valid):
    counts = defaultdict(int)
    for e in valid:
        if not e["late"]:
            counts[(e["values"]["tenantId"], e["window_ms"])] += 1
    return counts


def user_versions(base: str):
    """Usable user versions (deletions and decodable values), distinct, keyed."""
    schemas, subjects = registry(base)
    recs = distinct(read(base, "user_records"))
    out = []
    for r, reason, values, sid in decode(recs, schemas, subjects):
        if r["key"] is None:
            continue
        if reason == "null_value":
            out.append({"rec": r, "key": r["key"], "deleted": True, "values": None, "ts": ms(r["timestamp"])})
        elif reason is None:
            out.append({"rec": r, "key": r["key"], "deleted": False, "values": values, "ts": ms(r["timestamp"])})
    return out


def as_of_user(versions, user_id: str, event_ms: int):
    """The latest version of ``user_id`` at or before ``event_ms`` in (timestamp, offset) order."""
    best = None
    for v in versions:
        if v["key"].decode("utf-8", "replace") != user_id or v["ts"] > event_ms:
            continue
        if best is None or (v["ts"], v["rec"]["offset"]) > (best["ts"], best["rec"]["offset"]):
            best = v
    return best
