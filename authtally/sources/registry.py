"""The schema registry: subjects, versions and the Avro record schemas they hold.

Writers look up the newest version of a subject; readers resolve the schema id
carried in each wire value. The registry is an export of a few rows per subject,
so each job resolves its own subjects once on the driver and turns
each schema into column expressions. Event rows never leave the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.sources.tables import schema_versions

#: Subject of a topic's values, as the serializer names it.
VALUE_SUBJECT_SUFFIX = "-value"


def value_subject(topic: str) -> str:
    return f"{topic}{VALUE_SUBJECT_SUFFIX}"


#: The subjects whose schemas jobs use. However many others a registry holds, they stay where they are.
JOB_SUBJECTS = tuple(value_subject(t) for t in ("ldap_auth_topic", "kerberos_auth_topic", "user-topic", "audited-user"))


@dataclass(frozen=True)
class FieldSpec:
    """One top-level field of an Avro record schema.

    ``types`` lists the branch types: one entry for a plain type, several for
    a union. Record and array branches are kept by their Avro type name.
    """

    name: str
    types: tuple[str, ...]
    has_default: bool = False
    default: object = None
    children: tuple["FieldSpec", ...] = ()

    @property
    def is_union(self) -> bool:
        return len(self.types) > 1

    @property
    def nullable(self) -> bool:
        return "null" in self.types

    @property
    def plain_type(self) -> str | None:
        """The type when the field is not a union, else None."""
        return None if self.is_union else self.types[0]


@dataclass(frozen=True)
class RecordSchema:
    schema_id: int
    name: str
    fields: tuple[FieldSpec, ...]
    text: str = field(repr=False, default="")

    def field(self, name: str) -> FieldSpec | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    def time_source(self, time_field: str = "eventDate") -> str:
        """Where event time comes from: the field if typed plain string, else the record timestamp."""
        f = self.field(time_field)
        if f is not None and f.plain_type == "string":
            return time_field
        return "timestamp"


def _type_name(t) -> str:
    if isinstance(t, str):
        return t
    if isinstance(t, dict):
        return t.get("type", "record")
    return "union"


def _parse_field(spec: dict) -> FieldSpec:
    t = spec["type"]
    branches = t if isinstance(t, list) else [t]
    children: tuple[FieldSpec, ...] = ()
    for b in branches:
        if isinstance(b, dict) and b.get("type") == "record":
            children = tuple(_parse_field(c) for c in b.get("fields", []))
    return FieldSpec(
        name=spec["name"],
        types=tuple(_type_name(b) for b in branches),
        has_default="default" in spec,
        default=spec.get("default"),
        children=children,
    )


def parse_avro_record(schema_id: int, text: str) -> RecordSchema:
    """Parse an Avro record schema given as JSON text."""
    doc = json.loads(text)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError(f"schema {schema_id} is not an Avro record schema")
    return RecordSchema(
        schema_id=int(schema_id),
        name=doc.get("name", ""),
        fields=tuple(_parse_field(f) for f in doc.get("fields", [])),
        text=text,
    )


@dataclass(frozen=True)
class Registry:
    """Resolved registry: schemas by id and registered ids by subject."""

    schemas: dict[int, RecordSchema]
    subjects: dict[str, dict[int, int]]  # subject -> {version: schema_id}

    def ids_of(self, subject: str) -> tuple[int, ...]:
        return tuple(sorted(set(self.subjects.get(subject, {}).values())))

    def latest(self, subject: str) -> RecordSchema:
        versions = self.subjects.get(subject)
        if not versions:
            raise KeyError(f"no schema registered under {subject!r}")
        return self.schemas[versions[max(versions)]]

    def latest_id(self, subject: str) -> int:
        return self.latest(subject).schema_id


def latest_schemas(versions: DataFrame) -> DataFrame:
    """Newest version of each subject, by version number (not time or id)."""
    newest = versions.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema"), "version").alias("v")
    )
    return newest.select("subject", "v.version", "v.schema_id", "v.schema")


def resolve_registry(versions: DataFrame) -> Registry:
    """Bring the versions of a job's subjects to the driver and parse their schemas."""
    rows = versions.select("subject", "version", "schema_id", "schema").dropDuplicates(["subject", "version"]).collect()
    schemas: dict[int, RecordSchema] = {}
    subjects: dict[str, dict[int, int]] = {}
    for r in rows:
        sid = int(r["schema_id"])
        if sid not in schemas:
            schemas[sid] = parse_avro_record(sid, r["schema"])
        subjects.setdefault(r["subject"], {})[int(r["version"])] = sid
    return Registry(schemas=schemas, subjects=subjects)


def load_registry(spark: SparkSession, base: str) -> Registry:
    """The registry below ``base`` as it is now, cut to the subjects that jobs read and write.

    Each job resolves it once, so it sees every schema registered before it starts.
    """
    return resolve_registry(schema_versions(spark, base).where(F.col("subject").isin(*JOB_SUBJECTS)))
