"""JSON bodies written anew from decoded fields, each with the type that its schema gives it."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from authtally.functions.conform import field_names, sql_str
from authtally.sources.registry import FieldSpec, RecordSchema, Registry, value_subject


class Members:
    """Columns that hold every field of the ``topics``' schemas as JSON text.

    ``outputs`` is what the decoder has to add. A column is null where a body
    lacks the field; its schema's default then applies.
    """

    def __init__(self, registry: Registry, topics: Iterable[str]):
        ids = {i for topic in topics for i in registry.ids_of(value_subject(topic))}
        self.schemas = {i: registry.schemas[i] for i in sorted(ids)}
        self.outputs = [(f"json_{i}", name) for i, name in enumerate(field_names(self.schemas))]
        self.columns = {name: column for column, name in self.outputs}

    def filled(self, name: str) -> str:
        """SQL: the field as JSON text, with the default of the row's own schema where the body lacks it."""
        defaults = " ".join(
            f"WHEN {i} THEN {_default(schema.field(name))}"
            for i, schema in self.schemas.items()
            if schema.field(name) is not None and schema.field(name).has_default
        )
        column = self.columns.get(name, "CAST(NULL AS STRING)")
        return f"coalesce({column}, CASE schema_id {defaults} END)" if defaults else column

    def own_body(self) -> str:
        """SQL: the body under the row's own schema, every declared field included."""
        bodies = " ".join(f"WHEN {i} THEN {body_sql(s, {f.name: self.filled(f.name) for f in s.fields})}" for i, s in self.schemas.items())
        return f"CASE schema_id {bodies} END" if bodies else "CAST(NULL AS STRING)"


def _default(field: FieldSpec) -> str:
    return sql_str(json.dumps(field.default, ensure_ascii=False))


def body_sql(schema: RecordSchema, values: Mapping[str, str]) -> str:
    """SQL: a JSON object of ``schema``'s fields in order, from SQL for each one's JSON text; null leaves a field out."""
    members = [f"concat({sql_str(json.dumps(f.name, ensure_ascii=False) + ':')}, {values[f.name]})" for f in schema.fields if f.name in values]
    return f"concat('{{', concat_ws(',', {', '.join(members) or 'array()'}), '}}')"


def with_defaults(schema: RecordSchema, values: Mapping[str, str]) -> dict[str, str]:
    """``values`` with the defaults of ``schema`` for fields that are missing or null."""
    out = {}
    for f in schema.fields:
        value = values.get(f.name, "CAST(NULL AS STRING)")
        out[f.name] = f"coalesce({value}, {_default(f)})" if f.has_default else value
    return out
