"""Conformance of JSON bodies to Avro record schemas, as SQL expressions.

A body conforms when it is a JSON object whose fields match the schema: a
plain-typed field must be present (or have a default), non-null and of its
type (a JSON number is not a string); a union field may hold any of its
branch types, null included when the union has ``"null"``. Unknown fields are
ignored and absent fields take their default.

The body is parsed once per row into a VARIANT (``try_parse_json``) and each
member is read once, so everything runs JVM-side inside generated code. The
rules of the row's schema are tests of its id against small literal lists,
so the expressions grow with the number of field names rather than with the
number of schema versions.

Expressions are written as SQL text and handed to ``selectExpr``: one call
builds a whole stage of the projection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from authtally.sources.registry import RecordSchema

MALFORMED = "malformed"
MISSING = "missing"
NULL = "null"
WRONG_TYPE = "wrong_type"

#: Variant type classes accepted for each Avro type.
ACCEPTED_CLASSES = {
    "string": ("STRING",),
    "bytes": ("STRING",),
    "enum": ("STRING",),
    "long": ("BIGINT",),
    "int": ("BIGINT",),
    "boolean": ("BOOLEAN",),
    "double": ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL"),
    "float": ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL"),
    "record": ("OBJECT",),
    "map": ("OBJECT",),
    "array": ("ARRAY",),
}


def sql_str(value: str | None) -> str:
    """A SQL string literal (or NULL)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def field_names(schemas: dict[int, RecordSchema]) -> list[str]:
    """Every top-level field name of any schema, in first-seen order."""
    names: list[str] = []
    for sid in sorted(schemas):
        for f in schemas[sid].fields:
            if f.name not in names:
                names.append(f.name)
    return names


def _ids(ids) -> str:
    return ", ".join(str(i) for i in sorted(ids)) or "NULL"


def _in(schema_id: str, ids) -> str:
    return f"coalesce({schema_id} IN ({_ids(ids)}), false)" if ids else "false"


#: SQL: the column ``_all``, made by :func:`parse_sql`, holds one value and nothing after it.
WHOLE_SQL = "coalesce(try_variant_get(_all, '$[1]', 'string') = '~end~', false) AND try_variant_get(_all, '$[2]', 'variant') IS NULL"


def parse_sql(body: str) -> str:
    """SQL: a body parsed as the first item of an array, null if malformed.

    The parser ignores text after a complete value. Inside an array, ahead of a marker, such text is an error.
    """
    return f"try_parse_json(concat('[', {body}, ',\"~end~\"]'))"


def conform_frame(
    df: DataFrame,
    body_col: str,
    schema_id_col: str,
    schemas: dict[int, RecordSchema],
    outputs: Sequence[tuple[str, str]],
    json_outputs: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Add ``_reason``, the ``outputs`` text columns and the ``json_outputs`` to ``df``.

    ``_reason`` is null for bodies that conform, ``malformed`` when the body
    is not a JSON object, else the first failing field's ``missing``,
    ``null`` or ``wrong_type`` in that schema's field order. It is also null
    when the row's schema id is not in ``schemas``; callers check that first.
    Output columns are null unless the body conforms. ``json_outputs`` hold a
    field's value as JSON text, so that it keeps its type; they are null where
    the body lacks the field or the row's schema does not declare it.

    Per-field rules become membership tests of the row's schema id in small
    literal lists, and the first failure is a ``coalesce`` over the schema's
    fields in order, so every expression is plain generated code.
    """
    names = field_names(schemas)
    n = len(names)
    sid = schema_id_col
    staged = df.selectExpr("*", f"{parse_sql(body_col)} AS _all").selectExpr("*", "try_variant_get(_all, '$[0]', 'variant') AS _doc")
    raws = [f"try_variant_get(_doc, '$[\\'{name}\\']', 'variant') AS _raw{i}" for i, name in enumerate(names)]
    staged = staged.selectExpr("*", f"(_doc IS NOT NULL AND {body_col} RLIKE '^\\\\s*[{{]' AND {WHOLE_SQL}) AS _obj", *raws)
    classes = [
        f"CASE WHEN _raw{i} IS NULL THEN NULL ELSE "
        f"regexp_extract(schema_of_variant(_raw{i}), '^[A-Z]+', 0) END AS _cls{i}"
        for i in range(n)
    ]
    staged = staged.selectExpr("*", *classes)

    failures, texts = [], {}
    for i, name in enumerate(names):
        having = {k: s.field(name) for k, s in schemas.items() if s.field(name) is not None}
        with_default = [k for k, f in having.items() if f.has_default]
        nullable = [k for k, f in having.items() if f.nullable]
        by_class: dict[str, list[int]] = {}
        for k, f in having.items():
            for t in f.types:
                for cls in ACCEPTED_CLASSES.get(t, ()):
                    by_class.setdefault(cls, []).append(k)
        type_ok = " ".join(f"WHEN '{cls}' THEN {_in(sid, ks)}" for cls, ks in sorted(by_class.items()))
        type_ok = f"CASE _cls{i} {type_ok} ELSE false END" if by_class else "false"
        failures.append(
            f"CASE WHEN _raw{i} IS NULL THEN (CASE WHEN {_in(sid, with_default)} THEN NULL ELSE '{MISSING}' END) "
            f"WHEN _cls{i} = 'VOID' THEN (CASE WHEN {_in(sid, nullable)} THEN NULL ELSE '{NULL}' END) "
            f"WHEN NOT ({type_ok}) THEN '{WRONG_TYPE}' END AS _fail{i}"
        )
        defaults = {}
        for k, f in having.items():
            if f.has_default and f.default is not None:
                defaults.setdefault(f.default if isinstance(f.default, str) else json.dumps(f.default), []).append(k)
        default_sql = " ".join(f"WHEN {_in(sid, ks)} THEN {sql_str(v)}" for v, ks in defaults.items())
        default_sql = f"CASE {default_sql} END" if defaults else "CAST(NULL AS STRING)"
        texts[name] = (
            f"CASE WHEN NOT {_in(sid, having)} THEN NULL "
            f"WHEN _raw{i} IS NULL THEN {default_sql} "
            f"WHEN _cls{i} = 'VOID' THEN NULL "
            f"WHEN _cls{i} = 'STRING' THEN try_variant_get(_raw{i}, '$', 'string') "
            f"WHEN _cls{i} = 'BIGINT' THEN CAST(try_variant_get(_raw{i}, '$', 'bigint') AS STRING) "
            f"ELSE to_json(_raw{i}) END"
        )
    staged = staged.selectExpr("*", *failures)
    index = {name: i for i, name in enumerate(names)}
    first = " ".join(
        f"WHEN {sid} = {k} THEN coalesce({', '.join(f'_fail{index[f.name]}' for f in s.fields) or 'NULL'}, NULL)"
        for k, s in sorted(schemas.items())
    )
    staged = staged.selectExpr(
        "*",
        f"CASE WHEN NOT {_in(sid, schemas)} THEN NULL WHEN NOT _obj THEN '{MALFORMED}' "
        f"{first} END AS _reason",
    )
    values = []
    for out_name, field_name in outputs:
        text = texts.get(field_name, "NULL")
        values.append(f"CAST(CASE WHEN _reason IS NULL THEN {text} END AS STRING) AS {out_name}")
    for out_name, field_name in json_outputs:
        declared = [k for k, s in schemas.items() if s.field(field_name) is not None]
        text = f"to_json(_raw{index[field_name]})" if field_name in index else "NULL"
        values.append(f"CAST(CASE WHEN _reason IS NULL AND {_in(sid, declared)} THEN {text} END AS STRING) AS {out_name}")
    helpers = ["_all", "_doc", "_obj"] + [f"_{p}{i}" for p in ("raw", "cls", "fail") for i in range(n)]
    return staged.selectExpr("*", *values).drop(*helpers)
