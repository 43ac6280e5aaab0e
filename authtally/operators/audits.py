"""Audited-user records: flat audit rows nested into the audited-user schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtally.sources.registry import FieldSpec, RecordSchema

#: Where each schema field path takes its value from in the flat rows.
AUDIT_SOURCES: Mapping[str, str] = {
    "id": "id",
    "username": "username",
    "audit.userId": "audit_user_id",
    "audit.ipAddress": "ip_address",
    "audit.requestId": "request_id",
}


def _leaves(fields: tuple[FieldSpec, ...], prefix: str = ""):
    for f in fields:
        path = f"{prefix}{f.name}"
        if f.children:
            yield from _leaves(f.children, path + ".")
        else:
            yield path, f


def nest_reason(schema: RecordSchema, sources: Mapping[str, str] = AUDIT_SOURCES) -> Column:
    """First leaf (in schema order) that a row cannot fill: ``null:<path>`` or ``unmapped:<path>``."""
    reason = None
    for path, spec in _leaves(schema.fields):
        src = sources.get(path)
        if src is None:
            cond, why = F.lit(not spec.has_default), f"unmapped:{path}"
        else:
            cond, why = F.col(src).isNull() & F.lit(not spec.nullable), f"null:{path}"
        reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
    return reason if reason is not None else F.lit(None).cast("string")


def nest(df: DataFrame, schema: RecordSchema, sources: Mapping[str, str] = AUDIT_SOURCES) -> DataFrame:
    """Add ``reason`` and build the nested record columns (values copied as they are)."""

    def build(fields, prefix=""):
        cols = []
        for f in fields:
            path = f"{prefix}{f.name}"
            if f.children:
                cols.append(F.struct(*build(f.children, path + ".")).alias(f.name))
            else:
                src = sources.get(path)
                cols.append((F.col(src) if src else F.lit(None)).cast("string").alias(f.name))
        return cols

    return df.select(*build(schema.fields), nest_reason(schema, sources).alias("reason"))
