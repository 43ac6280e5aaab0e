"""Topic values with Avro bodies: written from decoded fields, and read back into them.

Both directions are projections of built-in functions, like the decoder of JSON bodies. Where an
installation has no Avro data source, topics can still be read and written in this form.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from authtally.functions import avro, wire
from authtally.operators.decode import BAD_HEADER, NULL_VALUE, UNKNOWN_SCHEMA, registered_sql
from authtally.sources.registry import RecordSchema, Registry, value_subject

MALFORMED_AVRO = "malformed_avro"


def schemas_of(registry: Registry, topics: Sequence[str]) -> dict[int, RecordSchema]:
    return {i: registry.schemas[i] for topic in topics for i in registry.ids_of(value_subject(topic))}


def with_avro_body(decoded: DataFrame, schemas: Mapping[int, RecordSchema], texts: Mapping[str, str], output: str = "avro_body") -> DataFrame:
    """Add each row's fields in binary under the schema that ``schema_id`` names.

    ``texts`` gives the column that holds each field as text, defaults filled in.
    """
    encoded: dict[tuple[str, avro.Layout], str] = {}
    bodies = []
    for schema_id, schema in sorted(schemas.items()):
        parts = [encoded.setdefault((f.name, avro.layout(f)), f"_avro{len(encoded)}") for f in schema.fields]
        bodies.append(f"WHEN {schema_id} THEN concat({', '.join(["X''", *parts])})")
    staged = decoded.selectExpr("*", *(f"{avro.encode_sql(texts[name], how)} AS {column}" for (name, how), column in encoded.items()))
    body = f"CASE schema_id {' '.join(bodies)} END" if bodies else "CAST(NULL AS BINARY)"
    return staged.selectExpr("*", f"{body} AS {output}").drop(*encoded.values())


def decode_avro_values(records: DataFrame, registry: Registry, outputs: Sequence[tuple[str, str]], topics: Sequence[str]) -> DataFrame:
    """Add ``schema_id``, ``reason`` and the ``outputs`` text columns to records with Avro bodies.

    The counterpart of :func:`authtally.operators.decode.decode_values`, so what reads decoded JSON bodies can
    read these. A body that ends early, or goes on after its last field, is ``malformed_avro``.
    """
    schemas = schemas_of(registry, topics)
    staged = records.selectExpr("*", f"{wire.has_header_sql('value')} AS _hdr")
    staged = staged.selectExpr("*", f"CASE WHEN _hdr THEN {wire.schema_id_sql('value')} END AS schema_id")
    staged = staged.selectExpr("*", f"{registered_sql(registry, 'topic', 'schema_id', topics)} AS _registered")
    # _at0 is where the first field begins, counted from 0; it turns null once a field cannot be read.
    staged = staged.selectExpr("*", "CASE WHEN _registered THEN hex(value) END AS _hex", f"CASE WHEN _registered THEN {wire.HEADER_BYTES}L END AS _at0")
    steps = max((len(s.fields) for s in schemas.values()), default=0)
    for k in range(steps):
        def ids(test: Callable[[avro.Layout], bool]) -> str:
            found = [i for i, s in schemas.items() if k < len(s.fields) and test(avro.layout(s.fields[k]))]
            return f"schema_id IN ({', '.join(map(str, found))})" if found else "false"

        branch = f"substring(_hex, CAST(2 * _at{k} + 1 AS INT), 2)"
        staged = staged.selectExpr(
            "*",
            f"CASE WHEN {ids(lambda h: h.null_branch == 0)} THEN if({branch} IN ('00', '02'), {branch} = '00', NULL) "
            f"WHEN {ids(lambda h: h.null_branch == 1)} THEN if({branch} IN ('00', '02'), {branch} = '02', NULL) ELSE false END AS _null{k}",
            f"_at{k} + if({ids(lambda h: h.null_branch is not None)}, 1, 0) AS _from{k}",
        )
        staged = staged.selectExpr(
            "*",
            f"CASE WHEN {ids(lambda h: h.kind != 'boolean')} AND NOT _null{k} "
            f"THEN regexp_extract(substring(_hex, CAST(2 * _from{k} + 1 AS INT), {2 * avro.LONG_BYTES}), '{avro.VARINT_HEX}', 0) END AS _varint{k}",
        )
        staged = staged.selectExpr("*", f"{avro.number_sql(f'_varint{k}')} AS _number{k}", f"_from{k} + length(_varint{k}) DIV 2 AS _then{k}")
        fits = f"_number{k} BETWEEN 0 AND octet_length(value) - _then{k}"
        text, number, flag = (ids(lambda h, kinds=kinds: h.kind in kinds) for kinds in (("string",), avro.NUMBERS, ("boolean",)))
        flag_byte = f"substring(_hex, CAST(2 * _from{k} + 1 AS INT), 2)"
        staged = staged.selectExpr(
            "*",
            f"CASE WHEN _null{k} THEN NULL "
            f"WHEN {text} AND {fits} THEN try_validate_utf8(CAST(substring(value, CAST(_then{k} + 1 AS INT), CAST(_number{k} AS INT)) AS STRING)) "
            f"WHEN {number} THEN CAST(_number{k} AS STRING) "
            f"WHEN {flag} THEN CASE {flag_byte} WHEN '01' THEN 'true' WHEN '00' THEN 'false' END END AS _text{k}",
        )
        staged = staged.selectExpr(
            "*",
            f"CASE WHEN NOT ({text} OR {number} OR {flag}) THEN _at{k} WHEN _null{k} THEN _from{k} WHEN _text{k} IS NULL THEN NULL "
            f"WHEN {text} THEN _then{k} + _number{k} WHEN {number} THEN _then{k} ELSE _from{k} + 1 END AS _at{k + 1}",
        )
    whole = f"coalesce(_at{steps} = octet_length(value), false)"
    reason = (
        f"CASE WHEN value IS NULL THEN '{NULL_VALUE}' WHEN NOT _hdr THEN '{BAD_HEADER}' "
        f"WHEN NOT _registered THEN '{UNKNOWN_SCHEMA}' WHEN NOT {whole} THEN '{MALFORMED_AVRO}' END"
    )

    def text_of(name: str) -> str:
        places = {i: k for i, s in schemas.items() for k, f in enumerate(s.fields) if f.name == name}
        whens = " ".join(f"WHEN {i} THEN _text{k}" for i, k in places.items())
        return f"CASE WHEN {whole} THEN CASE schema_id {whens} END END" if whens else "CAST(NULL AS STRING)"

    # As for JSON bodies, a one-row generator keeps filters on the decoded columns above all of this.
    fields = "".join(f", '{column}', {text_of(name)}" for column, name in outputs)
    return staged.selectExpr(*(f"`{c}`" for c in records.columns), "schema_id", f"inline(array(named_struct('reason', {reason}{fields})))")
