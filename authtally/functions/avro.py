"""Avro's binary encoding of flat records, as SQL expressions.

A record is its fields one after the other, without names or types, so both
directions follow the schema. Numbers are zigzag varints: seven bits per byte,
lowest first, with the high bit set on all bytes but the last. Text is its
length in bytes, then UTF-8. A union is the number of its branch, then the value.
"""

from __future__ import annotations

from dataclasses import dataclass

from authtally.sources.registry import FieldSpec

#: Bytes that a 64-bit varint can take, and those that are enough for a length of text.
LONG_BYTES, LENGTH_BYTES = 10, 5
NUMBERS = ("int", "long")
#: SQL pattern of a varint at the start of hexadecimal text.
VARINT_HEX = "^([89A-F].)*[0-7]."


@dataclass(frozen=True)
class Layout:
    """How a field is laid out: its type, and where a union has ``null`` (None: not a union)."""

    kind: str
    null_branch: int | None = None


def layout(field: FieldSpec) -> Layout:
    """The layout of a text, whole-number or boolean field, or of a union of one of these with null."""
    kinds = [t for t in field.types if t != "null"]
    if len(kinds) != 1 or kinds[0] not in ("string", "boolean", *NUMBERS) or len(field.types) > 2:
        raise ValueError(f"field {field.name!r}: no Avro encoding for type {' | '.join(field.types)}")
    return Layout(kinds[0], field.types.index("null") if field.nullable else None)


def varint_sql(number: str, width: int) -> str:
    """SQL: a number of 0 or more, or any 64 bits, as a varint of at most ``width`` bytes."""
    parts = []
    for i in range(width):
        rest = f"shiftrightunsigned({number}, {7 * i})" if i else number
        more = f"if(shiftrightunsigned({number}, {7 * i + 7}) = 0, 0, 128)" if i + 1 < width else "0"
        part = f"lpad(hex(({rest} & 127) | {more}), 2, '0')"
        parts.append(f"if({rest} = 0, '', {part})" if i else part)
    return f"unhex(concat({', '.join(parts)}))"


def encode_sql(text: str, how: Layout) -> str:
    """SQL: a field's value, given as text, in binary; null where the text does not fit the type."""
    if how.kind == "string":
        value = f"concat({varint_sql(f'(2L * octet_length({text}))', LENGTH_BYTES)}, encode({text}, 'UTF-8'))"
    elif how.kind == "boolean":
        value = f"if({text} = 'true', X'01', X'00')"
    else:
        number = f"try_cast({text} AS BIGINT)"
        value = varint_sql(f"(shiftleft({number}, 1) ^ shiftright({number}, 63))", LONG_BYTES)
    if how.null_branch is None:
        return f"CASE WHEN {text} IS NOT NULL THEN {value} END"
    null, other = ("00", "02") if how.null_branch == 0 else ("02", "00")
    return f"CASE WHEN {text} IS NULL THEN X'{null}' ELSE concat(X'{other}', {value}) END"


def number_sql(varint: str) -> str:
    """SQL: the number that a varint, given as hexadecimal text, stands for; null for empty text."""
    bits = " | ".join(
        f"shiftleft(coalesce(CAST(conv(substring({varint}, {2 * i + 1}, 2), 16, 10) AS BIGINT), 0L) & 127, {7 * i})" for i in range(LONG_BYTES)
    )
    return f"CASE WHEN {varint} <> '' THEN shiftrightunsigned({bits}, 1) ^ -(CAST(conv(substring({varint}, 1, 2), 16, 10) AS BIGINT) & 1) END"
