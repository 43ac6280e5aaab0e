"""The wire format of topic values and keys.

A value is byte 0 (``0x00``), a 4-byte big-endian schema id, then the body.
Bodies here are UTF-8 JSON objects. Helpers are JVM-side expressions, as
Columns or as SQL text for ``selectExpr``, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAGIC_BYTE_HEX = "00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_header_sql(value: str = "value") -> str:
    """SQL: the value is at least 5 bytes and starts with the magic byte."""
    return (
        f"({value} IS NOT NULL AND octet_length({value}) >= {HEADER_BYTES} "
        f"AND hex(substring({value}, 1, 1)) = '{MAGIC_BYTE_HEX}')"
    )


def schema_id_sql(value: str = "value") -> str:
    """SQL: bytes 1-4 as a signed big-endian 32-bit integer."""
    unsigned = f"CAST(conv(hex(substring({value}, 2, 4)), 16, 10) AS BIGINT)"
    return f"CAST(CASE WHEN {unsigned} >= 2147483648 THEN {unsigned} - 4294967296 ELSE {unsigned} END AS INT)"


def body_text_sql(value: str = "value") -> str:
    """SQL: the bytes after the header as text; null when they are not valid UTF-8."""
    return f"try_validate_utf8(CAST(substring({value}, {HEADER_BYTES + 1}) AS STRING))"


def be_bytes(n: str | Column, width: int) -> Column:
    """An integer as ``width`` big-endian bytes (two's complement)."""
    x = _col(n).cast("bigint")
    if width == 8:
        digits = F.lpad(F.hex(x), 16, "0")
    else:
        mask = (1 << (8 * width)) - 1
        digits = F.lpad(F.hex(x.bitwiseAND(F.lit(mask))), 2 * width, "0")
    return F.unhex(digits)


def encode_value(schema_id: str | Column, body: str | Column) -> Column:
    """Wire value: magic byte, schema id as 4 bytes, UTF-8 body."""
    return F.concat(
        F.unhex(F.lit(MAGIC_BYTE_HEX)),
        be_bytes(schema_id, 4),
        F.encode(_col(body), "UTF-8"),
    )


def utf8_bytes(text: str | Column) -> Column:
    return F.encode(_col(text), "UTF-8")
