"""Event time and day windows as column expressions.

Event time is epoch milliseconds. A schema that declares ``eventDate`` as a
plain string carries the time as decimal text; every other schema (``long``,
a union, or no such field) takes the record timestamp instead. The choice
depends on the schema, never on the value: text that is not a clean number
rejects the record rather than falling back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Highest accepted epoch millisecond: 9999-12-31T23:59:59.999Z.
MAX_EVENT_MS = 253_402_300_799_999
MIN_EVENT_MS = 0

#: Text form accepted for epoch milliseconds: optional sign, digits, nothing else.
EVENT_MS_PATTERN = r"^[+-]?[0-9]+\z"

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ms_from_text_sql(text: str) -> str:
    """SQL: epoch ms from text, or null when it is not a clean in-range integer.

    ``try_cast`` alone would accept surrounding white space, so the text must
    match the pattern first.
    """
    pattern = EVENT_MS_PATTERN.replace("\\", "\\\\")
    return (
        f"CASE WHEN {text} RLIKE '{pattern}' AND try_cast({text} AS BIGINT) "
        f"BETWEEN {MIN_EVENT_MS} AND {MAX_EVENT_MS} THEN try_cast({text} AS BIGINT) END"
    )


def window_start_ms(ms: str | Column, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned window of length ``size_ms`` holding ``ms``."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms))


def closes_through(ms: str | Column, size_ms: int, grace_ms: int) -> Column:
    """Start (epoch ms) of the last window an event at ``ms`` closes.

    A window [s, s + size) is closed once the stream clock reaches
    s + size + grace, so a clock value ``ms`` closes every window whose start
    is at most ``window_start(ms - grace) - size``.
    """
    return window_start_ms(_col(ms) - F.lit(grace_ms), size_ms) - F.lit(size_ms)
