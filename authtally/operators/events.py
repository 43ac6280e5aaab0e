"""The stream of valid auth events that every counting job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from authtally.operators.decode import decode_auth
from authtally.sources.registry import Registry

#: Columns of a valid event kept by default.
EVENT_COLUMNS = (
    "arrival",
    "topic",
    "partition",
    "offset",
    "schema_id",
    "id",
    "user_id",
    "tenant_id",
    "status",
    "event_ms",
    "event_time",
)


def decoded_records(records: DataFrame, registry: Registry, keep_payload: bool = False) -> DataFrame:
    """Decode every distinct record of the auth topics (valid or not).

    The JSON parse happens before de-duplication, so the shuffle that removes
    redelivered copies carries narrow decoded rows instead of raw values;
    ``keep_payload`` keeps the value for jobs that write records unchanged.
    """
    base = ["arrival", "topic", "partition", "offset", "timestamp", "key", "value"]
    decoded = decode_auth(records.select(*base), registry)
    if not keep_payload:
        decoded = decoded.drop("value")
    return decoded
