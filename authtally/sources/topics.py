"""Topic records: de-duplication of redelivered copies and replay.

A record is identified by (topic, partition, offset). Redelivery can write the
same record twice; those copies are one record. Events that a client re-sends
get a new offset and stay separate records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]

#: The two auth topics that together feed the counting jobs.
LDAP_TOPIC = "ldap_auth_topic"
KERBEROS_TOPIC = "kerberos_auth_topic"
AUTH_TOPICS = (LDAP_TOPIC, KERBEROS_TOPIC)
USER_TOPIC = "user-topic"


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Redelivered copies are identical in every column, and every column the
    callers keep is derived from the record alone, so removing duplicate rows
    removes exactly the copies. A plain ``distinct`` plans as a hash aggregate
    with map-side partial de-duplication, where keeping the first row per key
    would need a sort of all rows. Callers should project to the columns they
    need first: the de-duplication shuffles what is left.
    """
    return df.distinct()


def key_text(col: str | Column = "key") -> Column:
    """The record key as UTF-8 text (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def after_offsets(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Records past their topic partition's committed offset.

    ``committed`` has columns topic, partition, committed_offset; it holds
    one row per topic partition, a bounded set, so it is broadcast. A
    partition without a committed offset is read from its earliest record.
    """
    pos = F.broadcast(
        committed.select("topic", "partition", F.col("committed_offset").cast("bigint"))
    )
    joined = records.join(pos, ["topic", "partition"], "left")
    return joined.where(
        F.col("committed_offset").isNull() | (F.col("offset") > F.col("committed_offset"))
    ).drop("committed_offset")


def offsets_from_mapping(spark, committed: Mapping[tuple[str, int], int]) -> DataFrame:
    rows = [(t, int(p), int(o)) for (t, p), o in committed.items()]
    return spark.createDataFrame(rows, "topic string, partition int, committed_offset bigint")
