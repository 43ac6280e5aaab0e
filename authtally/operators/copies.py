"""Removal of redelivered copies without shuffling the records themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtally.operators.clock import bounded
from authtally.sources.topics import RECORD_ID

#: Most repeated record ids that are sent to every task.
MAX_BROADCAST_REPEATED = 2_000_000


def without_copies(records: DataFrame, limit: int = MAX_BROADCAST_REPEATED) -> DataFrame:
    """One row per (topic, partition, offset) of ``records``, payloads included.

    Repeated ids are found on the three id columns alone. Only the rows that
    have one are then brought together; all others pass without a shuffle.
    """
    repeated = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*RECORD_ID)
    checked = bounded(repeated, limit)
    if checked.table.isEmpty():
        return records
    single = records.join(checked.for_join(), RECORD_ID, "left_anti")
    copied = records.join(checked.for_join(), RECORD_ID, "left_semi").dropDuplicates(RECORD_ID)
    return single.unionByName(copied).select(*records.columns)
