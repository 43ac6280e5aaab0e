"""Shared inputs of the batch jobs: decoded auth events and their lateness."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS
from authtally.operators import clock
from authtally.operators.copies import without_copies
from authtally.operators.decode import BAD_EVENT_DATE
from authtally.operators.events import EVENT_COLUMNS, decoded_records
from authtally.session import apply_recommended_conf
from authtally.sources import tables
from authtally.sources.registry import Registry, load_registry
from authtally.sources.topics import RECORD_ID, distinct_records


#: Rows persisted by the most recent job. A new job releases the
#: older ones: a DataFrame still built on them stays correct and recomputes
#: from the scan, so caches never pile up in a long-running application.
_LIVE_CACHES: list[DataFrame] = []


def _release_older_caches() -> None:
    while _LIVE_CACHES:
        _LIVE_CACHES.pop().unpersist(blocking=False)


def keep(rows: DataFrame) -> DataFrame:
    """Persist rows that a job reads several times, until the next job begins.

    Spark does not share a shuffle between uses that start from persisted rows,
    so what is built on them would be computed anew for each use. The rows are
    computed right here: two uses that begin together would each do it, on
    different executors.
    """
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    _LIVE_CACHES.append(kept)
    kept.count()
    return kept


#: Columns every job's decoded rows carry: record identity, verdict and time.
CORE_COLUMNS = (*RECORD_ID, "arrival", "reason", "event_ms")


@dataclass
class AuthInputs:
    """The decoded auth records of one job.

    ``need`` names the decoded columns the job reads beyond record identity,
    reason and event time; only those are kept and persisted. None keeps all.
    """

    records: DataFrame
    registry: Registry
    need: tuple[str, ...] | None = None
    _points: dict = field(default_factory=dict)
    _decoded: DataFrame | None = None

    def decoded(self, keep_payload: bool = False) -> DataFrame:
        """Every record, decoded, copies included.

        Without the payload the decoded rows are narrow, and jobs read them
        twice (once for the clock, once for the events), so they are
        persisted: the JSON is parsed once per job. Lost blocks are rebuilt
        from the scan.
        """
        if keep_payload:
            return decoded_records(self.records, self.registry, keep_payload=True)
        if self._decoded is None:
            _release_older_caches()
            decoded = decoded_records(self.records, self.registry)
            if self.need is not None:
                decoded = decoded.select(*dict.fromkeys([*CORE_COLUMNS, *self.need]))
            self._decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
            _LIVE_CACHES.append(self._decoded)
        return self._decoded

    def distinct_decoded(self, columns: list[str], keep_payload: bool = False) -> DataFrame:
        cols = list(dict.fromkeys([*RECORD_ID, *columns]))
        return distinct_records(self.decoded(keep_payload).select(*cols))

    def valid(self, columns=EVENT_COLUMNS, keep_payload: bool = False) -> DataFrame:
        """Distinct valid events (from the persisted decode unless the payload is needed)."""
        if keep_payload:
            # Copies go before decoding, on the record ids alone, so that payloads are not shuffled.
            cols = list(dict.fromkeys([*RECORD_ID, *columns, "key", "value"]))
            decoded = decoded_records(without_copies(self.records), self.registry, keep_payload=True)
            return decoded.where(F.col("reason").isNull()).select(*cols)
        cols = list(dict.fromkeys([*RECORD_ID, *columns]))
        return distinct_records(self.decoded().where(F.col("reason").isNull()).select(*cols))

    def decodable(self, columns, keep_payload: bool = False) -> DataFrame:
        """Distinct records whose value decodes and conforms, whatever their eventDate text."""
        cols = list(dict.fromkeys([*RECORD_ID, *columns]))
        decoded = self.decoded(keep_payload).where(
            F.col("reason").isNull() | (F.col("reason") == BAD_EVENT_DATE)
        )
        return distinct_records(decoded.select(*cols))

    def valid_with_copies(self) -> DataFrame:
        """Valid events before copies are removed: enough for clock maxima and minima."""
        return self.decoded().where(F.col("reason").isNull()).select("arrival", "event_ms")

    def checked_points(self, size_ms: int = DAY_MS, grace_ms: int = clock.DEFAULT_GRACE_MS) -> clock.BoundedTable:
        """The close-point table, checkpointed once per job and size-checked for broadcast."""
        key = (size_ms, grace_ms)
        if key not in self._points:
            table = clock.close_points(self.valid_with_copies(), size_ms, grace_ms)
            self._points[key] = clock.bounded(table, clock.MAX_BROADCAST_WINDOWS)
        return self._points[key]

    def close_points(self, size_ms: int = DAY_MS, grace_ms: int = clock.DEFAULT_GRACE_MS) -> DataFrame:
        """One row per populated window: window_ms, close_arrival, max_ms."""
        return self.checked_points(size_ms, grace_ms).table

    def flagged(
        self, columns=EVENT_COLUMNS, size_ms: int = DAY_MS, grace_ms: int = clock.DEFAULT_GRACE_MS
    ) -> DataFrame:
        """Distinct valid events with window columns, ``close_arrival`` and ``is_late``."""
        points = self.checked_points(size_ms, grace_ms)
        return clock.flag_late(self.valid(columns), size_ms, grace_ms, points=points)

    def accepted(self, columns=EVENT_COLUMNS) -> DataFrame:
        return self.flagged(columns).where(~F.col("is_late"))

    def final_ms(self) -> int | None:
        """The clock after all input: highest event time of valid records.

        Read from the small checkpointed window table, not from the events.
        """
        return self.close_points().agg(F.max("max_ms")).first()[0]


def auth_inputs(spark: SparkSession, base: str, need=None) -> AuthInputs:
    """Inputs of a job over the auth topics below ``base``; see :class:`AuthInputs` for ``need``."""
    apply_recommended_conf(spark)
    return AuthInputs(
        tables.auth_records(spark, base), load_registry(spark, base), tuple(need) if need is not None else None
    )
