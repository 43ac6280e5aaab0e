"""The live topology as one checkpointed streaming query.

One read of both auth topics feeds every output, micro-batch by micro-batch:

* undecodable records go to a quarantine with their reason;
* valid records are routed to the internal and hds outputs, key and value
  unchanged;
* exact day counts with grace are kept (see ``streaming.exact``): current
  counts, late records, and the final count of each day emitted once;
* final counts are also written in the result topic's binary layout; each
  tenant and count is logged, after their number and total.

All per-batch outputs are written once under the batch id, so a batch
replayed after a failure finds its committed output and writes nothing; the
stream checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from authtally.functions.wire import be_bytes, utf8_bytes
from authtally.operators import routing
from authtally.operators.sinks import write_batch
from authtally.streaming import exact
from authtally.streaming.batches import stored
from authtally.streaming.positions import ReadPositions

LOG = logging.getLogger("authtally.final_counts")


class LiveTopology:
    """``foreachBatch`` handler running every output of the live topology."""

    def __init__(self, root: str, internal: str = "Acme", excluded: str = "Partner", keep_versions: bool = False):
        self.root = root
        self.rules = (internal, excluded)
        self.counter = exact.ExactDayCounter(os.path.join(root, "state"), keep_versions=keep_versions)
        self.positions = ReadPositions(os.path.join(root, "state"))

    def _write(self, df: DataFrame, name: str, batch_id: int, extra=()) -> bool:
        return write_batch(df, os.path.join(self.root, name), batch_id, extra)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with stored(batch) as read:
            self._take(self.positions.fresh(read, batch_id), batch_id)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self._write(
            batch.where(F.col("reason").isNotNull()).select("arrival", "topic", "partition", "offset", "reason"),
            "quarantine",
            batch_id,
        )
        valid = batch.where(F.col("reason").isNull())
        routed = routing.branch(valid, routing.written_rules(*self.rules))
        self._write(
            routed.select("branch", "topic", "partition", "offset", "arrival", "timestamp", "key", "value"),
            "routed",
            batch_id,
            extra=("branch",),
        )
        self.counter(valid.select("arrival", "tenant_id", "event_ms"), batch_id)
        finals = exact.read_last(batch.sparkSession, self.counter.root, "finals", batch_id + 1)
        if finals is not None:
            emitted = finals.where(F.col("batch_id") == batch_id)
            encoded = emitted.select(
                "tenant_id",
                "window_ms",
                "event_count",
                F.concat(utf8_bytes(F.col("tenant_id")), be_bytes(F.col("window_ms"), 8)).alias("key"),
                be_bytes(F.col("event_count"), 8).alias("value"),
            )
            observed = Observation(f"final_counts_{batch_id}")
            encoded = encoded.observe(
                observed, F.count(F.lit(1)).alias("windows"), F.coalesce(F.sum("event_count"), F.lit(0)).alias("total")
            )
            if self._write(encoded, "result", batch_id):
                metrics = observed.get
                LOG.info("batch %s: %s final windows, %s records", batch_id, metrics["windows"], metrics["total"])
                if metrics["windows"] and LOG.isEnabledFor(logging.INFO):
                    # One partition at a time, so memory stays bounded however many windows close.
                    for row in emitted.select("tenant_id", "event_count").toLocalIterator():
                        LOG.info("tenant %s: %s", row["tenant_id"], row["event_count"])
