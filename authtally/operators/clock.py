"""One stream clock for all tenants: lateness, window closing and lag.

The clock at a record is the highest event time of valid records that arrived
up to it (both topics share it). A record is late when its window's end plus
the grace period is at or before the clock. Its own time counts toward the
clock but can never make it late, since it lies inside its own window.

Computing the clock with a running maximum over arrival order would put every
row in one task. Two scalable forms are used instead:

* **Close points** (for lateness). An event at time t closes every window that
  ends at or before t - grace, so the first arrival that closes window w is
  the minimum arrival over events whose closing bound reaches w. One
  aggregate over the events, a suffix minimum over the (few) populated
  windows, and a join back on the window give each record its verdict. The
  window table has one row per day with data; its size is checked before it
  is broadcast, and a shuffle join takes over beyond the limit.
* **Blocked prefix maximum** (for lag). Arrivals are cut into blocks of a
  bounded number of rows; each block's maximum is a small table whose
  exclusive running maximum gives the clock entering the block, and a
  windowed running maximum inside each block finishes the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS, MINUTE_MS, closes_through, window_start_ms

DEFAULT_GRACE_MS = 5 * MINUTE_MS

#: Most windows a close-point table may hold and still be broadcast.
MAX_BROADCAST_WINDOWS = 2_000_000

#: Target rows per block for the blocked prefix maximum.
ROWS_PER_BLOCK = 2_000_000

#: Most blocks that rows are cut into; beyond, blocks hold more rows each.
MAX_BLOCKS = 10_000


def with_window(events: DataFrame, size_ms: int = DAY_MS) -> DataFrame:
    """Add ``window_ms`` (epoch-ms start), ``window_start`` and ``window_end``."""
    start = window_start_ms(F.col("event_ms"), size_ms)
    return events.withColumns(
        {
            "window_ms": start,
            "window_start": F.timestamp_millis(start),
            "window_end": F.timestamp_millis(start + F.lit(size_ms)),
        }
    )


def close_points(
    events: DataFrame,
    size_ms: int = DAY_MS,
    grace_ms: int = DEFAULT_GRACE_MS,
) -> DataFrame:
    """One row per populated window: ``window_ms``, ``close_arrival`` and ``max_ms``.

    ``close_arrival`` is the lowest arrival at which the clock reaches the
    window's end plus grace, or null if it never does. ``events`` needs
    ``arrival`` and ``event_ms``; copies do not change the result, so this
    works on records before de-duplication too. ``max_ms`` is the window's
    latest event time; its maximum over all windows is the final clock.
    """
    closes = events.select(
        closes_through(F.col("event_ms"), size_ms, grace_ms).alias("window_ms"),
        F.col("arrival"),
        F.lit(None).cast("bigint").alias("event_ms"),
    )
    own = events.select(
        window_start_ms(F.col("event_ms"), size_ms).alias("window_ms"),
        F.lit(None).cast("bigint").alias("arrival"),
        F.col("event_ms"),
    )
    per_window = (
        closes.unionByName(own)
        .groupBy("window_ms")
        .agg(F.min("arrival").alias("closer"), F.max("event_ms").alias("max_ms"))
    )
    # One row per distinct window start: a small table, ordered once.
    suffix = Window.orderBy(F.col("window_ms").desc()).rowsBetween(Window.unboundedPreceding, 0)
    flagged = per_window.withColumn("close_arrival", F.min("closer").over(suffix))
    return flagged.where(F.col("max_ms").isNotNull()).select("window_ms", "close_arrival", "max_ms")


class BoundedTable:
    """A small table fixed by a checkpoint, with the verdict of its size check."""

    def __init__(self, table: DataFrame, broadcastable: bool):
        self.table = table
        self.broadcastable = broadcastable

    def for_join(self, *columns: str, renames: dict[str, str] | None = None) -> DataFrame:
        """The columns to join on, hinted for broadcast when the size check passed."""
        out = self.table.select(*columns) if columns else self.table
        for old, new in (renames or {}).items():
            out = out.withColumnRenamed(old, new)
        return F.broadcast(out) if self.broadcastable else out


def bounded(small: DataFrame, limit: int) -> BoundedTable:
    """Checkpoint ``small`` (cutting its lineage) and check that it has at most ``limit`` rows."""
    from authtally.session import shared_dir

    shared_dir(small.sparkSession)
    fixed = small.checkpoint(eager=True)
    return BoundedTable(fixed, fixed.limit(limit + 1).count() <= limit)


def bounded_broadcast(small: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """Checkpoint ``small`` and hint it for broadcast if it has at most ``limit`` rows."""
    checked = bounded(small, limit)
    return checked.for_join(), checked.broadcastable


def flag_late(
    events: DataFrame,
    size_ms: int = DAY_MS,
    grace_ms: int = DEFAULT_GRACE_MS,
    points: BoundedTable | None = None,
) -> DataFrame:
    """Add window columns, ``close_arrival`` and ``is_late`` to each event.

    ``points`` is a checked close-point table (see :func:`bounded`); when
    absent one is computed from ``events``. It is broadcast only when its size
    check passed; beyond the limit the join shuffles both sides on the window.
    """
    if points is None:
        points = bounded(close_points(events, size_ms, grace_ms), MAX_BROADCAST_WINDOWS)
    windowed = with_window(events, size_ms)
    joined = windowed.join(points.for_join("window_ms", "close_arrival"), "window_ms", "left")
    late = F.coalesce(F.col("close_arrival") <= F.col("arrival"), F.lit(False))
    return joined.withColumn("is_late", late)


def equal_blocks(rows: DataFrame, column: str, rows_per_block: int) -> tuple[Column, int]:
    """A column cutting ``rows`` into ranges of ``column`` with about ``rows_per_block`` rows each, and their number.

    The borders are approximate quantiles, so values may lie as unevenly as they like.
    Equal values always fall in one block. Null when ``column`` is null.
    """
    n = rows.agg(F.count(column)).first()[0]
    blocks = min(MAX_BLOCKS, max(1, math.ceil(n / rows_per_block)))
    if blocks == 1:
        return F.expr(f"if({column} is null, null, 0L)"), 1
    shares = [i / blocks for i in range(1, blocks)]
    borders = sorted(set(rows.agg(F.percentile_approx(column, shares, max(10_000, 10 * blocks))).first()[0]))
    # The number of borders below a value, found by halving steps.
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    listed = ", ".join(f"{int(b)}L" for b in borders)
    search = (
        f"aggregate(array({', '.join(f'{s}L' for s in steps)}), 0L, (i, step) -> "
        f"if(i + step <= {len(borders)} and array({listed})[int(i + step - 1)] < {column}, i + step, i))"
    )
    return F.expr(f"if({column} is null, null, {search})"), len(borders) + 1


def arrival_blocks(events: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> tuple[Column, int]:
    """A column cutting arrivals into ranges of about ``rows_per_block`` rows, and the block count."""
    return equal_blocks(events, "arrival", rows_per_block)


def stream_clock(events: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``clock_ms``: the highest ``event_ms`` over events with arrival up to each one.

    Arrival ties share a clock value. Blocks hold about ``rows_per_block``
    rows however arrivals are spread, so no task sees the whole stream.
    """
    block, _ = arrival_blocks(events, rows_per_block)
    blocked = events.withColumn("_block", block)
    block_max = blocked.groupBy("_block").agg(F.max("event_ms").alias("_bmax"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, MAX_BLOCKS at most.
    entering = F.broadcast(block_max.select("_block", F.max("_bmax").over(before).alias("_enter")))
    within = Window.partitionBy("_block").orderBy("arrival").rangeBetween(Window.unboundedPreceding, 0)
    clocked = blocked.withColumn("_run", F.max("event_ms").over(within))
    out = clocked.join(entering, "_block", "left").withColumn(
        "clock_ms", F.greatest(F.col("_run"), F.coalesce(F.col("_enter"), F.col("_run")))
    )
    return out.drop("_block", "_run", "_enter")
