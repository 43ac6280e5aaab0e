"""Totals up to a moment, for many moments at once.

A probe asks for the sum, or the highest value, over all changes with its keys
up to its own moment. Joining probes with changes would pair each probe with
everything before it. Instead time is cut into blocks: a small table holds the
total that enters each block, and within a block changes and probes are put in
order once. The work grows with their number, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtally.functions.eventtime import HOUR_MS


def totals_as_of(
    changes: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    at: str,
    value: str,
    total=F.sum,
    block: int = HOUR_MS,
    block_totals: DataFrame | None = None,
) -> DataFrame:
    """``probes`` with ``value``: the ``total`` of it over changes of the same keys with ``at`` up to theirs.

    Null where there are none. ``total`` is ``F.sum``, ``F.min`` or ``F.max``.
    ``at`` is a whole number, and ``block`` the length of a block in it. A block
    of one key lands in one task with at most one row for each value of ``at``,
    besides its probes. ``block_totals`` (keys, ``_block``, value) saves reading all
    changes where the caller keeps such sums; ``changes`` then only needs the
    blocks that hold probes. Null keys match nothing.
    """
    number = F.floor(F.col(at) / F.lit(block)).cast("bigint").alias("_block")
    changes = changes.dropna(subset=[*keys, at])
    per_moment = changes.groupBy(*keys, at).agg(total(value).alias(value)).select("*", number)
    asked = probes.select(F.struct(*probes.columns).alias("_probe"), *keys, at, number)
    blocks = asked.select(*keys, "_block").distinct()
    sums = block_totals if block_totals is not None else per_moment
    upto = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    entering = (
        sums.select(*keys, "_block", value)
        .unionByName(blocks, allowMissingColumns=True)
        .groupBy(*keys, "_block")
        .agg(total(value).alias(value))
        .select(*keys, "_block", total(value).over(upto).alias(value))
        .select("*", (F.col("_block") * F.lit(block) - 1).alias(at))
    )
    inside = Window.partitionBy(*keys, "_block").orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    rows = entering.unionByName(per_moment).unionByName(asked, allowMissingColumns=True)
    found = rows.select("_probe", total(value).over(inside).alias(value)).where("_probe is not null")
    return found.select("_probe.*", value)
