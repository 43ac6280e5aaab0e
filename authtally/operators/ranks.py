"""Exact order statistics over a large column without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Target values per range block when locating a rank.
VALUES_PER_BLOCK = 2_000_000


def kth_smallest(values: DataFrame, col: str, k: int, values_per_block: int = VALUES_PER_BLOCK):
    """The ``k``-th smallest (1-based) value of ``col`` in ``values``, exactly.

    Values are cut into ranges of about ``values_per_block`` rows; a small
    table of range sizes tells which range holds rank ``k``, and only that
    range is ranked with a window. Returns None when there are fewer than
    ``k`` values.
    """
    from authtally.operators.clock import equal_blocks

    block, _ = equal_blocks(values, col, values_per_block)
    blocked = values.where(F.col(col).isNotNull()).select(F.col(col).alias("v"), block.alias("b"))
    sizes = blocked.groupBy("b").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = sizes.select("b", "c", F.sum("c").over(upto).alias("through"))
    target = cumulative.where(F.col("through") >= k).orderBy("b").first() if k >= 1 else None
    if target is None:
        return None
    before = int(target["through"]) - int(target["c"])
    inside = blocked.where(F.col("b") == target["b"]).select("v")
    ranked = inside.select("v", F.row_number().over(Window.orderBy("v")).alias("r"))
    return ranked.where(F.col("r") == k - before).first()["v"]
