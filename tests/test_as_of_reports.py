"""Totals as of a moment, blocks of equal size, and reports answered from the versioned window store."""

import json
import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from authtally.operators import clock, windows
from authtally.operators.as_of import totals_as_of
from authtally.operators.ranks import kth_smallest
from tests import model

DAY = model.DAY_MS


@pytest.mark.parametrize("total, plain", [(F.sum, sum), (F.max, max)])
def test_totals_as_of_equal_a_plain_loop(spark, total, plain):
    rng = random.Random(3)
    changes = [(rng.choice(["a", "b", None]), rng.randrange(200), rng.randrange(-5, 9)) for _ in range(300)]
    probes = [(i, rng.choice(["a", "b", "c", None]), rng.randrange(-10, 220)) for i in range(100)]
    c = spark.createDataFrame(changes, "k string, at bigint, n bigint")
    p = spark.createDataFrame(probes, "id bigint, k string, at bigint")
    for keys in (["k"], []):
        got = {r["id"]: r["n"] for r in totals_as_of(c, p, keys, "at", "n", total, block=10).collect()}
        held = {i: [n for k2, a2, n in changes if a2 <= a and (not keys or k is not None and k2 == k)] for i, k, a in probes}
        assert got == {i: plain(ns) if ns else None for i, ns in held.items()}


def test_blocks_hold_equal_numbers_of_rows(spark):
    # All arrivals but one lie close together.
    events = spark.range(1000).selectExpr("if(id = 0, 1000000000000, id) as arrival", "id % 7 as event_ms")
    block, blocks = clock.arrival_blocks(events, rows_per_block=100)
    sizes = [r["count"] for r in events.groupBy(block.alias("b")).count().collect()]
    assert blocks == len(sizes) == 10 and max(sizes) <= 110
    assert kth_smallest(events, "arrival", 500, values_per_block=70) == 500
    assert kth_smallest(events, "arrival", 1001) is None
    clocked = clock.stream_clock(events, rows_per_block=50).where("clock_ms != least(arrival, 6)")
    assert clocked.where("arrival < 1000").count() == 0


def expected_reports(base):
    """Each request answered by walking the records in arrival order."""
    valid = sorted(model.lateness(model.auth_events(base)), key=lambda e: e["rec"]["arrival"])
    out = {}
    for r in model.read(base, "report_requests"):
        if r["tenant"] is None or r["days"] is None:
            continue
        asked, counts, highest = model.ms(r["asked_at"]), {}, None
        for e in valid:
            if e["clock"] > asked:
                break
            highest = e["clock"]
            if not e["late"] and e["values"]["tenantId"] == r["tenant"]:
                counts[e["window_ms"]] = counts.get(e["window_ms"], 0) + 1
        asked_us = asked * 1000 + r["asked_at"].microsecond % 1000
        seen = {
            w: n for w, n in counts.items()
            if w > highest - 40 * DAY and w * 1000 >= asked_us - r["days"] * DAY * 1000 and w <= asked - asked % DAY + DAY - 1000
        }
        out[r["request_id"]] = (r["tenant"], list(seen[w] for w in sorted(seen)), sum(seen.values()))
    return out


def cut(odd, folder, name, parts, order):
    """A table as a folder of files, each with the next share of its rows."""
    table = pq.read_table(os.path.join(odd, f"{name}.parquet")).sort_by(order)
    (folder / f"{name}.parquet").mkdir(parents=True)
    for i in range(parts):
        start, stop = i * table.num_rows // parts, (i + 1) * table.num_rows // parts
        path = folder / f"{name}.parquet" / f"part-{i:02}.parquet"
        pq.write_table(table.slice(start, stop - start), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
