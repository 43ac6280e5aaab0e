"""Column functions and sinks on small rows built here (made up for the test)."""

import os
import tempfile

from pyspark.sql import functions as F

from authtally.functions.eventtime import DAY_MS, closes_through, window_start_ms
from authtally.functions.wire import be_bytes, encode_value, utf8_bytes
from authtally.operators.sinks import write_batch


def test_result_key_and_value_layout(spark):
    df = spark.createDataFrame([("Acme", 1704067200000, 3)], "tenant string, start_ms bigint, n bigint")
    row = df.select(
        F.hex(F.concat(utf8_bytes(F.col("tenant")), be_bytes(F.col("start_ms"), 8))).alias("k"),
        F.hex(be_bytes(F.col("n"), 8)).alias("v"),
        F.hex(encode_value(F.lit(7), F.lit("{}"))).alias("w"),
    ).first()
    assert row["k"] == "41636D650000018CC251F400"
    assert row["v"] == "0000000000000003"
    assert row["w"].startswith("0000000007")


def test_window_bounds_and_closing(spark):
    rows = spark.createDataFrame(
        [(1704067200000,), (1704153599999,), (1704153600000 + 300000,), (-1,)], "ms bigint"
    ).select(
        window_start_ms(F.col("ms"), DAY_MS).alias("start"),
        closes_through(F.col("ms"), DAY_MS, 300000).alias("closes"),
    ).collect()
    assert rows[0]["start"] == 1704067200000 and rows[1]["start"] == 1704067200000
    # At 2 Jan 00:05 the clock closes 1 Jan (start 1704067200000) and nothing later.
    assert rows[2]["closes"] == 1704067200000
    assert rows[3]["start"] == -DAY_MS


def test_batch_written_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    assert write_batch(first, table, 0) is True
    assert write_batch(second, table, 0) is False
    assert [r["x"] for r in spark.read.parquet(table).collect()] == [1]
