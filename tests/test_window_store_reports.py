"""Reports answered from the stored window table, and checks of streamed and ingested input."""

import logging
import os
import shutil

import pyarrow.parquet as pq
import pytest

from authtally.plans import counting, reports


def rows(df):
    return sorted(map(repr, df.collect()))


def test_reports_from_the_store_equal_fresh_ones(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    counting.current_window_counts(spark, odd, out_path=store)
    # The folder with only report requests shows that no raw record is read.
    only = tmp_path / "requests"
    only.mkdir()
    shutil.copy(os.path.join(odd, "report_requests.parquet"), only)
    for job in (reports.fetch_tenant_windows, reports.trailing_days_all_tenants, reports.rolling_day_totals, reports.tenant_day_report):
        assert rows(job(spark, str(only), store=store)) == rows(job(spark, odd)), job.__name__
    plan = reports.fetch_tenant_windows(spark, str(only), store=store)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(window_date" in plan


def in_two_files(odd, folder, first, second):
    """The odd tables with the two halves of auth_records in the order given."""
    parts = folder / "auth_records.parquet"
    parts.mkdir(parents=True)
    shutil.copy(os.path.join(odd, "schema_versions.parquet"), folder)
    table = pq.read_table(os.path.join(odd, "auth_records.parquet")).sort_by("arrival")
    half = table.num_rows // 2
    halves = [table.slice(0, half), table.slice(half)]
    for i, which in enumerate((first, second)):
        path = parts / f"part-{i}.parquet"
        pq.write_table(halves[which], path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)
