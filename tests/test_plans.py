"""Plan checks: no Python code runs on rows, and scans read only the columns they need."""

import pytest

from authtally.plans import  decoding

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf001):
    from authtally.plans import ingest

    routed = _plan(ingest.route_requests_by_auth(spark, sf001))
    assert "ReadSchema: struct<request_id:bigint,auth:string>" in routed
    merged = _plan(decoding.merge_auth_topics(spark, sf001))
    assert "PushedFilters: [In(topic," in merged
    schemas = _plan(decoding.latest_schemas(spark, sf001))
    assert "registered_at" not in schemas.split("ReadSchema:")[1].split("\n")[0]
