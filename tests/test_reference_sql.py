"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

import importlib

import pytest

from forumspark.plans.reference_sql import load_reference_sql
from tests.compare import assert_same, duckdb_rows

MODULES = ["forumspark.plans.forum", "forumspark.plans.beans", "forumspark.plans.ingest"]


def _query(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


SQL = load_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = _query(name)(spark, data_dir).collect()
    want = duckdb_rows(data_dir, SQL[name])
    assert_same([tuple(r) for r in got], want)
