"""Each ingest, preparation and profiling job with a fixed answer equals its reference SQL."""

import importlib

import pytest

from rarewatch.plans import data_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(data_sql.QUERIES))
def test_matches_reference_sql(spark, tables, name):
    module = importlib.import_module(f"rarewatch.plans.{data_sql.MODULES[name]}")
    df = getattr(module, name)(spark, tables)
    assert_same(df, data_sql.QUERIES[name], tables)
