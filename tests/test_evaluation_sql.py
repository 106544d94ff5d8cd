"""Each scored-run job equals its reference SQL on the test tables."""

import pytest

from rarewatch.plans import evaluation, evaluation_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(evaluation_sql.QUERIES))
def test_matches_reference_sql(spark, tables, name):
    df = getattr(evaluation, name)(spark, tables)
    assert_same(df, evaluation_sql.QUERIES[name], tables)
