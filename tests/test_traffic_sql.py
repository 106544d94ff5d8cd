"""Request-log jobs that SQL can state equal their reference SQL."""

import pytest

from rarewatch.plans import traffic, traffic_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(traffic_sql.QUERIES))
def test_matches_reference_sql(spark, tables, name):
    assert_same(getattr(traffic, name)(spark, tables), traffic_sql.QUERIES[name], tables)
