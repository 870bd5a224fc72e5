"""Each fixed-output query equals its DuckDB expected-result statement at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_bag, duck
from tickerflow import jobs
from tickerflow.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_expected_sql(spark, sf001, name):
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck(sf001, ORACLE_SQL[name])
    assert_same_bag(actual, expected)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_expected_sql_on_odd_rows(spark, odd, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    actual = getattr(jobs, name)(spark, odd).toPandas()
    expected = duck(odd, ORACLE_SQL[name])
    assert_same_bag(actual, expected)
