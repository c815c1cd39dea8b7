"""Test that each built-in query with reference SQL matches that SQL's result and uses scalable plans."""

import pytest

from ordinal.queries import (
    files,
    learning,
    matrices,
    ordering,
    ranges,
    sequences,
    sparse,
    statistics,
    streams,
    totals,
)
from tests.support import assert_matches_sql

STATED_IN_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        totals,
        sequences,
        ranges,
        ordering,
        statistics,
        matrices,
        sparse,
        learning,
        files,
        streams,
    )
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), STATED_IN_SQL)
def test_query_matches_reference_sql(spark, dataset, scalable_plans, query, sql):
    assert_matches_sql(query(spark, dataset), sql, dataset)
