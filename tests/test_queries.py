"""Test every built-in query against its reference SQL on sample, edge-case and empty data."""

import re

import pytest

from reeltally.plans import lake, streams
from reeltally.plans.directory import all_queries, sql_of
from tests.compare import assert_matches_sql, physical_plan

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if sql_of(query)]


def generate_query_cases():
    for name in WITH_SQL:
        writes_partitions = QUERIES[name].__module__ in (
            lake.__name__,
            streams.__name__,
        )
        yield pytest.param(
            name, "small_dir", marks=[pytest.mark.slow] if writes_partitions else []
        )
        yield name, "awkward_dir"
        yield name, "empty_dir"


@pytest.mark.parametrize(("name", "tables"), list(generate_query_cases()))
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
    assert_matches_sql(result_df, sql_of(QUERIES[name]), data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITH_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
