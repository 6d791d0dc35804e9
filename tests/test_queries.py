"""Check queries against reference SQL on synthetic edge cases, a real trace and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, run_sql
from upledger.plans.catalog import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, odd_dir, small_dir, empty_dir, name):
    query = QUERIES[name]
    sql = get_reference_sql(QUERIES[name])
    assert run_sql(odd_dir, sql), "the made-up fleet must exercise the query"

    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [odd_dir, small_dir, empty_dir]))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
