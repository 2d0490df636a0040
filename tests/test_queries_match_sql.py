"""Test that each query matches its reference SQL implementation, where one exists."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

import pytest

from lapsewatch.queries.catalog import all_queries
from tests.support import assert_close, arrow_to_records, run_sql

QUERIES = all_queries()
NULL_COLUMNS_WITHOUT_SUBJECTS = {"lapse_hazard_ratios": ["hazard_ratio", "std_error"]}


def _find_sql_statement(name):
    module = f"{QUERIES[name].__module__}_sql"
    return find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


SQL_STATEMENTS = {
    name: statement for name in QUERIES if (statement := _find_sql_statement(name))
}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since small tables leave most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, tables[data]).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, tables, name, data):
    actual = results[name, data].result()
    expected = run_sql(tables[data], SQL_STATEMENTS[name])
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert_close(
        arrow_to_records(actual), arrow_to_records(expected.select(actual.column_names))
    )
    assert actual.num_rows or data != "odd"


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_query_without_reference_sql_has_no_unexpected_nulls(results, name, data):
    actual = results[name, data].result()
    nullable_columns = (
        NULL_COLUMNS_WITHOUT_SUBJECTS.get(name, []) if data == "empty" else []
    )
    assert not actual.drop_columns(nullable_columns).to_pandas().isna().any(axis=None)
    assert actual.num_rows or data != "odd"
