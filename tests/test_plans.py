"""Test each predefined query against its reference SQL and on empty tables."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from offerflow import plans
from tests.support import assert_matches_sql, connect_duckdb, write_tables

MODULES = {
    info.name: importlib.import_module(f"{plans.__name__}.{info.name}")
    for info in pkgutil.iter_modules(plans.__path__)
}
QUERIES = {
    name: (function, getattr(MODULES.get(f"{module_name}_sql"), name.upper(), None))
    for module_name, module in MODULES.items()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def check(spark, folder, name):
    query, sql = QUERIES[name]
    if sql:
        assert_matches_sql(query(spark, folder), connect_duckdb(folder), sql)
    else:
        assert query(spark, folder).collect() == []


def start_selected_checks(request, spark, folder):
    """Run checks concurrently for tests using the calling fixture, as small serial queries leave most cores idle."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        yield {name: pool.submit(check, spark, folder, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_full_tables(request, spark, folder):
    yield from start_selected_checks(request, spark, folder)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    yield from start_selected_checks(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", [name for name, (_, sql) in QUERIES.items() if sql])
def test_query_matches_reference_sql(on_full_tables, name):
    on_full_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
