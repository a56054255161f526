"""Every query that has a SQL definition returns exactly the same rows as that definition."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import shoptrail
from shoptrail.definitions import sql_definitions
from tests.support import assert_matches_sql

DEFINITIONS = sql_definitions()
PACKAGES = {
    file.stem: file.parts[-3]
    for file in Path(shoptrail.__file__).parent.glob("*/sql/*.sql")
}


def assert_query_matches_definition(spark, name, folder):
    query = getattr(
        importlib.import_module(f"shoptrail.{PACKAGES[name]}.queries"), name
    )
    assert_matches_sql(query(spark, folder), DEFINITIONS[name], folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, module_folder):
    """Run the selected comparisons concurrently, since a single small query leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                assert_query_matches_definition, spark, name, module_folder
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
