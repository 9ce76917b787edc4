"""Tests that each query with reference SQL returns the same columns, types and rows as DuckDB."""

import importlib
import importlib.util
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from aquatally.plans.catalog import QUERIES
from tests.compare import assert_matches_sql


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query_name.upper()}_SQL", None
    )


WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
HAS_DAMAGED_TABLES = os.path.isdir(
    os.path.join(os.environ.get("TEST_DATA_DIR", ""), "odd")
)
DATA_DIR_FIXTURES = [
    "sample_dir",
    "odd_dir",
    "empty_dir",
    *(["damaged_dir"] if HAS_DAMAGED_TABLES else []),
]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since query planning dominates on small tables."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()
