"""Check catalog queries against reference SQL on typical and edge-case data, and run them on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from barloom.plans.catalog import QUERIES
from barloom.plans.definitions import render_sql, is_defined
from barloom.schemas import INPUT_TABLES
from tests import awkward_market
from tests.comparison import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if is_defined(name)]
EMPTY_INPUT_ROW_COUNTS = {"create_store": 3, "daily_load": 3, "profile_price_feed": 12}


@pytest.fixture(scope="module")
def folders(data_root, awkward, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    awkward_market.write(empty_dir, dict.fromkeys(INPUT_TABLES, []))
    return {
        "ordinary": str(data_root / "sf0.01"),
        "awkward": awkward,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Small queries are latency-bound, so they run concurrently."""

    def run_query(market: str, name: str):
        return QUERIES[name](spark, folders[market]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["market"], item.callspec.params["name"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, market, name):
    expected = run_sql(render_sql(name), folders[market])
    assert expected.num_rows > 0
    assert_same_table(results[market, name].result(), expected)


@pytest.mark.parametrize("market", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, market, name):
    assert results[market, name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
