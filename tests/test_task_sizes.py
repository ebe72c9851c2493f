"""Tests that indicators and rules scale to larger markets with more tasks, not larger ones."""

import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from barloom.operators import indicators, ledger
from barloom.operators.bars import traded
from barloom.operators.rules import generate_fills
from barloom.operators.standings import compute_latest_rule_states
from barloom.plans import loads
from barloom.plans.catalog import QUERIES
from barloom.plans.rules import AVERAGE, BOLLINGER, RSI
from barloom.schemas import DAILY_PRICE
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from tests import awkward_market
from tests.builders import day, make_df, collect_sorted
from tests.comparison import assert_matches_definition, assert_same_table
from tests.event_log import measured

TICKERS, DAYS, BARS_PER_TASK = 400, 70, 1_400


def generate_random_walks() -> Iterator[tuple]:
    """Yield synthetic daily bars that follow a random walk for each ticker."""
    rng = random.Random(0)
    for ticker in range(TICKERS):
        close = 50_000
        for offset in range(DAYS):
            open_price = close
            close = close + rng.randint(-500, 500)
            high = max(open_price, close) + 50
            low = min(open_price, close) - 50
            yield f"W{ticker:05}", day(offset + 1), open_price, high, low, close, 1, 0


def count_shuffles(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


@pytest.fixture(scope="module")
def wide_market(tmp_path_factory) -> str:
    """Write the edge-case dataset with enough extra tickers to fill twenty small tasks."""
    data_dir = tmp_path_factory.mktemp("wide")
    tables = awkward_market.tables()
    tables["daily_price"] = [*tables["daily_price"], *generate_random_walks()]
    awkward_market.write(data_dir, tables)
    return str(data_dir)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("barloom.sources.store.BARS_PER_TASK", BARS_PER_TASK)


@pytest.fixture
def assert_right_in_small_tasks(spark, wide_market, tmp_path):
    def check(result_df: DataFrame, query_name: str) -> None:
        with measured(spark, tmp_path) as metrics:
            assert_matches_definition(result_df, query_name, wide_market)
        # Rows are hash-partitioned by ticker, so allow for some skew in task size.
        assert 0 < metrics["largest_task"] < 2 * BARS_PER_TASK

    return check


def test_load_and_evaluate_rules_bounds_task_size(
    spark, wide_market, assert_right_in_small_tasks
):
    result_df = loads.load_and_evaluate_rules(spark, wide_market)
    assert_right_in_small_tasks(result_df, "load_and_evaluate_rules")


@pytest.mark.parametrize(
    "name",
    [
        "rule_standings",
        "rsi_rule_equity",
        "custom_rule_positions",
        "indicator_snapshot",
    ],
)
def test_per_ticker_queries_bound_task_size_with_single_shuffle(
    spark, wide_market, assert_right_in_small_tasks, name
):
    result_df = QUERIES[name](spark, wide_market)
    assert count_shuffles(result_df) == 1
    assert_right_in_small_tasks(result_df, name)


def test_bucketed_store_is_not_repartitioned(spark, tmp_path):
    store = Store(spark, str(tmp_path), buckets=2)
    early_bars = (bar for bar in generate_random_walks() if bar[1] <= day(10))
    store.prices.replace(make_df(spark, early_bars, DAILY_PRICE))
    assert count_shuffles(QUERIES["rule_standings"](spark, store.root)) == 0


def get_plan_nodes(df: DataFrame) -> list:
    """Run the query and return its plan nodes from root to scan, following each first child."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan().plan()]
    while not nodes[-1].children().isEmpty():
        nodes.append(nodes[-1].children().head())
    return nodes


def test_rule_standings_pass_only_fills_and_last_bars_to_ledger(
    spark, wide_market, monkeypatch
):
    captured_dfs = []
    original_accounts = ledger.accounts
    monkeypatch.setattr(
        ledger, "accounts", lambda df: captured_dfs.append(df) or original_accounts(df)
    )
    QUERIES["rule_standings"](spark, wide_market)
    bars_df = traded(Tables(spark, wide_market)["daily_price"])
    fills_df = generate_fills(bars_df, [RSI, BOLLINGER, AVERAGE]).filter(
        "side IS NOT NULL"
    )
    assert (
        captured_dfs[0].count()
        <= fills_df.count() + 3 * bars_df.select("code").distinct().count()
    )


def test_rule_standings_sort_bars_only_before_and_after_recursive_averages(
    spark, awkward
):
    nodes = get_plan_nodes(QUERIES["rule_standings"](spark, awkward))
    node_names = [node.nodeName() for node in nodes]
    assert node_names[node_names.index("Generate") :].count("Sort") == 6


@pytest.mark.parametrize("name", ["macd", "rsi_wilder_smoothed", "average_true_range"])
def test_recursive_averages_avoid_duplicate_lag_and_count_expressions(
    spark, awkward, name
):
    for node in get_plan_nodes(QUERIES[name](spark, awkward)):
        if node.nodeName() == "Window":
            named_exprs = node.windowExpression()
            window_exprs = [
                named_exprs.apply(i).child().toString()
                for i in range(named_exprs.size())
            ]
            assert all(
                window_exprs.count(expr) == 1 for expr in window_exprs if "lag(" in expr
            )
            assert sum("count(" in expr for expr in window_exprs) <= 2


def test_latest_rule_states_match_final_ledger_rows_for_edge_cases(spark):
    walks = [bar for bar in generate_random_walks() if bar[0] < "W00006"]
    null_code = [(None, *bar[1:]) for bar in walks[:DAYS]]
    halted = [
        ("halted", day(1), 0, 0, 0, 5, 0, 0),
        ("halted", day(2), None, 5, 5, 5, 1, 0),
    ]
    flat = [("flat", day(day_num), 5, 5, 5, 5, 1, 0) for day_num in range(1, DAYS)]
    rows = [*walks, *null_code, *halted, *flat, ("single", day(1), 5, 6, 4, 5, 1, 0)]
    bars_df = traded(make_df(spark, rows, DAILY_PRICE.toNullable()))
    ledger_df = ledger.accounts(generate_fills(bars_df, [RSI, BOLLINGER, AVERAGE]))
    expected = {
        row[:2]: row[3:]
        for row in collect_sorted(
            ledger_df, *ledger.ACCOUNT_KEY, "date", "holding", "equity"
        )
    }
    actual = {}
    for row in compute_latest_rule_states(bars_df, RSI, BOLLINGER, AVERAGE).collect():
        actual[row.code, "rsi"] = row.rsi_holding, row.rsi_equity
        actual[row.code, "bollinger"] = row.bollinger_holding, row.bollinger_value
        actual[row.code, "sma"] = row.sma_holding, row.sma_value
    assert actual == expected
    assert compute_latest_rule_states(
        bars_df.limit(0), RSI, BOLLINGER, AVERAGE
    ).isEmpty()


def test_combined_indicators_match_separately_computed_indicators(landed):
    bars_df = traded(landed["daily_price"])
    separate_df = indicators.zero_seeded_rsi(
        indicators.average_true_range(indicators.macd(bars_df))
    )
    combined_df = indicators.momentum_and_range(bars_df)
    assert sorted(combined_df.columns) == sorted(separate_df.columns)
    assert_same_table(
        combined_df.select(*separate_df.columns).toArrow(), separate_df.toArrow()
    )
