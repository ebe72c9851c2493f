"""Tests for reading job outputs through SQL and evaluating the screen's picks."""

import pytest

from barloom.jobs.reports import SCREENS, evaluate_picks
from barloom.plans.lookups import custom_store_query
from barloom.plans.outputs import OUTPUT_TABLES
from barloom.schemas import DAILY_PRICE
from barloom.sources.store import Store
from tests.builders import day, make_df, collect_sorted
from tests.test_store import get_executed_plan

# Synthetic (code, day, high, low, close) rows. High and low are 0 when trading is halted.
BARS = [
    ("A", 1, 900, 1, 100),
    ("A", 2, 300, 50, 200),
    ("A", 3, 0, 0, 200),
    ("A", 4, 250, 100, 150),
]
BARS += [
    ("A", 5, 999, 1, 9),
    ("halted", 2, 0, 0, 7),
    ("halted", 3, 9, 9, 9),
    ("B", 4, 5, 5, 5),
]
PICKS = [(1, "A"), (2, "A"), (2, "halted"), (4, "B"), (5, "A")]
OUTCOME_COLUMNS = (
    "base_date",
    "code",
    "pick_close",
    "last_date",
    "return_pct",
    "best_pct",
    "worst_pct",
)


@pytest.fixture(scope="module")
def filed(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("filed")))
    bars = [
        (code, day(n), low, high, low, close, 1, 0)
        for code, n, high, low, close in BARS
    ]
    store.prices.replace(make_df(spark, bars, DAILY_PRICE))
    picks = [(day(n), code, code, 1.0, 0.9, 0.1, "inst") for n, code in PICKS]
    store.table(SCREENS).replace(make_df(spark, picks, SCREENS.schema))
    return store


def test_evaluate_picks_uses_subsequent_traded_bars(filed):
    outcomes_df = evaluate_picks(filed, day(4))
    assert "In(code" in get_executed_plan(outcomes_df)
    assert collect_sorted(outcomes_df, *OUTCOME_COLUMNS) == [
        (day(1), "A", 100, day(4), 50, 200, -50),
        (day(2), "A", 200, day(4), -25, 25, -50),
        (day(2), "halted", None, None, None, None, None),
        (day(4), "B", 5, None, None, None, None),
    ]


def test_evaluate_picks_filters_by_date_range(filed):
    assert collect_sorted(evaluate_picks(filed, day(9), since=day(4)), "code") == [
        ("A",),
        ("B",),
    ]
    assert evaluate_picks(filed, day(0)).isEmpty()


def test_sql_joins_stored_picks_with_prices(spark, filed):
    query = """SELECT s.code, close FROM Buy_Power_Screens s
        JOIN daily_price p ON p.code = s.code AND date = base_date WHERE base_date = :day"""
    joined_df = custom_store_query(spark, filed.root, query, {"day": day(2)})
    assert collect_sorted(joined_df) == [("A", 200), ("halted", 7)]


def test_unwritten_output_tables_are_empty_with_declared_schema(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for spec in OUTPUT_TABLES:
        df = store.sql(f"SELECT * FROM {spec.name}", further=OUTPUT_TABLES)
        assert (df.schema, df.count()) == (spec.schema, 0)
