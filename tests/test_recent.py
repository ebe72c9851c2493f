"""Tests for the latest bars per ticker: correctness against a brute-force search, and data scanned."""

import pytest
from pyspark.sql import functions as F

from barloom.jobs.recent import recent_bars, trend_snapshot
from barloom.plans import lookups
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from tests.builders import day, collect_sorted
from tests.comparison import assert_matches_definition
from tests.event_log import measured
from tests.test_store import DAYS, TICKERS, make_bars_df, generate_daily_prices

TRADING_DAYS = [*range(1, 15), 16, 17]
HISTORIES = {
    "daily": dict.fromkeys(TRADING_DAYS, 10) | {16: 40},
    "short gap": {11: 1, 12: 2, 13: 3, 16: 7},
    "long gap": {1: 5, 2: 6, 3: 8, 16: 10, 17: 11},
    "no closes": {1: 4, 13: None, 14: None, 16: 8, 17: None},
    "new": {16: 9, 17: 9},
    "delisted": {1: 1, 2: 2, 3: 3, 14: 4},
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("small")))
    rows = (
        (code, *bar) for code, history in HISTORIES.items() for bar in history.items()
    )
    store.prices.replace(make_bars_df(spark, *rows))
    return store


@pytest.mark.parametrize(
    "number, count", [(0, 3), (15, 3), (16, 3), (17, 1), (30, 4), (17, 99)]
)
def test_recent_bars_returns_latest_bars_per_active_ticker(small, number, count):
    last_day = max((n for n in TRADING_DAYS if n <= number), default=None)
    expected = []
    for code, history in HISTORIES.items():
        days_with_close = [
            n for n, close in history.items() if n <= number and close is not None
        ]
        if last_day in days_with_close:
            expected += [(code, day(n), history[n]) for n in days_with_close[-count:]]
    assert collect_sorted(recent_bars(small, day(number), count)) == sorted(expected)


def test_moving_averages_span_gaps_and_are_null_with_insufficient_history(small):
    trends_df = trend_snapshot(small, day(16), periods=[3], band_period=2)
    assert collect_sorted(trends_df, "code", "ma3", "disparity3", "upper_band") == [
        ("daily", 20, 200, 55),
        ("long gap", 8, 125, 11),
        ("new", None, None, None),
        ("no closes", None, None, 10),
        ("short gap", 4, 175, 9),
    ]


def test_recent_bars_rejects_zero_count(small):
    with pytest.raises(ValueError, match="at least one bar"):
        recent_bars(small, day(16), 0)


def test_old_partitions_are_pruned_for_new_tickers_and_short_gaps(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    daily_rows = [("steady", n, n) for n in range(1, 22)]
    sparse_rows = [("gap", 15, 1), ("gap", 21, 2), ("young", 21, 3), ("delisted", 2, 4)]
    store.prices.replace(make_bars_df(spark, *daily_rows, *sparse_rows))
    for file in tmp_path.glob("daily_price/*/date=2023-01-0*/*.parquet"):
        file.write_bytes(b"spoiled by the test, so that reading it would fail")
    assert collect_sorted(recent_bars(store, day(21), 2), "close") == [
        (1,),
        (2,),
        (3,),
        (20,),
        (21,),
    ]


def test_long_gap_uses_lookup_instead_of_full_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    in_gap = (F.col("code") == "004321") & F.col("date").between(day(2), day(DAYS - 1))
    store.prices.replace(generate_daily_prices(spark).filter(~in_gap))
    latest_df = recent_bars(store, day(DAYS), 2)
    with measured(spark, tmp_path) as metrics:
        daily_counts = collect_sorted(latest_df.groupBy("date").count())
    assert daily_counts == [
        (day(1), 1),
        (day(DAYS - 1), TICKERS - 1),
        (day(DAYS), TICKERS),
    ]
    assert metrics["rows_read"] < 5 * TICKERS


@pytest.mark.parametrize("buckets", [None, 2])
def test_store_lookups_match_reference_sql_over_full_history(
    spark, awkward, tmp_path, buckets
):
    store = Store(spark, str(tmp_path), Tables(spark, awkward), buckets)
    store.prices.create()
    for query in (lookups.trend_snapshot, lookups.recent_candles):
        assert_matches_definition(query(spark, store.root), query.__name__, awkward)
