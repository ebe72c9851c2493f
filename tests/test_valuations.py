"""Tests for as-of closing prices: correctness against a naive search, and amount of data read."""

import pytest
from pyspark.sql import functions as F

from barloom.jobs.valuations import closes_as_of, period_returns
from barloom.plans import lookups
from barloom.sources.store import Store, filter_by_codes
from barloom.sources.tables import Tables
from tests.builders import day, make_df, collect_sorted
from tests.comparison import assert_matches_definition
from tests.event_log import measured
from tests.test_store import (
    DAYS,
    TICKERS,
    make_bars_df,
    get_executed_plan,
    generate_daily_prices,
)

BARS = [("daily", 2, 10), ("daily", 3, 11), ("daily", 5, 12), ("daily", 6, 15)]
BARS += [("gap", 2, 20), ("gap", 6, 10), ("delisted", 2, 30), ("delisted", 3, 33)]
BARS += [("new", 5, 40), ("unfinished", 2, 50), ("unfinished", 5, None), ("zero", 2, 0)]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("small")))
    store.prices.replace(make_bars_df(spark, *BARS, ("delisted", 7, 99)))
    store.prices.replace_dates(make_bars_df(spark), [day(7)])
    return store


@pytest.mark.parametrize("number", [1, 4, 5, 9])
def test_closes_as_of_returns_latest_bar_per_ticker(small, number):
    latest_by_code = {
        code: (code, day(day_num), close)
        for code, day_num, close in BARS
        if day_num <= number
    }
    assert collect_sorted(closes_as_of(small, day(number))) == sorted(
        latest_by_code.values()
    )


def test_period_returns_between_two_dates(small):
    assert collect_sorted(
        period_returns(small, day(2), day(6)), "code", "start_close", "return_pct"
    ) == [
        ("daily", 10, 50),
        ("delisted", 30, pytest.approx(10)),
        ("gap", 20, -50),
        ("new", None, None),
        ("unfinished", 50, None),
        ("zero", 0, None),
    ]
    with pytest.raises(ValueError, match="ends before it starts"):
        period_returns(small, day(6), day(2))


def test_filter_by_codes_switches_from_pushdown_to_semi_join_above_threshold(
    spark, small
):
    codes_df = make_df(
        spark, [("gap",), ("new",), ("new",), (None,), ("unknown",)], "code string"
    )
    pushdown_df, semi_join_df = (
        filter_by_codes(small["daily_price"], codes_df, threshold)
        for threshold in (3, 2)
    )
    assert "In(code" in get_executed_plan(
        pushdown_df
    ) and "LeftSemi" in get_executed_plan(semi_join_df)
    assert (
        collect_sorted(pushdown_df, "close")
        == collect_sorted(semi_join_df, "close")
        == [(10,), (20,), (40,)]
    )


def test_closes_as_of_scans_history_only_for_tickers_with_gaps(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    code_col = F.col("code")
    date_col = F.col("date")
    is_delisted = code_col.endswith("7") & (date_col > day(3))
    is_gap = (code_col == "004321") & date_col.between(day(5), day(DAYS - 1))
    store.prices.replace(generate_daily_prices(spark).filter(~is_delisted & ~is_gap))
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted(
            closes_as_of(store, day(DAYS - 1)).groupBy("date").count()
        )
    assert actual == [
        (day(3), TICKERS // 10),
        (day(4), 1),
        (day(DAYS - 1), TICKERS * 9 // 10 - 1),
    ]
    assert metrics["rows_read"] < 5 * TICKERS


def test_closes_as_of_prunes_old_partitions_for_later_listings_and_short_gaps(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    steady_bars = [("steady", day_num, day_num) for day_num in range(1, 22)]
    store.prices.replace(
        make_bars_df(
            spark, *steady_bars, ("gap", 15, 1), ("gap", 21, 2), ("later", 21, 3)
        )
    )
    store.prices.upsert(make_bars_df(spark, ("backfilled", 21, 4)))
    store.prices.upsert(make_bars_df(spark, ("backfilled", 12, 5)))
    for file in tmp_path.glob("daily_price/*/date=2023-01-0*/*.parquet"):
        file.write_bytes(b"spoiled by the test, so that reading it would fail")
    assert collect_sorted(closes_as_of(store, day(20))) == [
        ("backfilled", day(12), 5),
        ("gap", day(15), 1),
        ("steady", day(20), 20),
    ]


def test_full_market_valuation_scans_small_fraction_of_rows(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    store = Store(spark, str(tmp_path / "store"), Tables(spark, data_dir))
    store.prices.create()
    with measured(spark, tmp_path) as metrics:
        assert_matches_definition(
            lookups.closes_as_of(spark, store.root), "closes_as_of", data_dir
        )
    assert metrics["rows_read"] < store.prices.read().count() / 20


def test_period_returns_from_store_match_source_data(spark, store, awkward):
    store.prices.create()
    assert_matches_definition(
        lookups.period_returns(spark, store.root), "period_returns", awkward
    )
