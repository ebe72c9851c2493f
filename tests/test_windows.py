"""Tests for window expressions against pandas and hand-calculated values."""

import datetime as dt
import random
from functools import reduce

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import windows
from barloom.operators import returns
from barloom.operators.correlations import trailing_correlations
from barloom.operators.splits import adjust_for_splits
from tests.builders import day, make_df, make_ticker_df, collect_sorted, values


def to_nullable_list(series: pd.Series) -> list:
    return [None if pd.isna(value) else value for value in series]


def generate_nullable_values(length: int, dtype: type = int) -> list:
    rng = random.Random(3)
    samples = [dtype(rng.uniform(-99, 99)) for _ in range(length)]
    return [None if rng.random() < 0.02 else value for value in samples]


@pytest.mark.parametrize("kind", [int, float])
@pytest.mark.parametrize("period", [1, 3, 40])
def test_rolling_mean_requires_full_window(spark, kind, period):
    closes = generate_nullable_values(300, kind)
    bars_df = make_ticker_df(spark, close=closes)
    result_df = bars_df.withColumn(
        "mean", windows.rolling_mean(bars_df, "close", period)
    )
    expected = pd.Series(closes, dtype=float).rolling(period).mean()
    assert values(result_df, "mean") == pytest.approx(to_nullable_list(expected))


def test_rolling_sum_preserves_precision_after_large_double(spark):
    bars_df = make_ticker_df(spark, close=[1e300, 0.1, 0.2, 0.3])
    result_df = bars_df.withColumn("sum", windows.rolling_sum(bars_df, "close", 2))
    assert values(result_df, "sum") == [None, 1e300, 0.1 + 0.2, 0.2 + 0.3]


@pytest.mark.parametrize("period", [1, 32, 33, 50, 252, 1_000])
def test_rolling_min_and_max_include_partial_windows(spark, period):
    closes = generate_nullable_values(700)
    result_df = make_ticker_df(spark, close=closes).withColumns(
        {
            "max": windows.rolling_max("close", period),
            "min": windows.rolling_min("close", period),
        }
    )
    pandas_window = pd.Series(closes, dtype=float).rolling(period, min_periods=1)
    assert values(result_df, "max") == to_nullable_list(pandas_window.max())
    assert values(result_df, "min") == to_nullable_list(pandas_window.min())


@pytest.mark.parametrize("period", [33, 252])
def test_long_window_frame_spans_exact_period(spark, period):
    ascending_df = make_ticker_df(spark, close=list(range(600)))
    result_df = ascending_df.withColumn("min", windows.rolling_min("close", period))
    assert values(result_df, "min") == [
        max(0, close - period + 1) for close in range(600)
    ]


def test_rolling_max_rejects_zero_period(spark):
    with pytest.raises(ValueError, match="at least one bar"):
        windows.rolling_max("close", 0)


def test_backward_and_forward_fill(spark):
    filled_df = make_ticker_df(spark, close=[None, 1, None, 3, None]).withColumns(
        {"back": windows.fill_backward("close"), "forth": windows.fill_forward("close")}
    )
    assert values(filled_df, "back") == [1, 1, 3, 3, None]
    assert values(filled_df, "forth") == [None, 1, 1, 3, 3]


@pytest.mark.parametrize("months", [1, 4])
def test_month_lookback_clamps_to_month_end(spark, months):
    result_df = make_ticker_df(spark, close=[1] * 600).withColumn(
        "days", windows.sum_over_months(F.col("close"), months)
    )
    dates = pd.date_range(day(1), periods=600)
    lookback = pd.DateOffset(months=months)
    expected = [((dates > end - lookback) & (dates <= end)).sum() for end in dates]
    assert values(result_df, "days") == expected


def test_trailing_correlation_is_numerically_stable_for_large_values(spark):
    closes = [1, 5, 2] * 20 + [7] * 40
    flows = [10**15 + n for n in [2, 10, 4] * 20 + [*range(40)]]
    result_df = trailing_correlations(
        make_ticker_df(spark, x=closes, y=flows), "x", {"r": "y"}, months=1
    )
    correlations = values(result_df, "r")
    assert correlations[0] is None
    assert correlations[1:60] == pytest.approx([1.0] * 59)
    assert correlations[-5:] == [None] * 5


def test_returns_are_summed_not_compounded(spark):
    bars_df = make_ticker_df(spark, close=[100.0, 110.0, 99.0, 0.0, 5.0, 10.0])
    returns_df = returns.cumulative_returns(bars_df)
    assert values(returns_df, "daily_return") == pytest.approx(
        [0, 10, -10, -100, None, 100]
    )
    assert values(returns_df, "cumulative_return") == pytest.approx(
        [0, 10, 0, -100, None, 0]
    )
    assert values(returns.daily_returns(bars_df, first=None), "daily_return")[0] is None


def test_drawdowns(spark):
    drawdowns_df = returns.drawdowns(
        make_ticker_df(spark, close=[100, 120, 90, 60, 130]), "close", period=3
    )
    assert values(drawdowns_df, "drawdown") == [0, 0, -0.25, -0.5, 0]
    assert values(drawdowns_df, "max_drawdown") == [0, 0, -0.25, -0.5, -0.5]


def test_splits_are_adjusted_or_flagged_despite_missing_data(spark):
    histories = {
        "A": ([1_000, 220, 220, 2_200], [0, 10, 0, 0]),
        "B": ([1_000, None, 200, 200], [0, 0, 0, 0]),
        "C": ([5_000, 1_000], [0, None]),
        "D": ([1_000, None, None, 500], [0, 0, 0, 0]),
    }
    ticker_dfs = [
        make_ticker_df(spark, code, close=close, chg=chg)
        for code, (close, chg) in histories.items()
    ]
    adjusted_df = adjust_for_splits(reduce(DataFrame.union, ticker_dfs))
    assert collect_sorted(
        adjusted_df.dropna(subset="jump"), "code", "jump", "split_ratio"
    ) == [
        ("A", "split", pytest.approx(0.1)),
        ("A", "split", pytest.approx(5)),
        ("B", "estimated_split", 5),
        ("C", "estimated_split", 5),
        ("D", "unjudged", None),
    ]
    expected = [2_000, *[2_200] * 3, *[200] * 3, 1_000, 1_000, 1_000, 500]
    assert values(adjusted_df, "adj_close") == pytest.approx(expected)


def test_rebase_requires_exact_base_date(spark):
    rows = [
        ("A", day(1), 5.0),
        ("A", day(2), 10.0),
        ("B", day(1), 3.0),
        ("C", day(2), 0.0),
    ]
    bars_df = make_df(spark, rows, "code string, date date, close double")
    assert values(returns.rebase(bars_df, dt.date(2023, 1, 2)), "rebased") == [
        50,
        100,
        None,
        None,
    ]
