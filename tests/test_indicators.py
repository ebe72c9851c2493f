"""Test indicators against hand-computed values and pure Python reference implementations."""

import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from barloom.operators import indicators, reversals
from barloom.operators.bars import traded
from barloom.operators.smoothing import (
    RecursiveAverage,
    ema_spec,
    add_recursive_averages,
    wilder_spec,
)
from tests.builders import day, make_ticker_df, values
from tests.comparison import assert_same_table


def reference_smoothing(inputs: list, spec: RecursiveAverage) -> list:
    seed_values, level, levels = [], None, []
    for value in inputs:
        if level is not None:
            level += (value - level) * spec.weight
        elif value is not None:
            seed_values.append(value)
            level = fmean(seed_values) if len(seed_values) == spec.seed_bars else None
        levels.append(level)
    return levels


def test_recursive_averages_match_hand_computed_values(spark):
    bars = make_ticker_df(spark, close=[1, 2, 3, 4, 5])
    result = add_recursive_averages(
        bars, ema=ema_spec("close", 3), smoothed=wilder_spec("close", 3)
    )
    assert result.columns == ["code", "date", "close", "ema", "smoothed"]
    assert values(result, "ema") == pytest.approx([None, None, 2, 3, 4])
    assert values(result, "smoothed") == pytest.approx([None, None, 2, 8 / 3, 31 / 9])


def test_recursive_averages_match_reference_across_blocks_and_periods(spark):
    rng = random.Random(5)
    inputs = {"early": [rng.uniform(1, 1e12) for _ in range(30_000)]}
    inputs["late"] = [None] * 1_500 + inputs["early"][1_500:]
    specs = {
        "quick": ema_spec("early", 2),
        "usual": wilder_spec("late", 14),
        "sluggish": ema_spec("late", 2_000),
    }
    result = (
        add_recursive_averages(make_ticker_df(spark, **inputs), **specs)
        .toArrow()
        .sort_by("date")
    )
    for name, spec in specs.items():
        expected = np.array(reference_smoothing(inputs[spec.column], spec), dtype=float)
        np.testing.assert_allclose(result[name], expected, rtol=1e-11)


def test_recursive_average_raises_on_mid_series_null(spark):
    with pytest.raises(SparkRuntimeException, match="null in the middle of close"):
        add_recursive_averages(
            make_ticker_df(spark, close=[1, None, 3]), ema=ema_spec("close", 2)
        ).collect()


def test_recursive_average_requires_at_least_two_bars():
    with pytest.raises(ValueError, match="at least two bars"):
        ema_spec("close", 1)


def test_weighted_average_weights_recent_bars_higher(spark):
    result = indicators.weighted_average(
        make_ticker_df(spark, close=[1, 2, 3, 0]), period=3
    )
    assert values(result, "wma") == pytest.approx([None, None, 14 / 6, 8 / 6])


def test_rsi_is_100_without_losses(spark):
    rising_bars = make_ticker_df(spark, close=list(range(1, 21)))
    assert (
        values(indicators.zero_seeded_rsi(rising_bars), "rsi")
        == [None] * 13 + [100] * 7
    )
    assert values(indicators.wilder_rsi(rising_bars), "rsi") == [None] * 14 + [100] * 6


def test_rsi_is_constant_during_long_trading_halt(spark):
    closes = [100, 103, 101, 107, 102] * 4 + [102] * 3_000
    rsi = values(indicators.zero_seeded_rsi(make_ticker_df(spark, close=closes)), "rsi")
    assert rsi[19:] == pytest.approx([rsi[19]] * 3_001, rel=1e-12)


def test_regime_is_null_when_close_equals_moving_average(spark):
    labelled_df = indicators.regime(
        make_ticker_df(spark, close=[1, 3, 2, 9, 1]), period=3
    )
    assert values(labelled_df, "regime") == [None, None, None, "over", "under"]


@pytest.mark.parametrize("level", [0, 10**13])
def test_below_band_requires_price_strictly_below_lower_band(spark, level):
    closes = [level + 100] * 16 + [level + 90] * 4
    for low, is_below in ((90, False), (89, True)):
        bars = make_ticker_df(spark, close=closes, low=[level + low] * 20)
        last = (
            indicators.bollinger_bands(bars, probe="low")
            .orderBy(F.desc("date"))
            .first()
        )
        assert (last.lower_band, last.mid_band, last.below_band) == (
            level + 90,
            level + 98,
            is_below,
        )


def test_bollinger_bands_support_fractional_prices(spark):
    bands_df = indicators.bollinger_bands(
        make_ticker_df(spark, close=[0.5, 1.5]), period=2, deviations=1.5
    )
    assert values(bands_df, "upper_band") == [None, 1.75]
    assert values(bands_df, "below_band") == [None, False]


@pytest.mark.parametrize(
    "add",
    [
        indicators.macd,
        indicators.wilder_rsi,
        indicators.average_true_range,
        indicators.slow_stochastic,
        indicators.bollinger_bands,
    ],
)
def test_indicators_have_no_lookahead_or_cross_ticker_leakage(landed, add):
    bars = traded(landed["daily_price"])
    subset_predicate = (F.col("code") == "0000020") & (F.col("date") < day(1))
    # Filter outside Spark so the optimizer cannot rewrite both queries to the same plan.
    full_result = add(bars).withColumn("early", subset_predicate).toArrow()
    expected = full_result.filter(full_result["early"]).drop("early")
    assert_same_table(
        add(bars.filter(subset_predicate).repartition(5)).toArrow(), expected
    )


@pytest.mark.parametrize(("length", "signals"), [(243, False), (244, True)])
def test_reversal_signals_only_after_warm_up(spark, length, signals):
    closes = [100] * (length - 4) + [99, 98, 97, 101]
    bars = make_ticker_df(
        spark,
        open=[90] * length,
        high=closes,
        low=closes,
        close=closes,
        volume=[10] * (length - 1) + [22],
    )
    actual = values(reversals.reversal_signals(bars), "signal")
    assert actual == [False] * (length - 1) + [signals]


def test_success_requires_exceeding_target_within_complete_horizon(spark):
    bars = make_ticker_df(
        spark, close=[1_000] * 5, high=[1_034, 1_033, None, 1_000, 2_000]
    )
    outcomes_df = reversals.forward_outcomes(bars, horizon=3)
    assert values(outcomes_df, "forward_high") == [1_034, 1_033, 2_000, None, None]
    assert values(outcomes_df, "status") == [
        "Success",
        "Fail",
        "Success",
        "Fail",
        "Fail",
    ]
