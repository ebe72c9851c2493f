"""Parameter sweeps that backtest the moving-average rule at several periods in a single pass."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.functions.windows import (
    TICKER,
    Keys,
    bar_number,
    fill_forward,
    following,
    previous_non_null,
)
from barloom.operators.indicators import side_of_average
from barloom.operators.rules import AverageRule

PERIODS = (5, 10, 15, 20, 25, 30)


def rank_periods(
    bars: DataFrame,
    periods: Sequence[int] = PERIODS,
    stake: int = AverageRule.stake,
    first_bar: int = AverageRule.first_bar,
) -> DataFrame:
    """Return ``entries``, ``profit`` and the profit rank (``place``) of each period, per ticker."""
    rank_window = Window.partitionBy("code").orderBy(F.desc("profit"), "period")
    results = _backtest_periods(
        _with_sides(bars, periods, first_bar), TICKER, periods, stake
    )
    return results.withColumn("place", F.row_number().over(rank_window))


def walk_forward(
    bars: DataFrame,
    train_until: dt.date,
    periods: Sequence[int] = PERIODS,
    stake: int = AverageRule.stake,
    first_bar: int = AverageRule.first_bar,
) -> DataFrame:
    """Return each ticker's most profitable period through ``train_until`` and its test profit.

    The train and test sets both start flat; moving averages are not reset at the boundary.
    """
    is_training = F.col("training")
    profit = F.col("profit")
    signals = _with_sides(bars, periods, first_bar).filter(F.col("bar_no") >= first_bar)
    signals = signals.withColumn("training", F.col("date") <= train_until)
    profits = (
        _backtest_periods(signals, ("code", "training"), periods, stake)
        .groupBy("code", "period")
        .agg(
            F.max(F.when(is_training, profit)).alias("train_profit"),
            F.max(F.when(~is_training, profit)).alias("test_profit"),
        )
        .filter(all_present("train_profit", "test_profit"))
    )
    rank_window = Window.partitionBy("code").orderBy(F.desc("train_profit"), "period")
    ranked = profits.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") == 1).drop("place")


def _with_sides(bars: DataFrame, periods: Sequence[int], first_bar: int) -> DataFrame:
    """Add ``side<period>``: 1 above the moving average, -1 below it, and 0 or null for no signal."""
    numbered = bars.withColumn("bar_no", bar_number())
    is_warmed_up = F.col("bar_no") >= first_bar
    return numbered.withColumns(
        {
            f"side{period}": F.when(is_warmed_up, side_of_average(bars, period))
            for period in periods
        }
    )


def _backtest_periods(
    signals: DataFrame, keys: Keys, periods: Sequence[int], stake: int
) -> DataFrame:
    """Compute the entry count and profit for each ``keys`` group and period.

    A position signaled on a bar is held from the next open to the open after that, or to the last
    close. Profit is the sum of those price changes, so entries and exits need not be matched.
    """
    end_price = F.coalesce(following("open", 2, keys), following("close", 1, keys))
    state_exprs = {"move": end_price - following("open", 1, keys)}
    result_structs = []
    for period in periods:
        long_signal = F.nullifzero(f"side{period}") > 0
        state_exprs[f"holds{period}"] = fill_forward(long_signal, keys).eqNullSafe(True)
        state_exprs[f"held{period}"] = previous_non_null(long_signal, keys).eqNullSafe(
            True
        )
        profit_per_share = F.when(F.col(f"holds{period}"), F.col("move"))
        result_structs.append(
            F.struct(
                F.lit(period).alias("period"),
                F.count(F.when(~F.col(f"held{period}"), profit_per_share)).alias(
                    "entries"
                ),
                (F.zeroifnull(F.sum(profit_per_share)) * stake).alias("profit"),
            )
        )
    aggregated = (
        signals.withColumns(state_exprs)
        .groupBy(*keys)
        .agg(F.array(*result_structs).alias("results"))
    )
    return aggregated.select(*keys, F.inline_outer("results"))
