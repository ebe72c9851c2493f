"""Reversal signal detection and forward outcome evaluation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.functions.windows import (
    bar_number,
    following,
    in_date_order,
    lag,
    rolling_mean,
)
from barloom.operators.indicators import average_slope
from barloom.schemas import BAR_KEY, OHLCV

# A signal succeeds if the price gains 3.3 percent within twenty bars.
HORIZON_BARS = 20
TARGET_RATIO = Decimal("1.033")


def reversal_signals(
    prices: DataFrame,
    period: int = 20,
    falling_bars: int = 3,
    volume_ratio: float = 2,
    warm_up_bars: int = 240,
) -> DataFrame:
    """Add ``signal``, true where a falling moving average turns up on a high-volume bullish bar.

    Bars with missing OHLCV values are dropped. Only slopes after the warm-up period are used;
    ``warmed_up`` flags the bars eligible for a signal.
    """
    bars = prices.filter(all_present(*OHLCV)).select(*BAR_KEY, *OHLCV)
    avg_volume_column = f"vma{period}"
    with_averages = bars.withColumns(
        {
            f"ma{period}": rolling_mean(bars, "close", period),
            avg_volume_column: rolling_mean(bars, "volume", period),
            "slope": average_slope(period),
            "warmed_up": bar_number() > warm_up_bars + falling_bars,
        }
    )
    is_reversal = F.col("slope") > 0
    for offset in range(1, falling_bars + 1):
        is_reversal &= lag("slope", offset) < 0
    is_high_volume = F.col("volume") > F.col(avg_volume_column) * volume_ratio
    is_bullish = (F.col("close") > F.col("open")) & (F.col("open") > 0)
    return with_averages.withColumn(
        "signal", F.col("warmed_up") & is_reversal & is_high_volume & is_bullish
    )


def forward_outcomes(
    bars: DataFrame, horizon: int = HORIZON_BARS, target_ratio: Decimal = TARGET_RATIO
) -> DataFrame:
    """Flag whether the highest high within ``horizon`` bars exceeds ``close * target_ratio``.

    The horizon starts at the current bar. Adds ``horizon_end``, ``horizon_complete``,
    ``forward_high``, ``success`` and its label ``status``. An incomplete horizon has a null forward
    high and counts as a failure.
    """
    with_horizon = bars.withColumns(
        {
            "horizon_end": following("date", horizon - 1),
            "forward_high": F.max("high").over(
                in_date_order().rowsBetween(0, horizon - 1)
            ),
        }
    )
    is_complete = F.col("horizon_end").isNotNull()
    forward_high = F.col("forward_high")
    numerator, denominator = target_ratio.as_integer_ratio()
    exceeds_target = F.col("close") * numerator < forward_high * denominator
    is_success = is_complete & exceeds_target.eqNullSafe(True)
    return with_horizon.withColumns(
        {
            "horizon_complete": is_complete,
            "forward_high": F.when(is_complete, forward_high),
            "success": is_success,
            "status": F.when(is_success, "Success").otherwise("Fail"),
        }
    )


def hit_rates(outcomes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the signal hit rate and the base rate of all eligible bars, per group and month."""
    signal_count = F.count_if("signal")
    success_count = F.count_if(F.col("signal") & F.col("success"))
    return (
        outcomes.filter(F.col("warmed_up") & F.col("horizon_complete"))
        .groupBy(*group_keys, F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            (F.count_if("success") / F.count("*")).alias("base_rate"),
            signal_count.alias("signals"),
            success_count.alias("successes"),
            F.try_divide(success_count, signal_count).alias("hit_rate"),
        )
    )
