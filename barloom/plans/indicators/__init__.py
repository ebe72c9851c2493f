"""Technical indicators and reversal signals computed over each ticker's full history.

``data_dir`` is a data directory or a store root; ``codes`` filters the tickers to read.
"""

from collections.abc import Callable
from typing import Any

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from barloom.operators import custom, indicators, reversals
from barloom.operators.bars import closes, traded
from barloom.operators.listings import with_market
from barloom.schemas import BAR_KEY
from barloom.sources.store import (
    COMPANIES,
    Codes,
    read_price_histories,
    read_stored_table,
)


def _prices(spark: SparkSession, data_dir: str, codes: Codes) -> DataFrame:
    return read_price_histories(spark, data_dir, codes)


def _reversal_outcomes(spark: SparkSession, data_dir: str, codes: Codes) -> DataFrame:
    return reversals.forward_outcomes(
        reversals.reversal_signals(_prices(spark, data_dir, codes))
    )


def moving_averages(
    spark: SparkSession, data_dir: str, codes: Codes = None
) -> DataFrame:
    """Compute 5- to 240-bar price SMAs, the 20-bar volume SMA and the 20-bar price SMA slope."""
    bars = _prices(spark, data_dir, codes).select(*BAR_KEY, "close", "volume")
    with_sma = indicators.moving_averages(
        bars.dropna(subset="close"), (5, 20, 60, 120, 240)
    )
    with_sma = indicators.moving_averages(
        with_sma, (20,), column="volume", prefix="vma"
    )
    return with_sma.withColumn("ma20_slope", indicators.average_slope(20)).drop(
        "volume"
    )


def sma_regime(
    spark: SparkSession, data_dir: str, period: int = 15, codes: Codes = None
) -> DataFrame:
    """Classify each bar as closing above or below its simple moving average."""
    return indicators.regime(closes(_prices(spark, data_dir, codes)), period)


def weighted_moving_average(
    spark: SparkSession, data_dir: str, period: int = 25, codes: Codes = None
) -> DataFrame:
    """Compute the linearly weighted moving average (WMA) of the close."""
    return indicators.weighted_average(closes(_prices(spark, data_dir, codes)), period)


def exponential_moving_average(
    spark: SparkSession, data_dir: str, period: int = 25, codes: Codes = None
) -> DataFrame:
    """Compute the exponential moving average (EMA) of the close."""
    return indicators.exponential_average(
        closes(_prices(spark, data_dir, codes)), period
    )


def bollinger_bands(
    spark: SparkSession,
    data_dir: str,
    period: int = 20,
    deviations: float = 2,
    codes: Codes = None,
) -> DataFrame:
    """Compute the middle, upper and lower Bollinger bands."""
    bars = closes(_prices(spark, data_dir, codes))
    return indicators.bollinger_bands(bars, period, deviations).drop("below_band")


def stochastic_slow(
    spark: SparkSession, data_dir: str, codes: Codes = None
) -> DataFrame:
    """Compute the slow stochastic oscillator (14, 3, 3) over traded bars."""
    oscillator = indicators.slow_stochastic(traded(_prices(spark, data_dir, codes)))
    return oscillator.select(*BAR_KEY, "raw_k", "slow_k", "slow_d")


def macd(spark: SparkSession, data_dir: str, codes: Codes = None) -> DataFrame:
    """Compute the MACD (12, 26, 9) line, signal line and histogram."""
    return indicators.macd(closes(_prices(spark, data_dir, codes)))


def rsi_zero_seeded(
    spark: SparkSession, data_dir: str, period: int = 14, codes: Codes = None
) -> DataFrame:
    """Compute the relative strength index with zero-seeded averages, as used by the RSI rule."""
    return indicators.zero_seeded_rsi(closes(_prices(spark, data_dir, codes)), period)


def rsi_wilder_smoothed(
    spark: SparkSession, data_dir: str, period: int = 14, codes: Codes = None
) -> DataFrame:
    """Compute the Wilder-seeded relative strength index and its 10-bar smoothed average."""
    return indicators.wilder_rsi(closes(_prices(spark, data_dir, codes)), period)


def average_true_range(
    spark: SparkSession, data_dir: str, period: int = 14, codes: Codes = None
) -> DataFrame:
    """Compute the true range and its smoothed average (ATR) over traded bars."""
    with_atr = indicators.average_true_range(
        traded(_prices(spark, data_dir, codes)), period
    )
    return with_atr.select(*BAR_KEY, "true_range", "atr")


def indicator_snapshot(
    spark: SparkSession, data_dir: str, codes: Codes = None
) -> DataFrame:
    """Compute all indicators as of each ticker's latest traded bar."""
    return indicators.compute_latest_indicators(traded(_prices(spark, data_dir, codes)))


def custom_indicator(
    spark: SparkSession,
    data_dir: str,
    indicator: Callable[..., ArrayLike] = custom.median_absolute_deviation,
    codes: Codes = None,
    **settings: Any,
) -> DataFrame:
    """Apply ``indicator`` to each ticker's closes (default: 20-bar median absolute deviation)."""
    return custom.apply_indicator(
        closes(_prices(spark, data_dir, codes)), indicator, **settings
    )


def reversal_signal_outcomes(
    spark: SparkSession, data_dir: str, codes: Codes = None
) -> DataFrame:
    """Return high-volume bullish reversal signals and whether each subsequently gained 3.3 percent.

    The 20-bar moving average must rise after three declines, on an up day with over twice the
    average volume. A signal succeeds if a high within 20 bars exceeds its close by 3.3 percent.
    """
    outcomes = _reversal_outcomes(spark, data_dir, codes)
    return outcomes.filter("signal").select(
        *BAR_KEY,
        "close",
        "volume",
        "ma20",
        "vma20",
        "forward_high",
        "horizon_complete",
        "status",
    )


def reversal_hit_rates(
    spark: SparkSession, data_dir: str, codes: Codes = None
) -> DataFrame:
    """Compute reversal signal hit rates by market and month, with the base rate across all days."""
    companies = read_stored_table(spark, data_dir, COMPANIES, codes)
    outcomes = with_market(_reversal_outcomes(spark, data_dir, codes), companies)
    return reversals.hit_rates(outcomes, ["market"])
