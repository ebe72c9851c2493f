"""Technical indicators. Each adds columns to per-ticker series and is null during its warm-up."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_of
from barloom.functions.windows import (
    bar_number,
    is_exact_numeric,
    last_bars,
    lag,
    rolling_max,
    rolling_mean,
    rolling_min,
    rolling_sum,
)
from barloom.operators.bars import get_latest_bars
from barloom.operators.smoothing import (
    RecursiveAverage,
    Recursive,
    add_recursive_indicators,
    ema_spec,
    add_recursive_averages,
    wilder_spec,
)


def moving_averages(
    bars: DataFrame, periods: Sequence[int], column: str = "close", prefix: str = "ma"
) -> DataFrame:
    """Add a simple moving average named ``<prefix><period>`` for each period."""
    return bars.withColumns(
        {f"{prefix}{period}": rolling_mean(bars, column, period) for period in periods}
    )


def average_slope(period: int) -> Column:
    """Return the one-bar change in the close's moving average; exactly 0 if unchanged."""
    return (F.col("close") - lag("close", period)) / period


def side_of_average(bars: DataFrame, period: int) -> Column:
    """Return 1, 0 or -1 for a close above, at or below its average. Exact for integer prices."""
    return F.signum(F.col("close") * period - rolling_sum(bars, "close", period))


def regime(bars: DataFrame, period: int = 15) -> DataFrame:
    """Add ``sma`` and ``regime``: whether the close is ``over`` or ``under`` the SMA, else null."""
    total = F.col("_total")
    scaled_close = F.col("close") * period
    label = F.when(scaled_close > total, "over").when(scaled_close < total, "under")
    with_total = bars.withColumn("_total", rolling_sum(bars, "close", period))
    return with_total.withColumns({"sma": total / period, "regime": label}).drop(
        "_total"
    )


def disparities(bars: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Add ``disparity<period>``, the close as a percentage of its moving average, for each period.

    Uses a single division, so equal ratios give equal values and rounding does not break ties.
    """
    return bars.withColumns(
        {
            f"disparity{period}": F.try_divide(
                F.col("close") * (100.0 * period), rolling_sum(bars, "close", period)
            )
            for period in periods
        }
    )


def weighted_average(bars: DataFrame, period: int = 25, name: str = "wma") -> DataFrame:
    """Add the close's weighted moving average, with weights 1 (oldest) to ``period`` (latest)."""
    numbered = bars.withColumn("_bar_no", bar_number())
    numbered = numbered.withColumn("_moment", F.col("_bar_no") * F.col("close"))
    offset = (F.col("_bar_no") - period) * rolling_sum(numbered, "close", period)
    weighted_sum = rolling_sum(numbered, "_moment", period) - offset
    total_weight = period * (period + 1) // 2
    return numbered.withColumn(name, weighted_sum / total_weight).drop(
        "_bar_no", "_moment"
    )


def exponential_average(
    bars: DataFrame, period: int = 25, name: str = "ema"
) -> DataFrame:
    """Add the EMA of the close, seeded with the mean of the first ``period`` closes."""
    return add_recursive_averages(bars, **{name: ema_spec("close", period)})


def bollinger_bands(
    bars: DataFrame, period: int = 20, deviations: float = 2, probe: str = "close"
) -> DataFrame:
    """Add the Bollinger Bands ``mid_band``, ``upper_band`` and ``lower_band``.

    The outer bands are ``deviations`` population standard deviations from the mean. ``below_band``
    flags a ``probe`` price below the lower band. For integer prices it compares squares of exact
    sums, so a price that only touches the band is never flagged.
    """
    close = F.col("close")
    total = F.col("_total")
    scaled_variance = F.col("_spread")
    sums = {"_total": rolling_sum(bars, "close", period)}
    # ``_spread`` is the variance times the period squared. Multiplying by ``upcast`` promotes
    # integers to decimals so that their squares do not overflow.
    if is_exact_numeric(bars, "close"):
        upcast = Decimal(1)
        num_std = Decimal(str(deviations))
        squared = bars.withColumn("_square", close * upcast * close)
        stats = squared.withColumns(
            {**sums, "_squares": rolling_sum(squared, "_square", period)}
        )
        stats = stats.withColumn(
            "_spread", F.col("_squares") * period - total * upcast * total
        )
    else:
        upcast, num_std = 1.0, float(deviations)
        variance = F.var_pop(close).over(last_bars(period))
        stats = bars.withColumns({**sums, "_spread": variance * period**2})
    band_offset = F.sqrt(scaled_variance) * deviations
    distance = (total - F.col(probe) * period) * upcast
    bands = {
        "mid_band": total / period,
        "upper_band": (total + band_offset) / period,
        "lower_band": (total - band_offset) / period,
        "below_band": (distance > 0)
        & (distance * distance > scaled_variance * num_std**2),
    }
    return stats.withColumns(bands).select(*bars.columns, *bands)


def slow_stochastic(
    bars: DataFrame, period: int = 14, k_period: int = 3, d_period: int = 3
) -> DataFrame:
    """Add the stochastic oscillator ``raw_k`` and its smoothed lines ``slow_k`` and ``slow_d``."""
    with_range = bars.withColumns(
        {
            "_floor": F.when(bar_number() >= period, rolling_min("low", period)),
            "_ceiling": rolling_max("high", period),
        }
    )
    lowest_low = F.col("_floor")
    raw_df = with_range.withColumn(
        "raw_k", percent_of(F.col("close") - lowest_low, F.col("_ceiling") - lowest_low)
    )
    slow_df = raw_df.withColumn("slow_k", rolling_mean(raw_df, "raw_k", k_period))
    return slow_df.withColumn("slow_d", rolling_mean(slow_df, "slow_k", d_period)).drop(
        "_floor", "_ceiling"
    )


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Add ``macd_line`` (fast minus slow EMA), its ``signal_line`` and their ``histogram``."""
    return add_recursive_indicators(bars, _macd(fast, slow, signal))


def zero_seeded_rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Add ``rsi`` from averages seeded with zero on the first bar; null before bar ``period``."""
    return add_recursive_indicators(bars, _zero_seeded_rsi(period))


def wilder_rsi(bars: DataFrame, period: int = 14, smoothing: int = 10) -> DataFrame:
    """Add ``rsi``, seeded with the initial mean gain and loss, and its average ``rsi_smoothed``."""
    return add_recursive_indicators(bars, _wilder_rsi(period, smoothing))


def average_true_range(bars: DataFrame, period: int = 14) -> DataFrame:
    """Add ``true_range``, the range extended to the previous close, and its average ``atr``."""
    return add_recursive_indicators(bars, _average_true_range(period))


def momentum_and_range(bars: DataFrame) -> DataFrame:
    """Add the columns of ``macd``, ``average_true_range`` and ``zero_seeded_rsi``.

    They use the standard periods and are computed in shared passes, halving the number of sorts.
    """
    return add_recursive_indicators(
        bars, _macd(12, 26, 9), _average_true_range(14), _zero_seeded_rsi(14)
    )


def compute_latest_indicators(bars: DataFrame) -> DataFrame:
    """Return the close and full indicator set, at standard periods, for each series' latest bar.

    Only the recursive indicators need the full history; the others use the last 25 bars.
    """
    with_recursive = add_recursive_indicators(
        bars,
        Recursive(averages={"ema25": ema_spec("close", 25)}),
        _macd(12, 26, 9),
        _wilder_rsi(14, 10),
        _average_true_range(14),
    )
    recent_bars = moving_averages(
        get_latest_bars(with_recursive, 25), [15], prefix="sma"
    )
    return get_latest_bars(
        slow_stochastic(weighted_average(recent_bars, 25, "wma25")), 1
    ).select(
        *("code", "date", "close", "sma15", "ema25", "wma25", "slow_k", "slow_d"),
        *("macd_line", "signal_line", "histogram", "rsi", "rsi_smoothed", "atr"),
    )


def _macd(fast: int, slow: int, signal: int) -> Recursive:
    return Recursive(
        averages={"_fast": ema_spec("close", fast), "_slow": ema_spec("close", slow)},
        derived={"macd_line": F.col("_fast") - F.col("_slow")},
        then=Recursive(
            averages={"signal_line": ema_spec("macd_line", signal)},
            derived={"histogram": F.col("macd_line") - F.col("signal_line")},
        ),
    )


def _zero_seeded_rsi(period: int) -> Recursive:
    inputs = {
        name: F.zeroifnull(change) for name, change in _gains_and_losses().items()
    }
    return Recursive(
        shared={**_previous_close(), "_warm": bar_number() >= period},
        inputs=inputs,
        averages={
            "_gain": RecursiveAverage("_rise", weight=1 / period, seed_bars=1),
            "_loss": RecursiveAverage("_fall", weight=1 / period, seed_bars=1),
        },
        derived={"rsi": F.when(F.col("_warm"), _relative_strength())},
    )


def _wilder_rsi(period: int, smoothing: int) -> Recursive:
    return Recursive(
        shared=_previous_close(),
        inputs=_gains_and_losses(),
        averages={
            "_gain": wilder_spec("_rise", period),
            "_loss": wilder_spec("_fall", period),
        },
        derived={"rsi": _relative_strength()},
        then=Recursive(averages={"rsi_smoothed": wilder_spec("rsi", smoothing)}),
    )


def _average_true_range(period: int) -> Recursive:
    prev_close = F.col("_close_before")
    true_range = F.when(
        prev_close.isNotNull(),
        F.greatest("high", prev_close) - F.least("low", prev_close),
    )
    return Recursive(
        shared=_previous_close(),
        inputs={"true_range": true_range},
        averages={"atr": wilder_spec("true_range", period)},
    )


def _previous_close() -> dict[str, Column]:
    return {"_close_before": lag("close")}


def _gains_and_losses() -> dict[str, Column]:
    """Return the gain and loss relative to the previous close; null on the first bar."""
    close = F.col("close")
    prev_close = F.col("_close_before")
    return {
        "_rise": F.greatest(close, prev_close) - prev_close,
        "_fall": prev_close - F.least(close, prev_close),
    }


def _relative_strength() -> Column:
    gain, loss = F.col("_gain"), F.col("_loss")
    return F.when(loss == 0, 100.0).otherwise(
        100 - 100 / (1 + F.try_divide(gain, loss))
    )
