"""Read each ticker's most recent bars at a cost that does not grow with the stored history.

A 120-bar moving average needs 120 bars per ticker, which is not the same as 120 dates: a ticker
with missing days needs a longer lookback. Filtering by date alone would leave its average null, and
ranking every ticker's bars would scan and shuffle the full history.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import indicators
from barloom.operators.bars import closes, get_latest_bars, traded
from barloom.operators.calendars import between, filter_by_date
from barloom.schemas import BAR_KEY, OHLCV
from barloom.session import materialize
from barloom.sources.store import Store, filter_by_codes

# Each lookback window covers this many times as many trading days as the previous one.
_LOOKBACK_GROWTH_FACTOR = 8


def recent_bars(
    store: Store,
    day: dt.date,
    num_bars: int,
    bar_filter: Callable[[DataFrame], DataFrame] = closes,
) -> DataFrame:
    """Return the last ``num_bars`` bars per ticker present on the last trading day up to ``day``.

    Only bars that pass ``bar_filter`` are counted; a ticker with a shorter history returns all its
    bars. The last ``num_bars`` partitions are read in full. Earlier ones are filtered by code to
    tickers that still need bars and, per the last-bars summary, had started trading by then. A
    table that was never written has no partitions or summary, so it falls back to a full scan.
    """
    if num_bars < 1:
        raise ValueError(f"at least one bar must be asked for, not {num_bars}")
    prices = bar_filter(between(store["daily_price"], end=day))
    dates = [date for date in store.prices.dates() if date <= day]
    active_codes = filter_by_date(prices, max(dates, default=day)).select("code")
    if store.prices.exists() and len(dates) > num_bars:
        tickers = store.last_bars.spans().join(active_codes, "code", "left_semi")
        prices = _read_lookback_bars(prices, tickers, dates, num_bars)
    return get_latest_bars(prices.join(active_codes, "code", "left_semi"), num_bars)


def trend_snapshot(
    store: Store,
    day: dt.date,
    periods: Sequence[int] = (20, 60, 120),
    band_period: int = 20,
) -> DataFrame:
    """Return the closes on the last trading day up to ``day``, with their trend indicators.

    Moving averages, disparities and Bollinger Bands match those computed over the full history.
    """
    bars = recent_bars(store, day, max([*periods, band_period]))
    bars = indicators.disparities(indicators.moving_averages(bars, periods), periods)
    return get_latest_bars(indicators.bollinger_bands(bars, band_period), 1)


def recent_candles(
    store: Store, day: dt.date, num_candles: int = 30, periods: Sequence[int] = (20, 60)
) -> DataFrame:
    """Return the last ``num_candles`` traded bars per ticker traded on the last day up to ``day``.

    Moving averages are warmed up on earlier bars, so chart lines start at the first candle.
    """
    bars = recent_bars(store, day, num_candles + max(periods, default=1) - 1, traded)
    return get_latest_bars(
        indicators.moving_averages(bars.select(*BAR_KEY, *OHLCV), periods), num_candles
    )


def _read_lookback_bars(
    prices: DataFrame, tickers: DataFrame, dates: list[dt.date], num_bars: int
) -> DataFrame:
    """Read at least the last ``num_bars`` bars of each ticker, or all of them if it has fewer."""
    dates, start, lookback_days = (
        dates[:-num_bars],
        dates[-num_bars],
        _LOOKBACK_GROWTH_FACTOR,
    )
    bars = between(prices, start)
    required = tickers.select("code", "since", F.lit(num_bars).alias("lacking"))
    incomplete = _find_incomplete_tickers(required, bars, start)
    while dates and not incomplete.isEmpty():
        dates, window_dates = dates[:-lookback_days], dates[-lookback_days:]
        older_bars = filter_by_codes(
            between(prices, window_dates[0], window_dates[-1]), incomplete
        )
        bars = bars.unionByName(older_bars)
        incomplete = _find_incomplete_tickers(incomplete, older_bars, window_dates[0])
        lookback_days *= _LOOKBACK_GROWTH_FACTOR
    return bars


def _find_incomplete_tickers(
    required: DataFrame, bars: DataFrame, start: dt.date
) -> DataFrame:
    """Return tickers that need more rows than ``bars`` holds and may have some before ``start``."""
    with_counts = required.join(bars.groupBy("code").count(), "code", "left")
    missing_count = (F.col("lacking") - F.zeroifnull("count")).alias("lacking")
    candidates = with_counts.filter(F.col("since") < start).select(
        "code", "since", missing_count
    )
    return materialize(candidates.filter(F.col("lacking") > 0))
