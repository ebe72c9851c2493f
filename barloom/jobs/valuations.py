"""As-of price lookups for any calendar day, without scanning the full history.

A single-date snapshot is empty on a holiday and omits tickers with no bar on that date. Valuing
holdings requires each ticker's last known close instead.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.calendars import between, filter_by_date
from barloom.operators.versions import get_latest_rows
from barloom.schemas import BAR_KEY
from barloom.session import materialize
from barloom.sources.store import Store, filter_by_codes

# Each lookback window covers this many times as many trading days as the previous one.
_LOOKBACK_GROWTH_FACTOR = 8


def closes_as_of(store: Store, day: dt.date) -> DataFrame:
    """Return ``code``, ``date`` and ``close`` of each ticker's last stored bar on or before ``day``.

    The last-bars summary supplies tickers whose history has ended by then and excludes those that
    started later. The rest are looked up in the last trading day's partition, and only those
    missing from it are searched in exponentially growing lookback windows. A table that was never
    written has no summary or partitions, so it falls back to a single full scan.
    """
    prices = between(store["daily_price"], end=day).select(*BAR_KEY, "close")
    if not store.prices.exists():
        return get_latest_rows(prices, ["code"], "date")
    dates = [date for date in store.prices.dates() if date <= day]
    lookback_days = _LOOKBACK_GROWTH_FACTOR
    current = filter_by_date(prices, dates.pop() if dates else day)
    last_bars = store.last_bars.spans().filter(F.col("since") <= day).drop("since")
    unmatched = materialize(last_bars.join(current, "code", "left_anti"))
    closes = current.unionByName(between(unmatched, end=day))
    pending = unmatched.filter(F.col("date") > day)
    while dates and not pending.isEmpty():
        dates, window_dates = dates[:-lookback_days], dates[-lookback_days:]
        bars = filter_by_codes(
            between(prices, window_dates[0], window_dates[-1]), pending
        )
        resolved = materialize(get_latest_rows(bars, ["code"], "date"))
        closes = closes.unionByName(resolved)
        pending = pending.join(resolved, "code", "left_anti")
        lookback_days *= _LOOKBACK_GROWTH_FACTOR
    return closes


def period_returns(store: Store, start: dt.date, end: dt.date) -> DataFrame:
    """Return each ticker's closes as of two calendar days and the percent change between them.

    A ticker that started trading in between has a null start. The return is null unless both closes
    are positive.
    """
    if start > end:
        raise ValueError(f"the period from {start} to {end} ends before it starts")
    start_prices = closes_as_of(store, start).toDF("code", "start_date", "start_close")
    end_prices = closes_as_of(store, end).toDF("code", "end_date", "end_close")
    start_close = F.col("start_close")
    end_close = F.col("end_close")
    return_pct = F.when(
        (start_close > 0) & (end_close > 0), 100 * (end_close / start_close - 1)
    )
    return start_prices.join(end_prices, "code", "right").withColumn(
        "return_pct", return_pct
    )
