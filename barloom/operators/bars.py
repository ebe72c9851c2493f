"""Filter, join, reshape and resample daily bars."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import (
    all_positive,
    all_present,
    is_finite,
    relative_change,
)
from barloom.functions.windows import bar_number, bars_after
from barloom.operators.calendars import filter_by_date
from barloom.schemas import BAR_KEY, PRICES


def closes(prices: DataFrame) -> DataFrame:
    """Return code, date and close for bars that have a close, including halted days."""
    return prices.filter(all_present("close")).select(*BAR_KEY, "close")


def traded(prices: DataFrame) -> DataFrame:
    """Return bars whose OHLC prices are all positive. Halted days have zeros and are excluded."""
    return prices.filter(all_positive(*PRICES))


def filter_positive(bars: DataFrame, column: str = "close") -> DataFrame:
    """Return bars where ``column`` is positive."""
    return bars.filter(all_positive(column))


def select_finite_series(raw_bars: DataFrame, column: str = "close") -> DataFrame:
    """Return deduplicated rows of code, date and ``column``, keeping only finite values.

    Rows with the same code and date must be exact duplicates, so each code's set has at most one
    bar per day. ``collect_set`` deduplicates map-side and leaves the series partitioned by code,
    whereas ``distinct`` would require a second shuffle.
    """
    bars = F.collect_set(F.struct("date", column)).alias("bars")
    per_code = raw_bars.filter(is_finite(column)).groupBy("code").agg(bars)
    return per_code.select("code", F.inline_outer("bars"))


def join_series(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two series tables on code and date, partitioned by code for downstream windows.

    A regular join would shuffle by code and date, and the windows would shuffle again by code.
    Unioning the tables and matching each ``left`` row with ``lag`` needs only the second shuffle,
    and none at all if both tables are identically bucketed by code.
    """
    flagged_left = left.withColumn("_in_left", F.lit(True))
    unioned = flagged_left.unionByName(right, allowMissingColumns=True)
    window = Window.partitionBy("code").orderBy(
        "date", F.col("_in_left").asc_nulls_first()
    )
    is_same_date = F.lag("date").over(window) == F.col("date")
    value_cols = (name for name in right.columns if name not in BAR_KEY)
    matched_cols = {
        name: F.when(is_same_date, F.lag(name).over(window)) for name in value_cols
    }
    return unioned.withColumns(matched_cols).filter("_in_left").drop("_in_left")


def ticker_history(prices: DataFrame, code: str) -> DataFrame:
    """Return one ticker's bars, numbered from the oldest. ``code`` is bound as a literal."""
    return prices.filter(F.col("code") == F.lit(code)).withColumns(
        {"bar_no": bar_number(), "date_text": F.date_format("date", "yyyyMMdd")}
    )


def get_market_caps_on_date(market_caps: DataFrame, day: dt.date) -> DataFrame:
    """Return code and ``market_cap`` for tickers that have a market cap on ``day``."""
    valid_caps = filter_by_date(market_caps, day).filter(all_present("market_cap"))
    return valid_caps.select("code", "market_cap").distinct()


def cross_section(
    prices: DataFrame, companies: DataFrame, market_caps: DataFrame, day: dt.date
) -> DataFrame:
    """Return all bars on ``day`` with company name, market and market cap, where available."""
    enriched = filter_by_date(prices, day).join(
        companies.select("code", "name", "market"), "code", "left"
    )
    return enriched.join(get_market_caps_on_date(market_caps, day), "code", "left")


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars of each series."""
    return (
        bars.withColumn("_later", bars_after())
        .filter(F.col("_later") < count)
        .drop("_later")
    )


def get_first_and_last_bars(bars: DataFrame, first_n: int, last_n: int) -> DataFrame:
    """Return each series' first and last bars, with their rank (``place``) from that ``edge``."""
    ranked = bars.withColumns(
        {"first": bar_number(), "last": (bars_after() + 1).cast("int")}
    )
    unpivoted = ranked.unpivot(bars.columns, ["first", "last"], "edge", "place")
    max_rank = F.when(F.col("edge") == "first", first_n).otherwise(last_n)
    return unpivoted.filter(F.col("place") <= max_rank).select(
        "edge", "place", *bars.columns
    )


def build_candles(prices: DataFrame) -> DataFrame:
    """Build candlestick chart data. Direction follows the daily change, not the candle body."""
    return prices.select(
        *BAR_KEY,
        F.date_format("date", "MM.dd").alias("day_label"),
        F.col("open").alias("body_base"),
        (F.col("close") - F.col("open")).alias("body"),
        F.col("low").alias("wick_low"),
        F.col("high").alias("wick_high"),
        "volume",
        relative_change("close", "open").alias("intraday_return"),
        F.when(F.col("chg") > 0, "up").otherwise("down").alias("direction"),
    )


def resample(bars: DataFrame, periods: Sequence[str] = ("month", "year")) -> DataFrame:
    """Resample each series to ``month``, ``quarter`` or ``year`` by rolling up monthly bars."""
    unsupported = set(periods) - {"month", "quarter", "year"}
    if unsupported:
        raise ValueError(f"cannot resample to {sorted(unsupported)}")
    monthly_bars = bars.groupBy("code", F.trunc("date", "month").alias("month")).agg(
        *_ohlcv_aggregates("date"), F.count("*").alias("bars")
    )
    return (
        monthly_bars.withColumn("period", F.explode(F.lit(list(periods))))
        .groupBy("code", "period", F.expr("trunc(month, period)").alias("period_start"))
        .agg(*_ohlcv_aggregates("month"), F.sum("bars").alias("bars"))
    )


def _ohlcv_aggregates(order_col: str) -> list[Column]:
    return [
        F.min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_col).alias("close"),
        F.sum(F.zeroifnull("volume")).alias("volume"),
    ]
