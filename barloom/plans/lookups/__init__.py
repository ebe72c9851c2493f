"""Lookup queries over listings and stored bars."""

import datetime as dt
from collections.abc import Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.jobs import recent, valuations
from barloom.operators import bars, listings, splits
from barloom.plans.outputs import OUTPUT_TABLES
from barloom.sources.store import SqlParameters, OverlayTables, open_overlay_store
from barloom.sources.tables import Tables

# Query for the correlation report's daily input rows, and its default parameters.
REPORT_DAYS_SQL = """
SELECT p.code, c.name, p.date, p.close, a.ts + a.sm + a.yk AS inst_net, a.fr AS foreign_net
FROM daily_price p
JOIN daily_agent a ON a.code = p.code AND a.date = p.date
JOIN company_info c ON c.code = p.code
WHERE p.date > add_months(:base_date, -:months) AND p.date <= :base_date
"""
REPORT_DAYS_VALUES = MappingProxyType({"base_date": dt.date(2023, 8, 10), "months": 4})


def ticker_universe(
    spark: SparkSession, data_dir: str, base_date: dt.date = dt.date(2023, 8, 30)
) -> DataFrame:
    """Return the tickers listed on the two main markets on the base date."""
    return listings.ticker_universe(Tables(spark, data_dir)["listings"], base_date)


def search_listing_text(
    spark: SparkSession, data_dir: str, term: str = "구독서비스"
) -> DataFrame:
    """Return listed companies whose product description contains ``term``."""
    return listings.search(
        listings.get_latest_snapshot(Tables(spark, data_dir)["listings"]), term
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of name, market and sector; changes or delistings close a row."""
    return listings.build_listing_history(Tables(spark, data_dir)["listings"])


def market_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2023, 8, 8),
    root: str | None = None,
) -> DataFrame:
    """Return each ticker's bar on ``day``, with its name, market and market cap."""
    tables = OverlayTables(spark, data_dir, root)
    return bars.cross_section(
        tables["daily_price"], tables["company_info"], tables["market_caps"], day
    )


def closes_as_of(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2023, 8, 15),
    root: str | None = None,
) -> DataFrame:
    """Return each ticker's latest close and its age as of any date, for valuing holdings."""
    closes = valuations.closes_as_of(open_overlay_store(spark, data_dir, root), day)
    return closes.withColumn("age_days", F.datediff(F.lit(day), "date"))


def period_returns(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2022, 12, 31),
    end: dt.date = dt.date(2023, 8, 15),
    root: str | None = None,
) -> DataFrame:
    """Compute each ticker's return between two dates, which may be non-trading days."""
    store = open_overlay_store(spark, data_dir, root)
    return valuations.period_returns(store, start, end)


def trend_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2023, 8, 8),
    periods: Sequence[int] = (20, 60, 120),
    root: str | None = None,
) -> DataFrame:
    """Return each ticker's close, moving averages, disparities and Bollinger bands on ``day``.

    Store reads are limited to the longest lookback window, regardless of history length.
    """
    store = open_overlay_store(spark, data_dir, root)
    return recent.trend_snapshot(store, day, periods)


def recent_candles(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2023, 8, 15),
    shown: int = 30,
    periods: Sequence[int] = (20, 60),
    root: str | None = None,
) -> DataFrame:
    """Return the latest stored candles for each active ticker, with warmed-up moving averages."""
    store = open_overlay_store(spark, data_dir, root)
    return recent.recent_candles(store, day, shown, periods)


def read_ticker_series(
    spark: SparkSession, data_dir: str, code: str = "0000010", root: str | None = None
) -> DataFrame:
    """Return one ticker's full stored history, with row numbers in date order."""
    return bars.ticker_history(
        OverlayTables(spark, data_dir, root)["daily_price"], code
    )


def first_last_bars(
    spark: SparkSession,
    data_dir: str,
    first: int = 25,
    last: int = 10,
    root: str | None = None,
) -> DataFrame:
    """Return each ticker's earliest and latest bars, for spot-checking a load."""
    return bars.get_first_and_last_bars(
        OverlayTables(spark, data_dir, root)["daily_price"], first, last
    )


def candle_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the body, wicks, direction and intraday return of each stored bar."""
    return bars.build_candles(OverlayTables(spark, data_dir, root)["daily_price"])


def resample_ohlcv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resample traded daily bars to monthly and yearly bars."""
    return bars.resample(
        bars.traded(OverlayTables(spark, data_dir, root)["daily_price"])
    )


def split_adjusted_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect stock splits from stored closes and compute split-adjusted closes."""
    return splits.adjust_for_splits(OverlayTables(spark, data_dir, root)["daily_price"])


def custom_store_query(
    spark: SparkSession,
    data_dir: str,
    query: str = REPORT_DAYS_SQL,
    values: SqlParameters = REPORT_DAYS_VALUES,
    root: str | None = None,
) -> DataFrame:
    """Run parameterized SQL against the stored tables (default: the report's daily input rows)."""
    store = open_overlay_store(spark, data_dir, root)
    return store.sql(query, values, OUTPUT_TABLES)
