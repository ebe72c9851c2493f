"""Data quality checks for the raw feeds and stored tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.validation import FEED_REJECTS, validate_feed
from barloom.operators import investor_trades, quality
from barloom.operators.listings import ticker_universe
from barloom.operators.projection import union_with_label
from barloom.schemas import OHLCV
from barloom.sources.provider_files import daily_flows
from barloom.sources.quote_pages import parse_quote_bars
from barloom.sources.store import OverlayTables, Store
from barloom.sources.tables import Tables


def feed_rejects(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = dt.date(2023, 8, 30),
    root: str | None = None,
) -> DataFrame:
    """Return invalid exchange feed records and listed tickers with no bar on ``base_date``.

    Load jobs skip both silently. Valid records are written to ``feed_accepted``.
    """
    store = Store(spark, root)
    tables = Tables(spark, data_dir)
    universe = ticker_universe(tables["listings"], base_date)
    validate_feed(store, tables["price_feed"], universe, base_date)
    return store.table(FEED_REJECTS).read()


def profile_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, counts and summary statistics for each price feed column."""
    return quality.profile(
        Tables(spark, data_dir)["price_feed"], (*OHLCV, "traded_value", "chg")
    )


def approx_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, approximate ticker counts and volume quartiles per provider and date."""
    return quality.sketch_feed(Tables(spark, data_dir)["price_feed"])


def price_gaps(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each ticker's missing trading days as date ranges to backfill."""
    tables = OverlayTables(spark, data_dir, root)
    return quality.find_missing_date_ranges(
        tables["daily_price"], tables["company_info"]
    )


def stored_row_faults(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return stored bars and flows that fail row-level consistency checks, with each violation."""
    tables = OverlayTables(spark, data_dir, root)
    return union_with_label(
        "table_name",
        daily_price=quality.find_bar_faults(tables["daily_price"]),
        daily_agent=quality.find_flow_faults(tables["daily_agent"]),
    )


def flow_coverage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count stored bars with no matching investor flows, and vice versa, per date."""
    tables = OverlayTables(spark, data_dir, root)
    return quality.flow_coverage(tables["daily_price"], tables["daily_agent"])


def reconcile_flow_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net value mismatches between the flow files and the fetched investor trades."""
    tables = Tables(spark, data_dir)
    fetched_flows = investor_trades.get_latest_fetches(
        investor_trades.aggregate_fetches(tables["investor_trades"])
    )
    return quality.compare_flows(daily_flows(tables["provider_files"]), fetched_flows)


def reconcile_scraped_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile stored bars against the quote pages for each scraped ticker."""
    tables = OverlayTables(spark, data_dir, root)
    return quality.compare_bars(
        parse_quote_bars(tables["quote_pages"]), tables["daily_price"]
    )
