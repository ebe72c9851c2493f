"""Load jobs for a store initialized from the data directory's company, price and flow tables."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import backfills, exchange, reports
from barloom.operators.listings import ticker_universe
from barloom.plans.rules import rule_standings
from barloom.sources.jdbc import Database
from barloom.sources.provider_files import read_csv_folder
from barloom.sources.store import Codes, OverlayTables, Store, take_over
from barloom.sources.tables import Tables

BASE_DATE = dt.date(2023, 8, 30)
LOAD_DATE = dt.date(2023, 8, 31)


def create_store(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    buckets: int | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the three typed tables, register them in the session catalog and summarize each one.

    Tables are initialized from ``data_dir``. Pass another store's root to rebucket its data with a
    different number of ``buckets``. Existing tables are left unchanged.
    """
    store = Store(spark, root, OverlayTables(spark, data_dir), buckets, database)
    store.create_tables()
    return store.inventory()


def daily_load(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Load one day's companies, prices and flows, and return change counts per table."""
    store, tables = take_over(spark, data_dir, root)
    return exchange.summarize_changes(exchange.daily_load(store, tables, base_date))


def load_and_view_store(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Run the daily load and return each new bar with historical, monthly, flow and market data."""
    store, tables = take_over(spark, data_dir, root)
    exchange.daily_load(store, tables, base_date)
    return reports.market_overview(store, tables, base_date)


def load_company_info(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Upsert the companies listed on the base date and return the company table.

    Delisted companies are retained so their price history can still be joined to a name.
    """
    store, tables = take_over(spark, data_dir, root)
    universe = ticker_universe(tables["listings"], base_date)
    return exchange.load_companies(store, universe, base_date).after


def load_daily_price(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Upsert exchange bars since the price table's high-water mark and return the table.

    The feed sends multiple intraday versions of each bar; the latest complete version is stored.
    """
    store, tables = take_over(spark, data_dir, root)
    universe = ticker_universe(tables["listings"], base_date)
    return exchange.load_prices(store, tables["price_feed"], universe, base_date).after


def load_and_evaluate_rules(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
    codes: Codes = None,
) -> DataFrame:
    """Load one day's prices, then compute updated indicators, rule accounts and orders.

    ``codes`` filters only the evaluation; the load always covers all tickers.
    """
    store, _ = take_over(spark, data_dir, root)
    load_daily_price(spark, data_dir, base_date, store.root)
    return rule_standings(spark, store.root, codes)


def load_bar_files(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    downloads: str | None = None,
) -> DataFrame:
    """Upsert bars since 2022 from provider files of any layout and return the price table.

    Reads CSV files named by code from ``downloads`` if set, otherwise the ``provider_files`` table.
    """
    store, tables = take_over(spark, data_dir, root)
    files = (
        read_csv_folder(spark, downloads, "bars")
        if downloads
        else tables["provider_files"]
    )
    return backfills.load_bar_files(store, files).after


def repair_price_gaps(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill missing dates in the price table and report the source of each bar.

    Sources in priority order: exchange, portal, downloaded files, scraped pages.
    """
    return backfills.backfill_missing_bars(*take_over(spark, data_dir, root))


def repair_flow_gaps(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Run the daily load, backfill missing flows for stored bars and report each row's source.

    After a missed run, prices catch up automatically, but flows are loaded only for the base date.
    """
    store, tables = take_over(spark, data_dir, root)
    exchange.daily_load(store, tables, base_date)
    return backfills.backfill_missing_flows(store, tables, base_date)


def load_daily_agent(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Upsert one day's net buying by investor class and return the flow table.

    Tickers whose latest fetch is missing a class are skipped, with no fallback to older fetches.
    """
    store, tables = take_over(spark, data_dir, root)
    universe = ticker_universe(tables["listings"], base_date)
    return exchange.load_flows(
        store, tables["investor_trades"], universe, base_date
    ).after


def bootstrap_daily_price(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Load all bars since 2022 into an empty store and return the price table."""
    store = Store(spark, root)
    tables = Tables(spark, data_dir)
    store.create_tables()
    universe = ticker_universe(tables["listings"], base_date)
    return exchange.load_prices(store, tables["price_feed"], universe, base_date).after


def catch_up_prices(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Load each ticker from its own high-water mark and return a per-ticker summary.

    The daily load uses one start date for all tickers, so it never backfills a skipped ticker.
    """
    store, tables = take_over(spark, data_dir, root)
    universe = ticker_universe(tables["listings"], base_date)
    return exchange.catch_up_prices(store, tables["price_feed"], universe, base_date)


def ticker_high_water_marks(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Load one day's prices, then return each ticker's latest bar and its lag in trading days.

    A listed ticker that lags was skipped; ``catch_up_prices`` resumes from its high-water mark.
    """
    store, tables = take_over(spark, data_dir, root)
    universe = ticker_universe(tables["listings"], base_date)
    exchange.load_prices(store, tables["price_feed"], universe, base_date)
    return exchange.ticker_marks(store)


def append_new_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert exchange bars without overwriting and report the outcome of each feed record."""
    store, tables = take_over(spark, data_dir, root)
    return exchange.append_bars(store, tables["price_feed"])


def backfill_daily_agent(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Backfill flows from the multi-day history in provider files and return the flow table."""
    store, tables = take_over(spark, data_dir, root)
    return exchange.backfill_flows(store, tables["provider_files"], base_date).after
