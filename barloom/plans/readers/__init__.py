"""Parse downloaded files and scraped pages into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.windows import bar_number, bars_after
from barloom.jobs.validation import convert_bar_files, validate_bar_files
from barloom.operators.bars import get_latest_bars
from barloom.operators.indicators import moving_averages
from barloom.operators.investor_trades import unpivot_investor_classes
from barloom.schemas import BAR_KEY, OHLCV
from barloom.sources import provider_files, quote_pages
from barloom.sources.store import Store
from barloom.sources.tables import Tables


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded listing files in any supported header format."""
    return provider_files.listing_records(Tables(spark, data_dir)["provider_files"])


def read_bar_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return validated bars from all providers' price files, deduplicated by ticker and date.

    The latest file takes precedence. Invalid lines and files are recorded in ``bar_file_rejects``.
    """
    return validate_bar_files(
        Store(spark, root), Tables(spark, data_dir)["provider_files"]
    )


def strict_bar_conversion(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert price files to numeric types, rejecting a whole file if any value is invalid.

    The offending value is reported. Use this when a skipped line would be worse than a missing
    file. Lines from successfully converted files are written to ``converted_bars``.
    """
    return convert_bar_files(
        Store(spark, root), Tables(spark, data_dir)["provider_files"]
    )


def bar_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid price files and lines with their rejection reasons."""
    lines = provider_files.checked_bar_lines(Tables(spark, data_dir)["provider_files"])
    return provider_files.rejected_bar_lines(lines)


def read_flow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read net buying from the downloaded flow files per ticker, date and investor class."""
    return unpivot_investor_classes(
        provider_files.daily_flows(Tables(spark, data_dir)["provider_files"])
    )


def plan_quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quote pages needed for each ticker, flagging those already fetched."""
    return quote_pages.build_fetch_plan(Tables(spark, data_dir)["quote_pages"])


def scrape_quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticker's daily bars from its scraped quote pages."""
    return quote_pages.parse_quote_bars(Tables(spark, data_dir)["quote_pages"])


def scraped_candle_table(
    spark: SparkSession, data_dir: str, candles: int = 250, recent: int = 30
) -> DataFrame:
    """Return the latest scraped candles with 20- and 60-bar moving averages.

    The averages are computed over the returned candles only.
    """
    latest_bars = get_latest_bars(scrape_quote_history(spark, data_dir), candles)
    return moving_averages(latest_bars, (20, 60)).select(
        *BAR_KEY,
        bar_number().alias("bar_no"),
        *OHLCV,
        "ma20",
        "ma60",
        (bars_after() < recent).alias("recent"),
    )
