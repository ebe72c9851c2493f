"""Snapshots of listed securities, their attributes and their change history."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.text import is_digits
from barloom.functions.windows import fill_forward, following, lag
from barloom.operators.calendars import build_date_index
from barloom.operators.versions import get_latest_rows
from barloom.schemas import BAR_KEY

# The markets covered by exchange loads, and the name substring that identifies a warrant.
MAIN_MARKETS = ("KOSPI", "KOSDAQ")
WARRANT_MARKER = "WR"

UNKNOWN = "unknown"
PROFILE_COLUMNS = ("code", "market", "name", "sector", "industry")


def get_snapshot(listings: DataFrame, day: dt.date | Column) -> DataFrame:
    """Return one row per code listed on ``day``, with corrections applied."""
    snapshot = listings.filter(F.col("date") == day)
    return get_latest_rows(snapshot, ["code"], "listing_id").select(*PROFILE_COLUMNS)


def get_latest_snapshot(listings: DataFrame) -> DataFrame:
    """Return the snapshot for the latest date."""
    return get_snapshot(listings, listings.agg(F.max("date")).scalar())


def ticker_universe(
    listings: DataFrame, day: dt.date, markets: Sequence[str] = MAIN_MARKETS
) -> DataFrame:
    """Return the code, name and market of tickers listed on ``day`` in one of ``markets``."""
    tickers = get_snapshot(listings, day).filter(F.col("market").isin(*markets))
    return tickers.select("code", "name", "market")


def numeric_universe(listings: DataFrame) -> DataFrame:
    """Return code, name and market for all-digit codes in the latest snapshot, in any market."""
    tickers = get_latest_snapshot(listings).filter(is_digits(F.col("code")))
    return tickers.select("code", "name", "market")


def clean_listing(listing: DataFrame) -> DataFrame:
    """Drop warrants and rows with a null name; replace apostrophes in ``industry`` with spaces."""
    stocks = listing.filter(~F.col("name").contains(WARRANT_MARKER))
    return stocks.withColumn("industry", F.replace("industry", F.lit("'"), F.lit(" ")))


def search(listing: DataFrame, term: str, column: str = "industry") -> DataFrame:
    """Return the rows whose ``column`` contains ``term`` as a literal substring."""
    return listing.filter(F.col(column).contains(term))


def with_market(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each code's ``market`` from the company table, defaulting to ``unknown``."""
    joined = df.join(companies.select("code", "market"), "code", "left")
    return joined.fillna({"market": UNKNOWN})


def get_latest_sectors(listings: DataFrame) -> DataFrame:
    """Return each code's ``sector`` from the latest snapshot that contains the code."""
    sectors = listings.select(*BAR_KEY, "listing_id", "sector")
    return get_latest_rows(sectors, ["code"], "date", "listing_id").select(
        "code", "sector"
    )


def with_sector_as_of(series: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the ``sector`` of each code's latest listing on or before the row's date.

    The as-of join is implemented as a union and a forward fill, so a row never matches more than
    one listing.
    """
    sectors = get_latest_rows(listings, BAR_KEY, "listing_id").select(
        *BAR_KEY, F.coalesce("sector", F.lit(UNKNOWN)).alias("sector")
    )
    combined = series.unionByName(sectors, allowMissingColumns=True)
    as_of_window = Window.partitionBy("code").orderBy("date")
    filled = combined.withColumn(
        "as_of", F.last("sector", ignorenulls=True).over(as_of_window)
    )
    return filled.filter(F.col("sector").isNull()).select(
        *series.columns, F.coalesce("as_of", F.lit(UNKNOWN)).alias("sector")
    )


def build_listing_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each code's name, market and sector.

    Each row covers consecutive snapshots with unchanged attributes. ``valid_to`` is the first
    snapshot after that period, or null if it is still current. ``ended_by`` records whether the
    code was ``changed`` or ``delisted`` on that date.
    """
    attributes = F.struct("name", "market", "sector")
    snapshots = get_latest_rows(listings.drop("industry"), BAR_KEY, "listing_id").join(
        F.broadcast(build_date_index(listings)), "date"
    )
    continues_period = (lag("next_date") == F.col("date")) & (
        lag(attributes) == attributes
    )
    stays_listed = following("date").eqNullSafe(F.col("next_date"))
    flagged = snapshots.withColumns(
        {
            "valid_from": fill_forward(
                F.when(~continues_period.eqNullSafe(True), F.col("date"))
            ),
            "stays_listed": stays_listed,
            "unchanged": following(attributes).eqNullSafe(attributes),
        }
    )
    end_reason = F.when(F.col("stays_listed"), "changed").otherwise("delisted")
    return flagged.filter(~(F.col("stays_listed") & F.col("unchanged"))).select(
        "code",
        "name",
        "market",
        "sector",
        "valid_from",
        F.col("next_date").alias("valid_to"),
        F.when(F.col("next_date").isNotNull(), end_reason).alias("ended_by"),
    )
