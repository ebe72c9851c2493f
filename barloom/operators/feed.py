"""Convert price deliveries to bars: validation, unit conversion and deduplication."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present, is_finite
from barloom.operators.calendars import filter_by_date
from barloom.operators.skew import join_lookup_table
from barloom.operators.versions import get_latest_rows
from barloom.schemas import BAR_KEY, OHLCV, PERCENT
from barloom.session import materialize

EXCHANGE = "exchange"
PORTAL = "portal"

# A ticker is skewed if its deliveries exceed this row count or this fraction of the batch. Sorting
# them in a single task would cause memory pressure or create a straggler.
BUSY_ROWS, BUSY_SHARE = 100_000, 0.01

_DELIVERY_COLUMNS = ("feed_id", *BAR_KEY, *OHLCV, "chg")


def filter_by_provider(feed: DataFrame, provider: str) -> DataFrame:
    """Return the deliveries from the given provider."""
    return feed.filter(F.col("provider") == provider)


def _is_change_in_range(percent_per_unit: int = 1) -> Column:
    """Check that ``chg`` is finite and fits the stored decimal type once converted to percent."""
    return F.abs("chg") < 10.0 ** (PERCENT.precision - PERCENT.scale) / percent_per_unit


def exchange_deliveries(feed: DataFrame) -> DataFrame:
    """Return complete exchange deliveries. ``chg`` is in percent and is still a double."""
    is_complete = all_present(*BAR_KEY, *OHLCV, "traded_value") & _is_change_in_range()
    return (
        filter_by_provider(feed, EXCHANGE)
        .filter(is_complete)
        .select(*_DELIVERY_COLUMNS)
    )


def portal_deliveries(feed: DataFrame) -> DataFrame:
    """Return complete portal deliveries. ``chg`` is a fraction."""
    is_complete = all_present(*BAR_KEY, *OHLCV) & is_finite("chg")
    return (
        filter_by_provider(feed, PORTAL).filter(is_complete).select(*_DELIVERY_COLUMNS)
    )


def portal_bars(feed: DataFrame, universe: DataFrame | None = None) -> DataFrame:
    """Return the latest portal bars whose ``chg`` fits the price table, converted to percent.

    The fraction is rounded to seven decimals before it is scaled, so that the product is exact.
    """
    bars = get_latest_deliveries(
        portal_deliveries(feed).filter(_is_change_in_range(100)), universe
    )
    return bars.withColumn(
        "chg", (F.col("chg").cast("decimal(20,7)") * 100).cast(PERCENT)
    )


def get_latest_deliveries(
    deliveries: DataFrame, universe: DataFrame | None = None
) -> DataFrame:
    """Return the latest delivery per code and date, optionally restricted to ``universe``.

    Rows are deduplicated before the join, so a heavily polled ticker cannot skew it.
    """
    bars = get_latest_rows(deliveries, BAR_KEY, "feed_id")
    return bars if universe is None else bars.join(universe, "code", "left_semi")


def get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery per code and date by reversing the ``feed_id`` order."""
    return get_latest_rows(deliveries, BAR_KEY, F.bitwise_not("feed_id"))


def validate_deliveries(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Return exchange deliveries with their first rejection ``reason``, or null if valid."""
    listed_codes = universe.select("code", F.lit(True).alias("listed"))
    joined = join_lookup_table(
        filter_by_provider(feed, EXCHANGE), listed_codes, ["code"], "feed_id"
    )
    reason = (
        F.when(~all_present(*BAR_KEY), "missing_key")
        .when(F.col("listed").isNull(), "not_listed")
        .when(~all_present(*OHLCV, "traded_value", "chg"), "missing_value")
        .when(~_is_change_in_range(), "bad_change")
    )
    return joined.select(*feed.columns, reason.alias("reason"))


def get_accepted_deliveries(validated: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation, deduplicated."""
    return validated.filter(F.col("reason").isNull()).drop("reason").distinct()


def get_rejected_deliveries(
    validated: DataFrame, universe: DataFrame, base_date: dt.date
) -> DataFrame:
    """Return invalid deliveries, plus ``no_bar`` for tickers with no valid one on ``base_date``."""
    is_valid = F.col("reason").isNull()
    delivered_codes = (
        filter_by_date(validated.filter(is_valid), base_date).select("code").distinct()
    )
    missing_bars = universe.join(delivered_codes, "code", "left_anti").select(
        "code", F.lit(base_date).alias("date"), F.lit("no_bar").alias("reason")
    )
    rejected = (
        validated.filter(~is_valid).select("feed_id", *BAR_KEY, "reason").distinct()
    )
    return rejected.unionByName(missing_bars, allowMissingColumns=True)


def classify_arrivals(deliveries: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Classify each new delivery's ``arrival`` as ``fresh``, ``resent`` or ``late``.

    The label compares its date with the latest date previously delivered for the same code.
    ``watermarks`` holds each code's ``last_date`` and ``last_feed_id`` from earlier batches;
    deliveries up to that id were already processed and are dropped.

    Most tickers' deliveries are shuffled once, by code, and compared in order. Skewed tickers are
    spread across tasks, which costs a few extra shuffles of their rows only.
    """
    deliveries = deliveries.select("feed_id", *BAR_KEY)
    flagged = join_lookup_table(
        deliveries, _find_skewed_tickers(deliveries), ["code"], "feed_id"
    )
    regular = flagged.filter(F.isnull("busy")).drop("busy")
    skewed = flagged.filter("busy").drop("busy")
    watermarks = watermarks.select("code", "last_date", "last_feed_id")
    compared = _compare_with_prior_deliveries(regular, watermarks).unionByName(
        _compare_skewed_deliveries(skewed, watermarks)
    )
    date, feed_id = F.col("date"), F.col("feed_id")
    arrival = (
        F.when(F.col("overtaken") | (date < F.col("last_date")), "late")
        .when(F.col("repeated") | (date == F.col("last_date")), "resent")
        .otherwise("fresh")
    )
    is_new = F.col("last_feed_id").isNull() | (feed_id > F.col("last_feed_id"))
    return compared.filter(is_new).select("feed_id", *BAR_KEY, arrival.alias("arrival"))


def _find_skewed_tickers(deliveries: DataFrame) -> DataFrame:
    """Return the codes that exceed the skew threshold in this batch, flagged as ``busy``."""
    row_counts = materialize(deliveries.groupBy("code").count())
    (total_rows,) = row_counts.agg(F.zeroifnull(F.sum("count"))).first()
    is_skewed = F.col("count") > min(BUSY_ROWS, BUSY_SHARE * total_rows)
    return row_counts.select("code", is_skewed.alias("busy")).filter("busy")


def _compare_with_prior_deliveries(
    deliveries: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Deduplicate deliveries, compare each with its code's prior ones and join the watermarks.

    A delivery is ``overtaken`` if a prior one has a later date, or else ``repeated`` if one has the
    same date. Both flags are null if its id, code or date is missing.
    """
    date, feed_id = F.col("date"), F.col("feed_id")
    window = Window.partitionBy("code").orderBy(feed_id.asc_nulls_last(), date)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    max_prior_date = F.when(
        all_present("feed_id", "code"), F.max(date).over(prior_window)
    )
    same_id, same_date = (
        F.lag(key).over(window).eqNullSafe(key) for key in (feed_id, date)
    )
    is_duplicate = (F.row_number().over(window) > 1) & same_id & same_date
    return (
        deliveries.withColumns({"reached": max_prior_date, "is_copy": is_duplicate})
        .filter(~F.col("is_copy"))
        .withColumns(
            {"overtaken": date < F.col("reached"), "repeated": date == F.col("reached")}
        )
        .join(watermarks, "code", "left")
        .drop("reached", "is_copy")
    )


def _compare_skewed_deliveries(
    deliveries: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Compare deliveries with prior ones for tickers too large to sort in a single task.

    A delivery is ``overtaken`` if and only if a later date was first delivered before it, so only
    the first delivery per code and date needs sorting.
    """
    date, feed_id = F.col("date"), F.col("feed_id")
    later_dates_window = (
        Window.partitionBy("code")
        .orderBy(date.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deliveries = materialize(deliveries.distinct())
    first_deliveries = (
        deliveries.groupBy(*BAR_KEY)
        .agg(F.min(feed_id).alias("first_id"))
        .withColumn("overtaken_at", F.min("first_id").over(later_dates_window))
        .join(watermarks, "code", "left")
    )
    flags = {
        "overtaken": feed_id > F.col("overtaken_at"),
        "repeated": feed_id > F.col("first_id"),
    }
    joined = join_lookup_table(deliveries, first_deliveries, BAR_KEY, "feed_id")
    return joined.withColumns(flags).drop("first_id", "overtaken_at")
