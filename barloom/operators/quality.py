"""Data quality checks: profiling, gap detection and reconciliation between sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from barloom.functions.numeric import all_present, is_finite, sum_columns
from barloom.functions.windows import following
from barloom.operators.calendars import build_date_index
from barloom.schemas import BAR_KEY, INVESTOR_CLASSES, INVESTOR_LABELS, OHLCV
from barloom.session import materialize

_STATISTICS = {
    "min_value": F.min,
    "max_value": F.max,
    "mean_value": F.avg,
    "std_dev": F.stddev_samp,
}


def profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per column with its type, counts and, for ``measures``, summary statistics.

    Statistics use only finite values, and NaN counts as missing. All columns are profiled in a
    single scan.
    """

    def profile_column(field: StructField) -> Column:
        value = F.col(field.name)
        is_present = value.isNotNull()
        if isinstance(field.dataType, DoubleType | FloatType):
            is_present &= ~F.isnan(value)
        if field.name in measures:
            finite_value = F.when(is_finite(field.name), value.cast("double"))
            statistics = [
                aggregate(finite_value).alias(name)
                for name, aggregate in _STATISTICS.items()
            ]
        else:
            statistics = [
                F.lit(None).cast("double").alias(name) for name in _STATISTICS
            ]
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(is_present).alias("non_null"),
            *statistics,
        )

    profiles = df.agg(F.array(*map(profile_column, df.schema)).alias("columns"))
    return profiles.select(F.inline_outer("columns"))


def sketch_feed(feed: DataFrame) -> DataFrame:
    """Count rows and approximate the distinct codes and volume quartiles per provider and date.

    Both sketches are fixed-size and mergeable across tasks. The distinct count has a standard error
    of about 1 percent, and a quartile's rank error is at most 0.1 percent.
    """
    hashed_code = F.when(F.col("code").isNotNull(), F.xxhash64("code"))
    percentiles = (25, 50, 75)
    quartiles = F.percentile_approx("volume", [p / 100 for p in percentiles], 1_000)
    return (
        feed.filter(F.col("date").isNotNull())
        .groupBy("provider", "date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed_code, 13)).alias("codes"),
            *(
                F.get(quartiles, i).alias(f"volume_p{p}")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def find_missing_date_ranges(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Find the ranges of consecutive trading days on which a ticker has no bar.

    Trading days are the dates on which any ticker has a bar. Each ticker is checked from its first
    bar to its last bar or its company's ``last_update``, whichever is later. ``at_end`` flags a
    trailing gap.
    """
    calendar = materialize(build_date_index(prices))
    next_bar_date = F.col("resumes")
    candidate_gaps = (
        prices.select(*BAR_KEY, following("date").alias("resumes"))
        .join(F.broadcast(calendar), "date")
        .filter(~F.col("next_date").eqNullSafe(next_bar_date))
        .join(companies.select("code", "last_update"), "code", "left")
    )
    expected_through = F.coalesce(F.date_sub(next_bar_date, 1), "last_update")
    gaps = candidate_gaps.filter(expected_through >= F.col("next_date")).withColumn(
        "day", F.least(expected_through, "last_date")
    )
    covered_dates = F.sequence("date", F.coalesce(F.date_sub("next_date", 1), "date"))
    trading_day_lookup = calendar.select(
        F.explode(covered_dates).alias("day"),
        F.col("date").alias("gap_end"),
        F.col("day_no").alias("end_day_no"),
    )
    return gaps.join(F.broadcast(trading_day_lookup), "day").select(
        "code",
        F.col("next_date").alias("gap_start"),
        "gap_end",
        (F.col("end_day_no") - F.col("day_no")).cast("long").alias("missing_days"),
        next_bar_date.isNull().alias("at_end"),
    )


def find_bar_faults(prices: DataFrame) -> DataFrame:
    """Return one row per bar and failed check (``fault``). Zeros from a trading halt are valid."""
    low, high = F.col("low"), F.col("high")
    is_out_of_range = (F.least("open", "close") < low) | (
        F.greatest("open", "close") > high
    )
    return _explode_failed_checks(
        prices,
        missing_value=~all_present(*OHLCV, "chg"),
        negative_value=F.least(*OHLCV) < 0,
        high_below_low=high < low,
        outside_range=(low > 0) & (low <= high) & is_out_of_range,
    )


def find_flow_faults(flows: DataFrame) -> DataFrame:
    """Return one row per flow and failed check (``fault``). Investor classes must net to zero."""
    net_total = sum_columns(*INVESTOR_CLASSES)
    return _explode_failed_checks(
        flows,
        missing_value=~all_present(*INVESTOR_LABELS),
        wrong_total=net_total != F.col("tot"),
        unbalanced=net_total != 0,
    )


def _explode_failed_checks(df: DataFrame, **checks: Column) -> DataFrame:
    labels = F.array(*(F.when(failed, name) for name, failed in checks.items()))
    return df.select(*BAR_KEY, F.explode(labels).alias("fault")).filter(
        all_present("fault")
    )


def flow_coverage(prices: DataFrame, flows: DataFrame) -> DataFrame:
    """Count the tickers per date that have a bar, flows, or only one of the two.

    The price load catches up after a missed nightly run but the flow load does not, and the reports
    silently skip those days. Use this to find the dates to backfill.
    """
    bar_keys = prices.select(*BAR_KEY, F.lit(True).alias("bar"))
    flow_keys = flows.select(*BAR_KEY, F.lit(True).alias("flow"))
    joined = bar_keys.join(flow_keys, list(BAR_KEY), "full")
    return joined.groupBy("date").agg(
        F.count("bar").alias("bars"),
        F.count("flow").alias("flows"),
        F.count_if(F.col("flow").isNull()).alias("bars_without_flows"),
        F.count_if(F.col("bar").isNull()).alias("flows_without_bars"),
    )


def compare_flows(file_flows: DataFrame, trade_flows: DataFrame) -> DataFrame:
    """Return the mismatched net values for the (code, date) keys present in both sources."""
    joined = file_flows.alias("files").join(trade_flows.alias("trades"), list(BAR_KEY))
    pairs = (
        F.struct(
            F.lit(name).alias("investor_class"),
            F.col(f"files.{name}").alias("file_net"),
            F.col(f"trades.{name}").alias("trades_net"),
        )
        for name in INVESTOR_LABELS
    )
    unpivoted = joined.select(*BAR_KEY, F.inline(F.array(*pairs)))
    file_net = F.col("file_net")
    trades_net = F.col("trades_net")
    return unpivoted.filter(~file_net.eqNullSafe(trades_net)).withColumn(
        "difference", F.try_subtract(file_net, trades_net)
    )


def compare_bars(scraped: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the equal, different and unmatched bars between the sources for each scraped ticker."""

    def pack_ohlcv(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(*BAR_KEY, F.struct(*OHLCV).alias(name))

    joined = pack_ohlcv(scraped, "scraped").join(
        pack_ohlcv(stored, "stored"), list(BAR_KEY), "full"
    )
    is_mismatch = F.col("scraped") != F.col("stored")
    counts = joined.groupBy("code").agg(
        F.count_if(~is_mismatch).alias("same"),
        F.count_if(is_mismatch).alias("different"),
        F.count_if(F.col("stored").isNull()).alias("only_scraped"),
        F.count_if(F.col("scraped").isNull()).alias("only_stored"),
        F.min(F.when(is_mismatch, F.col("date"))).alias("first_different"),
    )
    return counts.filter(F.col("same") + F.col("different") + F.col("only_scraped") > 0)
