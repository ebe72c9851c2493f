"""Daily cross-sectional market statistics: breadth, rankings and sector indices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.functions.windows import rolling_max, running_sum
from barloom.operators import indicators
from barloom.operators.calendars import build_date_index
from barloom.operators.listings import with_market, with_sector_as_of
from barloom.operators.returns import BARS_PER_YEAR
from barloom.schemas import BAR_KEY


def compute_market_breadth(
    prices: DataFrame,
    companies: DataFrame,
    period: int = 20,
    peak_bars: int = BARS_PER_YEAR,
) -> DataFrame:
    """Count advancers, decliners, closes above their SMA and rolling highs per market and day."""
    bars = prices.filter(all_present("close")).select(
        *BAR_KEY, "close", F.signum("chg").alias("direction")
    )
    flagged = bars.withColumns(
        {
            "above": indicators.side_of_average(bars, period) > 0,
            "at_peak": F.col("close") == rolling_max("close", peak_bars),
        }
    )
    daily_counts = (
        with_market(flagged, companies)
        .groupBy("market", "date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(F.col("direction") > 0).alias("advancers"),
            F.count_if(F.col("direction") < 0).alias("decliners"),
            F.count_if("above").alias(f"above_ma{period}"),
            F.count_if("at_peak").alias("at_peak"),
        )
    )
    net_advances = F.col("advancers") - F.col("decliners")
    return daily_counts.withColumn(
        "advance_decline_line", running_sum(net_advances, ("market",))
    )


def lowest_disparities(
    bars: DataFrame, period: int = 60, places: int = 10
) -> DataFrame:
    """Return each day's ``places`` lowest-disparity tickers, breaking ties by ascending code.

    Spark applies the limit in every task before the shuffle by date, so a day's full cross-section
    never ends up in a single partition.
    """
    with_disparity = indicators.disparities(
        indicators.moving_averages(bars, [period]), [period]
    )
    eligible = with_disparity.filter(F.col(f"ma{period}") > 0).withColumnRenamed(
        f"disparity{period}", "disparity"
    )
    rank = F.row_number().over(Window.partitionBy("date").orderBy("disparity", "code"))
    ranked = eligible.select("date", rank.alias("place"), "code", "close", "disparity")
    return ranked.filter(F.col("place") <= places)


def sector_indices(
    prices: DataFrame, market_caps: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compute each sector's daily cap-weighted return, excess return over the market and index.

    Tickers are weighted by the previous trading day's market cap and assigned to their sector as of
    each date. A ticker without a price change or a positive weight is excluded that day. Indices
    have a base value of 100. Partial aggregation in each task prevents skew from large sectors.
    """
    calendar = F.broadcast(
        build_date_index(prices).select("date", "next_date").dropna()
    )
    weights = (
        market_caps.filter(F.col("market_cap") > 0)
        .join(calendar, "date")
        .groupBy("code", F.col("next_date").alias("date"))
        .agg(F.max("market_cap").cast("double").alias("weight"))
    )
    changes = prices.filter(all_present("chg")).select(
        *BAR_KEY, F.col("chg").cast("double")
    )
    constituents = with_sector_as_of(changes.join(weights, list(BAR_KEY)), listings)
    daily_totals = constituents.groupBy("sector", "date").agg(
        F.count("*").alias("members"),
        F.sum(F.col("chg") * F.col("weight")).alias("gain"),
        F.sum("weight").alias("weight"),
    )
    sector_return = F.col("gain") / F.col("weight")
    date_window = Window.partitionBy("date")
    market_return = F.sum("gain").over(date_window) / F.sum("weight").over(date_window)
    cumulative_window = Window.partitionBy("sector").orderBy("date")
    return daily_totals.select(
        "sector",
        "date",
        "members",
        sector_return.alias("daily_return"),
        (sector_return - market_return).alias("excess_return"),
        (100 * F.product(1 + sector_return / 100).over(cumulative_window)).alias(
            "index_value"
        ),
    )
