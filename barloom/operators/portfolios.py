"""Backtest a screen's picks as an equal-weighted portfolio.

Holdings are first aggregated to one row per trading day, so the calendar bounds every window's size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_of, relative_change
from barloom.functions.windows import following
from barloom.operators.calendars import build_date_index
from barloom.schemas import BAR_KEY
from barloom.session import materialize


def backtest_picks(
    picks: DataFrame, prices: DataFrame, benchmark: DataFrame, holding_days: int
) -> DataFrame:
    """Compute daily holdings, return, value, drawdown and benchmark value from the first pick on.

    A ticker is held for ``holding_days`` trading days after each pick; overlapping picks count once.
    A missing price change counts as zero. ``benchmark`` must be a single series, and its close is
    forward-filled. Both the portfolio and the benchmark start at 100.
    """
    calendar = materialize(build_date_index(prices).select("date", "day_no"))
    day_no = F.col("day_no")
    holding_periods = picks.select(*BAR_KEY).join(F.broadcast(calendar), "date")
    holding_periods = materialize(
        holding_periods.withColumn(
            "until", F.least(day_no + holding_days, following(day_no))
        )
    )
    holdings = holding_periods.select(
        "code", F.explode(F.sequence(day_no + 1, "until")).alias("day_no")
    )
    daily_totals = (
        holdings.join(F.broadcast(calendar), "day_no")
        .join(prices.select(*BAR_KEY, "chg"), list(BAR_KEY), "left")
        .groupBy("date")
        .agg(
            F.count("*").alias("holdings"), F.sum("chg").cast("double").alias("change")
        )
    )

    cumulative_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    portfolio_value = 100 * F.product(1 + F.col("daily_return") / 100).over(
        cumulative_window
    )
    peak = F.max("portfolio_value").over(cumulative_window)
    return (
        calendar.join(benchmark.select("date", "close"), "date", "full")
        .withColumn("level", F.last("close", ignorenulls=True).over(cumulative_window))
        .filter(day_no >= holding_periods.agg(F.min("day_no")).scalar())
        .join(daily_totals, "date", "left")
        .withColumn("daily_return", F.zeroifnull(F.col("change") / F.col("holdings")))
        .withColumn("portfolio_value", portfolio_value)
        .select(
            "date",
            F.zeroifnull("holdings").alias("holdings"),
            "daily_return",
            "portfolio_value",
            relative_change("portfolio_value", peak).alias("drawdown"),
            percent_of("level", F.first("level").over(cumulative_window)).alias(
                "index_value"
            ),
        )
    )
