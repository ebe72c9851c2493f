"""Returns, drawdowns and rebasing of price series."""

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_change, percent_of, relative_change
from barloom.functions.windows import (
    following,
    lag,
    rolling_max,
    rolling_min,
    running_sum,
    whole_series,
)

BARS_PER_YEAR = 252


def daily_returns(bars: DataFrame, first: float | None = 0.0) -> DataFrame:
    """Add ``previous_close`` and ``daily_return`` in percent; the first bar's return is ``first``."""
    daily_return = F.when(F.col("previous_close").isNull(), F.lit(first)).otherwise(
        percent_change("close", "previous_close")
    )
    return bars.withColumn("previous_close", lag("close")).withColumn(
        "daily_return", daily_return
    )


def cumulative_returns(bars: DataFrame, first: float | None = 0.0) -> DataFrame:
    """Add the daily returns and ``cumulative_return``, their running sum without compounding."""
    cumulative_return = F.when(
        F.col("daily_return").isNotNull(), running_sum("daily_return")
    )
    return daily_returns(bars, first).withColumn("cumulative_return", cumulative_return)


def reindex_to_calendar(returns: DataFrame, calendar: Sequence[dt.date]) -> DataFrame:
    """Reindex cumulative returns to every ``calendar`` date within each series' date range.

    The calendar must be sorted and contain all dates of the series. Added rows have a null close and
    daily return, and a forward-filled cumulative return. Each bar is exploded into the rows up to
    the next bar, which avoids a join.
    """
    start_date = F.lit(min(calendar, default=None)).cast("date")
    offsets = [(day - calendar[0]).days for day in calendar]
    index_by_offset = _int_array(
        bisect_left(offsets, offset) for offset in range(max(offsets, default=0) + 1)
    )
    date_index = F.col("place")
    indexed = returns.withColumn(
        "place", index_by_offset[F.datediff("date", start_date)]
    ).withColumns(
        {
            "until": F.coalesce(following(date_index) - 1, date_index),
            "carried": running_sum("daily_return"),
        }
    )
    is_source_row = F.col("covered") == date_index
    return indexed.withColumn(
        "covered", F.explode_outer(F.sequence(date_index, "until"))
    ).select(
        "code",
        F.date_add(start_date, _int_array(offsets)[F.col("covered")]).alias("date"),
        *(
            F.when(is_source_row, F.col(name)).alias(name)
            for name in ("close", "daily_return")
        ),
        F.when(is_source_row, F.col("cumulative_return"))
        .otherwise(F.col("carried"))
        .alias("cumulative_return"),
    )


def _int_array(values: Iterable[int]) -> Column:
    """Build an integer array literal in one JVM call; ``lit`` makes several per value."""
    return F.expr(f"cast(array({', '.join(map(str, values))}) AS array<int>)")


def drawdowns(bars: DataFrame, column: str, period: int = BARS_PER_YEAR) -> DataFrame:
    """Add the rolling ``peak``, the ``drawdown`` from it and the period's ``max_drawdown``."""
    return (
        bars.withColumn("peak", rolling_max(column, period))
        .withColumn("drawdown", relative_change(column, "peak"))
        .withColumn("max_drawdown", rolling_min("drawdown", period))
    )


def rebase(bars: DataFrame, base_date: dt.date) -> DataFrame:
    """Add ``rebased``, the close as a percentage of the ``base_date`` close (null if missing)."""
    base_close = F.max(F.when(F.col("date") == base_date, F.col("close"))).over(
        whole_series()
    )
    return bars.withColumn("rebased", percent_of("close", base_close))
