"""Window expressions over date-ordered series. Periods count bars, not calendar days.

They share the same partitioning and ordering, so any number of them needs only one shuffle.
"""

import math
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from barloom.functions.numeric import ColumnOrName

Keys = tuple[str, ...]

TICKER = ("code",)

# Up to this many rows, Spark's native sliding frame is faster than any workaround.
_MAX_SHORT_FRAME_ROWS = 32


@cache
def in_date_order(keys: Keys = TICKER) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


@cache
def so_far(keys: Keys = TICKER) -> WindowSpec:
    """Return a cumulative window covering the current row and all preceding rows."""
    return in_date_order(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


@cache
def whole_series(keys: Keys = TICKER) -> WindowSpec:
    """Return an unbounded window covering the entire series."""
    return in_date_order(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def last_bars(period: int) -> WindowSpec:
    """Return a trailing window of ``period`` rows, including the current row."""
    if period < 1:
        raise ValueError(f"a period must be at least one bar, not {period}")
    return in_date_order().rowsBetween(1 - period, Window.currentRow)


def bar_number() -> Column:
    """Return the 1-based row number within the series, oldest first."""
    return F.row_number().over(in_date_order())


def bars_after() -> Column:
    """Count the rows that follow the current row in its series."""
    return F.count("*").over(whole_series()) - bar_number()


def lag(value: ColumnOrName, offset: int = 1, keys: Keys = TICKER) -> Column:
    """Return the value ``offset`` rows before the current row."""
    return F.lag(value, offset).over(in_date_order(keys))


def following(value: ColumnOrName, offset: int = 1, keys: Keys = TICKER) -> Column:
    """Return the value ``offset`` rows after the current row."""
    return F.lead(value, offset).over(in_date_order(keys))


def running_sum(value: ColumnOrName, keys: Keys = TICKER) -> Column:
    """Return the cumulative sum, ignoring nulls."""
    return F.sum(value).over(so_far(keys))


def fill_forward(value: ColumnOrName, keys: Keys = TICKER) -> Column:
    """Fill nulls with the most recent non-null value."""
    return F.last(value, ignorenulls=True).over(so_far(keys))


def previous_non_null(value: ColumnOrName, keys: Keys = TICKER) -> Column:
    """Return the last non-null value before the current row."""
    preceding_window = in_date_order(keys).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(value, ignorenulls=True).over(preceding_window)


def fill_backward(value: ColumnOrName, keys: Keys = TICKER) -> Column:
    """Fill nulls with the next non-null value.

    Sorts by descending date because an unbounded following frame takes quadratic time.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("date"))
    window = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(window)


def is_exact_numeric(df: DataFrame, column: str) -> bool:
    """Check whether the column is integral or decimal, so its sums have no floating-point error."""
    return isinstance(df.schema[column].dataType, IntegralType | DecimalType)


def rolling_sum(df: DataFrame, column: str, period: int) -> Column:
    """Return the sum of the last ``period`` values, or null if any is missing.

    Spark recomputes a sliding frame for every row. For exact numeric types, a running sum of the
    values entering the frame minus those leaving it gives the same result at constant cost per row.
    """
    window = last_bars(period)
    if not is_exact_numeric(df, column):
        return F.when(
            F.count(column).over(window) == period, F.sum(column).over(window)
        )
    entering = F.col(column)
    leaving = lag(column, period)
    non_null_count = running_sum(
        entering.isNotNull().cast("int") - leaving.isNotNull().cast("int")
    )
    return F.when(
        non_null_count == period,
        running_sum(F.zeroifnull(entering) - F.zeroifnull(leaving)),
    )


def rolling_mean(df: DataFrame, column: str, period: int) -> Column:
    """Return the mean of the last ``period`` values, or null if any is missing."""
    return rolling_sum(df, column, period).cast("double") / period


def sum_over_months(value: Column, months: int) -> Column:
    """Sum an exact numeric value over the trailing ``months`` months, through the current row.

    The range starts after the same day ``months`` months earlier. Indexing dates as if every month
    had 31 days puts that day at a fixed offset. Nonexistent dates have no rows, which gives the
    usual end-of-month clamping.
    """
    day_index = (F.year("date") * 12 + F.month("date")) * 31 + F.dayofmonth("date")
    window = Window.partitionBy(*TICKER).orderBy(day_index)
    cumulative_sum, expired_sum = (
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, -31 * months)
    )
    return cumulative_sum - F.zeroifnull(expired_sum)


def rolling_max(value: ColumnOrName, period: int) -> Column:
    """Return the maximum of the last ``period`` values, allowing partial windows."""
    return _rolling_extreme(value, period, F.max, F.greatest)


def rolling_min(value: ColumnOrName, period: int) -> Column:
    """Return the minimum of the last ``period`` values, allowing partial windows."""
    return _rolling_extreme(value, period, F.min, F.least)


def _rolling_extreme(
    value: ColumnOrName,
    period: int,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[..., Column],
) -> Column:
    """Compute a rolling minimum or maximum, splitting a long frame into lagged short frames.

    This takes about 2 * sqrt(period) steps per row.
    """
    if period <= _MAX_SHORT_FRAME_ROWS:
        return aggregate(value).over(last_bars(period))
    block_size = math.isqrt(2 * period)
    block_extreme = aggregate(value).over(last_bars(block_size))
    offsets = [*range(0, period - block_size, block_size), period - block_size]
    return combine(*(lag(block_extreme, offset) for offset in offsets))
