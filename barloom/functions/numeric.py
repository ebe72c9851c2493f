"""Arithmetic expressions that return null for undefined results instead of an error or NaN."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(column: str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.expr(f"`{column}` IS NOT NULL AND abs(double(`{column}`)) < double('inf')")


def all_present(*columns: str) -> Column:
    """Check whether all columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def all_positive(*columns: str) -> Column:
    """Check whether all columns are greater than zero."""
    return F.expr(" AND ".join(f"`{name}` > 0" for name in columns))


def sum_columns(*columns: ColumnOrName) -> Column:
    """Sum the columns row-wise, returning null if any is null."""
    return reduce(operator.add, map(as_column, columns))


def sum_ignoring_nulls(*columns: ColumnOrName) -> Column:
    """Sum the columns row-wise, treating nulls as zero."""
    return sum_columns(*map(F.zeroifnull, columns))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the fractional change from ``old`` to ``new``, or null if ``old`` is zero."""
    return F.try_divide(new, old) - 1


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is zero."""
    return relative_change(new, old) * 100


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``, preserving nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )
