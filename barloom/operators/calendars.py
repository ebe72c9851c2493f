"""Trading calendars and date ranges."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def between(
    df: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Return rows dated from ``start`` to ``end``, inclusive. Both bounds are optional."""
    if start:
        df = df.filter(F.col("date") >= start)
    if end:
        df = df.filter(F.col("date") <= end)
    return df


def filter_by_date(df: DataFrame, day: dt.date) -> DataFrame:
    """Return the rows for a single date."""
    return df.filter(F.col("date") == day)


def is_in_dates(dates: Collection[dt.date], column: str = "date") -> Column:
    """Return a predicate that checks whether a date column is in ``dates``.

    Built as a SQL expression because ``isin`` makes several JVM calls per date.
    """
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"`{column}` IN ({date_literals})") if dates else F.lit(False)


def filter_trailing_months(df: DataFrame, base_date: dt.date, months: int) -> DataFrame:
    """Return rows in the ``months`` calendar months through ``base_date``, start date excluded."""
    date = F.col("date")
    return df.filter(
        (date > F.add_months(F.lit(base_date), -months)) & (date <= base_date)
    )


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[dt.date]:
    """Collect the sorted distinct dates: at most one per calendar day, regardless of table size."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def build_date_index(df: DataFrame) -> DataFrame:
    """Return the distinct dates with a zero-based ``day_no``, ``next_date`` and ``last_date``.

    There is at most one row per calendar day regardless of table size, so it is safe to broadcast.
    """
    dates = (
        df.select("date")
        .distinct()
        .agg(F.sort_array(F.collect_list("date")).alias("dates"))
    )
    return dates.select("dates", F.posexplode("dates").alias("day_no", "date")).select(
        "date",
        "day_no",
        F.get("dates", F.col("day_no") + 1).alias("next_date"),
        F.element_at("dates", -1).alias("last_date"),
    )
