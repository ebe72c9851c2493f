"""Builders for small test inputs. All codes, names and prices are synthetic."""

import datetime as dt
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

QUOTE_HEADER = ("날짜", "종가", "전일비", "시가", "고가", "저가", "거래량")


def day(day_of_year: int) -> dt.date:
    """Return the date for a 1-based day of the year in 2023."""
    return dt.date(2022, 12, 31) + dt.timedelta(days=int(day_of_year))


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from row tuples."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Build a DataFrame from row tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ticker_df(
    spark: SparkSession, code: str = "A", **columns: Sequence
) -> DataFrame:
    """Build a single-ticker DataFrame with one row per day from lists of column values."""
    num_rows = len(next(iter(columns.values())))
    keys = {"code": [code] * num_rows, "date": [day(i + 1) for i in range(num_rows)]}
    return spark.createDataFrame(pa.table(keys | columns))


def values(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by code and date."""
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: (row.code, row.date))
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_quote_page(
    rows: Iterable[Sequence],
    last_page: int | str | None = None,
    header: Sequence = QUOTE_HEADER,
) -> str:
    """Build an HTML page with a quote table and, if ``last_page`` is given, a pagination link."""
    head = "".join(f"<th>{name}</th>" for name in header)
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    link = f'<td class="pgRR"><a href="/daily?code=1&amp;page={last_page}">끝</a></td>'
    pager = f"<table><tr>{link if last_page is not None else ''}</tr></table>"
    return f"<html><body><table><tr>{head}</tr>{body}</table>{pager}</body></html>"
