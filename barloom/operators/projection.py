"""Generic DataFrame union and projection helpers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_with_label(label_column: str, **tables: DataFrame) -> DataFrame:
    """Union the tables by column name, prepending ``label_column`` with each row's source table."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once.

    Spark inlines a column's expression at every reference in downstream filters and projections.
    The optimizer cannot inline across a generator, so the values are passed through a single-row
    generator as an optimization barrier.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    )
