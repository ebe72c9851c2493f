"""Extension points for user-defined indicators, statistics and row rules.

The callables run on the executors over Arrow batches and receive only the requested columns.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from barloom.functions.numeric import ColumnOrName, as_column
from barloom.schemas import BAR_KEY, DOUBLE, LONG, TEXT, schema_of


def apply_indicator(
    bars: DataFrame,
    indicator: Callable[..., ArrayLike],
    columns: Sequence[str] = ("close",),
    name: str = "indicator_value",
    **kwargs: Any,
) -> DataFrame:
    """Apply a series-to-series function, returning code, date, ``columns`` and its value per bar.

    ``indicator(*arrays, **kwargs)`` receives one NumPy array per column with one ticker's values,
    oldest first, and must return an array of the same length. NaN becomes null.
    """

    def evaluate(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        values = np.asarray(indicator(*_arrays(series, columns), **kwargs), dtype=float)
        if values.shape != (len(series),):
            raise ValueError(
                f"the indicator turned {len(series)} bars into shape {values.shape}"
            )
        return series.append_column(name, pa.array(values, from_pandas=True))

    inputs = bars.select(*BAR_KEY, *columns)
    schema = StructType([*inputs.schema, StructField(name, DOUBLE)])
    return inputs.groupBy("code").applyInArrow(evaluate, schema)


def apply_statistic(
    series: DataFrame,
    statistic: Callable[..., float | None],
    columns: Sequence[str],
    name: str = "stat",
) -> DataFrame:
    """Return each code's row count ``n`` and ``statistic(*arrays)`` over its rows in date order."""

    def evaluate(group: pa.Table) -> pa.Table:
        value = statistic(*_arrays(group.sort_by("date"), columns))
        result = pa.array([value], pa.float64(), from_pandas=True)
        return pa.table({"code": group["code"][:1], "n": [len(group)], name: result})

    schema = schema_of(code=TEXT, n=LONG, **{name: DOUBLE})
    return (
        series.select(*BAR_KEY, *columns).groupBy("code").applyInArrow(evaluate, schema)
    )


def group_statistic(
    statistic: Callable[..., float | None], *columns: ColumnOrName
) -> Column:
    """Wrap ``statistic(*arrays)`` as an aggregate that can be mixed with built-ins in any ``agg``.

    ``statistic`` receives one NumPy array per column with all rows of one group, sorted by those
    columns, and returns a number. Numeric nulls are passed as NaN. A NaN result or an empty group
    yields null. The selected columns of one group must fit in a task's memory.

    Spark does not allow a grouped pandas UDF alongside built-in aggregates, so this collects the
    values with ``collect_list`` and evaluates a batch of groups in each Python call.
    """

    @F.arrow_udf(DOUBLE)
    def evaluate(groups: pa.Array) -> pa.Array:
        fields = [np.array(field) for field in groups.flatten().flatten()]
        offsets = np.asarray(groups.offsets) - groups.offsets[0].as_py()
        results = (
            (
                statistic(*(values[start:stop] for values in fields))
                if stop > start
                else None
            )
            for start, stop in pairwise(offsets)
        )
        return pa.array(np.array(list(results), float), from_pandas=True)

    inputs = (as_column(column).alias(f"input{i}") for i, column in enumerate(columns))
    return evaluate(F.sort_array(F.collect_list(F.struct(*inputs))))


def keyed_statistic(
    df: DataFrame,
    keys: Sequence[str],
    statistic: Callable[..., float | None],
    columns: Sequence[str],
    aggregates: Sequence[Column] = (),
    name: str = "stat",
    weight: str | None = None,
    most_whole_rows: int = 1_000_000,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` and a :func:`group_statistic` of ``columns``.

    Null keys are preserved, and decimals are passed to the statistic as doubles. If one of the
    columns is only a weight, pass its name as ``weight``. Then, if any group has more than
    ``most_whole_rows`` rows, the input is pre-aggregated on the other columns, summing the weights.
    The result is unchanged, and a task receives one row per distinct value however large the group.
    """
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    double_casts = {column: F.col(column).cast("double") for column in decimal_cols}
    stat_col = group_statistic(
        statistic, *(double_casts.get(c, c) for c in columns)
    ).alias(name)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    if weight is None or group_sizes.where(F.col("_rows") > most_whole_rows).isEmpty():
        return df.groupBy(*keys).agg(*aggregates, stat_col)
    grouping_cols = dict.fromkeys(
        column for column in (*keys, *columns) if column != weight
    )
    preaggregated = df.groupBy(*grouping_cols).agg(F.sum(weight).alias(weight))
    stats = preaggregated.groupBy(*keys).agg(stat_col)
    if not aggregates:
        return stats
    # Use a union instead of a join to preserve groups with null keys.
    unioned = (
        df.groupBy(*keys).agg(*aggregates).unionByName(stats, allowMissingColumns=True)
    )
    values = (
        F.first(unioned[f"`{c}`"], ignorenulls=True).alias(c)
        for c in unioned.columns[len(keys) :]
    )
    return unioned.groupBy(*keys).agg(*values)


def apply_row_rule(
    df: DataFrame,
    rule: Callable[..., Column],
    columns: Sequence[str],
    name: str = "label",
) -> DataFrame:
    """Add ``rule(*columns)`` as a column. A rule built from Spark expressions runs in the JVM."""
    return df.withColumn(name, rule(*map(F.col, columns)))


def python_rule(
    rule: Callable[..., Any], return_type: str = "string"
) -> Callable[..., Column]:
    """Wrap a row-wise function as a UDF for :func:`apply_row_rule`. Nulls map to ``None``."""

    @F.arrow_udf(return_type)
    def evaluate(*columns: pa.Array) -> pa.Array:
        return pa.array(map(rule, *(column.to_pylist() for column in columns)))

    return evaluate


def _arrays(table: pa.Table, columns: Sequence[str]) -> list[np.ndarray]:
    """Return ``columns`` as NumPy arrays, copied because Arrow buffers are read-only."""
    return [table[column].to_numpy().copy() for column in columns]


def median_absolute_deviation(closes: np.ndarray, period: int = 20) -> np.ndarray:
    """Compute the rolling median absolute deviation indicator over ``period`` closes."""
    result = np.full(len(closes), np.nan)
    if len(closes) >= period:
        windows = np.lib.stride_tricks.sliding_window_view(closes.astype(float), period)
        deviations = np.abs(windows - np.median(windows, axis=1, keepdims=True))
        result[period - 1 :] = np.median(deviations, axis=1)
    return result


def rank_correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Compute Spearman's rank correlation, assigning tied values their average rank."""
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return None
    return float(np.corrcoef(pd.Series(x).rank(), pd.Series(y).rank())[0, 1])


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the smallest value whose cumulative weight is at least half of the total weight."""
    order = np.argsort(values)
    cum_weights = np.cumsum(weights[order])
    return float(values[order[np.argmax(cum_weights >= cum_weights[-1] - cum_weights)]])
