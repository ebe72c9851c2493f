"""Exact medians for groups too large to process in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.skew import join_lookup_table


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of a column of finite numbers per group. Reads ``df`` twice.

    Spark's built-in ``median`` collects a whole group in one task. Here a quantile sketch first
    bounds the median. Values outside the bounds are only counted, and those inside, at most
    ``6 / accuracy`` of the group excluding ties, are counted per value and ranked.
    """
    margin = 2 / accuracy
    bounds = F.percentile_approx(column, [0.5 - margin, 0.5 + margin], accuracy)
    group_bounds = df.groupBy(*group_cols).agg(bounds.alias("bracket"))
    value, (low, high) = F.col(column), (F.get("bracket", index) for index in (0, 1))
    bucket = (
        F.when(value < low, -math.inf).when(value > high, math.inf).otherwise(value)
    )
    counts = (
        join_lookup_table(df, group_bounds, group_cols, column)
        .groupBy(*group_cols, bucket.alias(column))
        .count()
    )

    cumulative_window = Window.partitionBy(*group_cols).orderBy(column)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.withColumns(
        {
            "through": F.sum("count").over(cumulative_window),
            "size": F.sum("count").over(group_window),
        }
    )
    lower_median = F.min(F.when(F.col("through") * 2 >= F.col("size"), value))
    upper_median = F.min(F.when(F.col("through") * 2 > F.col("size"), value))
    return ranked.groupBy(*group_cols).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
