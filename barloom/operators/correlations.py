"""Rolling correlations over a trailing window of calendar months."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import clamp
from barloom.functions.windows import sum_over_months
from barloom.operators.projection import with_columns_evaluated_once


def trailing_correlations(
    df: DataFrame, column: str, other_columns: Mapping[str, str], months: int
) -> DataFrame:
    """Add rolling Pearson correlations of ``column`` with ``other_columns`` over ``months`` months.

    ``other_columns`` maps output column names to input column names. The added ``days`` column is
    the row count of each window. All input values must be non-null integers.

    Each window sum is the difference of two running sums, at a constant cost per row. This is safe
    only because the sums are exact decimals: a constant window has a variance of exactly zero.
    """
    names = [column, *other_columns.values()]
    decimal_cols = {name: F.col(name).cast("decimal(19,0)") for name in names}
    pairs = [*zip(names, names), *((column, other) for other in other_columns.values())]
    terms = {f"_sum_{name}": value for name, value in decimal_cols.items()}
    terms |= {f"_sum_{x}_{y}": decimal_cols[x] * decimal_cols[y] for x, y in pairs}
    sums = {name: sum_over_months(term, months) for name, term in terms.items()}

    def comoment(x: str, y: str) -> Column:
        centred = F.col("days") * F.col(f"_sum_{x}_{y}") - F.col(f"_sum_{x}") * F.col(
            f"_sum_{y}"
        )
        return centred.cast("double")

    def correlation(x: str, y: str) -> Column:
        denominator = F.sqrt(comoment(x, x) * comoment(y, y))
        return clamp(F.try_divide(comoment(x, y), denominator), -1.0, 1.0)

    with_sums = df.withColumns({"days": sum_over_months(F.lit(1), months), **sums})
    correlations = {
        name: correlation(column, other) for name, other in other_columns.items()
    }
    return with_columns_evaluated_once(with_sums, correlations).drop(*sums)
