"""Deduplication of records with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import ColumnOrName


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    *tiebreakers: ColumnOrName
) -> DataFrame:
    """Return the row with the highest ``order_by``, then ``tiebreakers``, for each key.

    Any rows that still tie must be exact duplicates.

    Uses an aggregate instead of a window so that map-side partial aggregation shuffles only one row
    per task for a hot key. Without tiebreakers, each column is aggregated separately, which allows
    column pruning and hash aggregation.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not tiebreakers:
        return df.groupBy(*keys).agg(
            *(F.max_by(name, order_by).alias(name) for name in value_cols)
        )
    latest_row = F.max_by(F.struct(*value_cols), F.struct(order_by, *tiebreakers))
    return df.groupBy(*keys).agg(latest_row.alias("winner")).select(*keys, "winner.*")
