"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct to avoid name collisions, and add working ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_rows(wrapped: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any fields with the same name."""
    field_names = wrapped.schema["row"].dataType.names
    output_cols = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    output_cols |= {name: column.alias(name) for name, column in columns.items()}
    return wrapped.select(*output_cols.values())


def is_finite_vector(column: str) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(
        column, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))
