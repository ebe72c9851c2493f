"""Cast string columns to numbers, either nulling invalid values or failing on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.text import parse_decimal

# Strings treated as missing values after trimming spaces.
MISSING_TEXTS = ("", "NaN")


def cast_numeric(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Cast ``columns`` from string to double, ignoring leading and trailing spaces.

    Null, empty and ``NaN`` values become null. Any other value that is not a finite decimal number
    is invalid. With ``strict``, the job that evaluates an invalid value fails with an error naming
    the column and value; otherwise the value becomes null.
    """

    def cast_column(name: str) -> Column:
        text = F.col(name).cast("string")
        number = parse_decimal(F.trim(text))
        if not strict:
            return number
        error_message = F.format_string(
            "column %s holds '%s', which is not a number", F.lit(name), text
        )
        return F.when(_is_invalid_number(text), F.raise_error(error_message)).otherwise(
            number
        )

    return df.withColumns({name: cast_column(name) for name in columns})


def first_invalid_value(columns: Sequence[str]) -> Column:
    """Return each row's first ``column`` and ``value`` that would fail a strict cast, or null."""

    def check_column(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(
            _is_invalid_number(text),
            F.struct(F.lit(name).alias("column"), text.alias("value")),
        )

    return F.coalesce(*map(check_column, columns))


def _is_invalid_number(text: Column) -> Column:
    return ~F.trim(text).isin(*MISSING_TEXTS) & parse_decimal(F.trim(text)).isNull()
