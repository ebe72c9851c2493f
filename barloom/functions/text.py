"""Strict number and date parsers for string columns. Each returns null for invalid input.

Spark's casts accept padding, partial dates and words such as ``NaN``, so the format is validated
first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    """Check whether the text consists of one or more ASCII digits."""
    return matches(text, "[0-9]++")


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return F.when(matches(text, "-?[0-9]++"), text.try_cast("long"))


def parse_grouped_digits(text: Column) -> Column:
    """Parse digits with optional comma separators, such as ``1,250``, as a 64-bit integer."""
    digits = F.replace(text, F.lit(","))
    return F.when(matches(text, "[0-9]++(?:,[0-9]++)*+"), digits.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    number = text.try_cast("double")
    return F.when(matches(text, _DECIMAL) & (F.abs(number) < math.inf), number)


def parse_date(text: Column, separator: str) -> Column:
    """Parse a valid calendar date written as yyyy, MM and dd joined by ``separator``."""
    separator_pattern = "".join(f"[{character}]" for character in separator)
    date_pattern = (
        f"(?!0000)[0-9]{{4}}{separator_pattern}[0-9]{{2}}{separator_pattern}[0-9]{{2}}"
    )
    parts = text.substr(1, 4), text.substr(5 + len(separator), 2), text.substr(-2, 2)
    return F.when(
        matches(text, date_pattern), F.concat_ws("-", *parts).try_cast("date")
    )


def number_after_last(text: Column, separator: str) -> Column:
    """Parse the digits after the last ``separator`` as a 32-bit integer."""
    suffix = F.substring_index(text, separator, -1)
    return F.when(text.contains(separator) & is_digits(suffix), suffix.try_cast("int"))
