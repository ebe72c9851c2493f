"""Column expressions for parsing CSV text.

Spark's CSV reader uses one header for an entire scan. Downloaded files arrive as table rows, each
with its own header, so they are split into records and fields with column expressions instead.
All quantifiers are possessive, which keeps matching linear on very long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED}(?=,|\r?\n|\r?\z)|[^,\n]*+)"


def split_records(body: Column, multiline: bool) -> Column:
    """Split a file into non-blank records, stripping the byte-order mark and line endings.

    With ``multiline``, quoted fields may contain line breaks. Otherwise every line is a record, so
    a line truncated inside quotes cannot merge with the next one.
    """
    text = F.regexp_replace(body, r"\A\x{FEFF}", "")
    if multiline:
        lines = F.regexp_extract_all(text, F.lit(rf"{_FIELD}(?:,{_FIELD})*+"), 0)
    else:
        lines = F.split(text, "\n")
    non_blank_lines = F.filter(lines, lambda line: line.rlike(r"\S"))
    return F.transform(
        non_blank_lines, lambda line: F.regexp_replace(line, r"\r\z", "")
    )


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Return null if a quoted field is malformed."""
    field_pattern = rf'({_QUOTED}|(?!")[^,]*+),'
    terminated_record = F.concat(record, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_record, F.lit(field_pattern), 1)
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated_record.rlike(rf"\A(?:{field_pattern})++\z"),
        F.transform(raw_fields, _unquote),
    )


def fields_or_pieces(record: Column) -> Column:
    """Parse a record like ``fields``, but split on every comma if its quoting is malformed.

    The fallback only strips quotes that enclose a whole token, so a truncated number is not
    mistaken for a complete one.
    """
    fallback_tokens = F.transform(
        F.split(record, ","),
        lambda token: F.regexp_replace(token, r'\A"([^"]*+)"\z', "$1"),
    )
    return F.coalesce(fields(record), fallback_tokens)


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
