"""Row parsing for documents with a header row: CSV files and HTML tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.operators.projection import with_columns_evaluated_once

_UNKNOWN_POSITION = -1


@dataclass(frozen=True)
class Field:
    """A column definition with its accepted header names, in priority order, and its parser."""

    name: str
    headers: tuple[str, ...]
    parse: Callable[[Column], Column]
    required: bool = True

    @property
    def position(self) -> str:
        """The name of the column holding the field's 1-based position (null if it is absent)."""
        return f"{self.name}_position"


def explode_rows(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode each document's ``grid``, an array of rows of cell strings, into its data rows.

    The result has the document's other columns, one typed column per field, and:

    - ``row_no``, 1-based and excluding the header, and ``cells``, the row's raw strings;
    - ``known_header``: whether the header contains every required field;
    - ``well_formed``: whether the header is known and the row has the same number of columns.

    A document without data rows yields one row with a null ``row_no``. Headers are resolved once
    per document, before the explode.
    """
    header = F.get("grid", 0)
    has_required_fields = all_present(
        *(field.position for field in fields if field.required)
    )
    # Encode header validity in the width. Spark would push a separate predicate down to the scan
    # and parse every document a second time there.
    resolved = documents.withColumns(
        {field.position: _find_column_position(header, field) for field in fields}
    )
    resolved = resolved.withColumn(
        "width",
        F.when(has_required_fields, F.size(header)).otherwise(_UNKNOWN_POSITION),
    )
    data_rows = F.slice("grid", 2, F.size("grid"))
    exploded = resolved.select(
        "*", F.posexplode_outer(data_rows).alias("row_no", "cells")
    )
    typed_columns = {
        field.name: field.parse(F.try_element_at("cells", field.position))
        for field in fields
    }
    metadata_columns = {
        "row_no": F.col("row_no") + 1,
        "known_header": F.col("width") != _UNKNOWN_POSITION,
        "well_formed": F.array_size("cells").eqNullSafe(F.col("width")),
    }
    return with_columns_evaluated_once(
        exploded.withColumns(metadata_columns).drop("grid", "width"), typed_columns
    )


def _find_column_position(header: Column, field: Field) -> Column:
    positions = (F.nullifzero(F.array_position(header, name)) for name in field.headers)
    return F.coalesce(*positions).cast("int")
