"""Helpers for comparing query results against their reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.plans.definitions import render_sql
from barloom.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the reference SQL's result, ignoring row order."""
    assert_same_table(result_df.toArrow(), run_sql(render_sql(query_name), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal within floating-point tolerance, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
