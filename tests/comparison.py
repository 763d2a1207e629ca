"""Helpers for comparing query results with reference SQL run on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Null and NaN differ; float tolerance is 1e-9."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_compare_values(actual[name], expected[name])
        )[:3]
        actual_rows = actual.take(mismatch_indices).to_pylist()
        expected_rows = expected.take(mismatch_indices).to_pylist()
        assert not actual_rows, f"{name} differs: {actual_rows} != {expected_rows}"


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    nulls_match = actual.is_null().to_numpy() == expected.is_null().to_numpy()
    if pa.types.is_floating(actual.type):
        return nulls_match & np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-10,
            equal_nan=True,
        )
    return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
