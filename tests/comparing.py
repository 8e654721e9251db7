"""Helpers for comparing a DataFrame with DuckDB reference results computed from the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.plans.registry import with_shared_ctes
from touchline.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs, such as ``games``, and return its rows as tuples."""
    table = run_sql(data_dir, with_shared_ctes(query))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    df: DataFrame, expected: pa.Table, *, in_order: bool = False
) -> None:
    """Assert equal column names, types and rows. Floating-point values are compared with a small tolerance."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not in_order:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            raise AssertionError(
                f"{field.name}: {actual.take([mismatch_index]).to_pylist()} != {expected.take([mismatch_index]).to_pylist()}"
            )
