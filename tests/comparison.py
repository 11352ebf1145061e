"""Run DuckDB SQL over a data directory and compare results regardless of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitrate.sources.schemas import INPUT_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors cannot misalign two tables."""
    exact_columns, float_columns = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_columns[name] = pc.round(pc.add(column, 1.234e-10), 7)
        elif not pa.types.is_nested(column.type):
            exact_columns[name] = column
    sort_keys = pa.table({**exact_columns, **float_columns})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            for index, (left, right) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert (
                    left == right
                ), f"{name} differs in {actual.slice(index, 1).to_pylist()}"
