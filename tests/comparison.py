"""Compare Spark results with plain SQL run by DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pithead.schemas import TABLE_SCHEMAS


def run_sql(query: str, folder: str | Path) -> pa.Table:
    """Run a query in DuckDB against the input tables found in `folder`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB assumes there are no NaNs unless can_have_nan is set.
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
            )
    return pa.table(connection.sql(query))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        matches = left.is_null().to_numpy() == right.is_null().to_numpy()
        if pa.types.is_floating(left.type):
            matches &= np.isclose(
                left.fill_null(0).to_numpy(),
                right.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches &= pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            not mismatches.size
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by rounded floats, so summation error rarely affects row order.

    Scaling by pi keeps round numbers away from rounding boundaries.
    """
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    rounded_cols = [pc.round(pc.multiply(column, np.pi), 6) for column in float_cols]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_cols + rounded_cols + float_cols)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
