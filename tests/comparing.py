"""Helpers for comparing query results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farpoint.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    left = _to_sorted_pandas(actual)
    right = _to_sorted_pandas(expected)
    float_columns = list(left.select_dtypes(float))
    pd.testing.assert_frame_equal(
        left.drop(columns=float_columns),
        right.drop(columns=float_columns),
        check_exact=True,
    )
    for name in float_columns:
        np.testing.assert_allclose(
            left[name], right[name], rtol=1e-9, atol=1e-18, err_msg=name
        )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}[{i}]": pc.list_element(column, i) for i in range(max_length)
            }
        else:
            columns[name] = column
    nullable_int_dtypes = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}
    df = pa.table(columns).to_pandas(types_mapper=nullable_int_dtypes.get)
    sort_keys = sorted(df, key=lambda name: df[name].dtype == float)
    return df.sort_values(sort_keys, ignore_index=True)
