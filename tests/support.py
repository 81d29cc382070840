"""Helpers for reading tables without Spark and for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def read_arrow(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected, rtol=None, atol=1e-12):
    """Assert that two Arrow tables have the same columns, types and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, left, right in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        _assert_same_values(
            name, left.combine_chunks(), right.combine_chunks(), rtol, atol
        )


def assert_rows(df, expected, rtol=None, atol=1e-12):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    actual = df.toArrow()
    columns = list(zip(*expected)) or [[]] * actual.num_columns
    assert len(columns) == actual.num_columns
    arrays = [
        pa.array(column, field.type) for column, field in zip(columns, actual.schema)
    ]
    assert_same_table(actual, pa.table(arrays, names=actual.column_names), rtol, atol)


def _sort_rows(table):
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_nested(f.type) and not pa.types.is_floating(f.type)
    ]
    if len(table.group_by(sort_keys).aggregate([])) == len(table):
        return table.sort_by([(name, "ascending") for name in sort_keys])
    return table.take(
        pa.array(np.argsort([repr(row) for row in table.to_pylist()]), pa.int64())
    )


def _assert_same_values(name, left, right, rtol, atol):
    assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(left.type):
        assert pc.list_value_length(left).equals(
            pc.list_value_length(right)
        ), f"lengths differ in {name}"
        _assert_same_values(name, left.flatten(), right.flatten(), rtol, atol)
        return
    assert left.type == right.type, f"types differ in {name}"
    if pa.types.is_floating(left.type):
        tolerance = rtol or (1e-9 if left.type == pa.float64() else 2e-7)
        values = (array.to_numpy(zero_copy_only=False) for array in (left, right))
        np.testing.assert_allclose(*values, rtol=tolerance, atol=atol, err_msg=name)
    else:
        assert left.to_pylist() == right.to_pylist(), f"values differ in {name}"


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, to check that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
