"""Test helpers for building small DataFrames and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_table(spark, schema, *rows):
    """Build a DataFrame from tuples, treating non-tuple values as single-column rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(schema.names, row, strict=True)) for row in tuples]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sort_nulls_first(records):
    """Return the records as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_nulls_first(df.collect())


def values(df, expression):
    """Evaluate an expression on a hand-built DataFrame and return its values in row order."""
    return [value for (value,) in df.select(expression).collect()]


@contextmanager
def temporary_conf(spark, name, value):
    """Set a Spark config option and unset it on exit. Any previous value is not restored."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_sql(data_dir, sql):
    """Run DuckDB SQL over a directory of Parquet files, reading NaN and infinities as null."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            columns = ", ".join(
                (
                    f"if(isfinite({field.name}), {field.name}, NULL) AS {field.name}"
                    if pa.types.is_floating(field.type)
                    else f'"{field.name}"'
                )
                for field in pq.read_schema(path)
            )
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT {columns} FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, with float tolerance."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    """Raise SimulatedJobFailure. Patch this over the step where the job should fail."""
    raise SimulatedJobFailure
