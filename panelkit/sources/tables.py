"""Read input tables and validate them against an expected schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from panelkit.functions.syntax import quote_identifiers, quote_identifier
from panelkit.operators.columns import nullify_non_finite

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved within fields.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of ``schema``."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
        for f in schema
    ]
    return spark.range(0).selectExpr(*null_exprs)


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``name.parquet`` in ``data_dir``; it may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise a :class:`SchemaError` listing all missing columns and type mismatches, if any."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is absent")
        elif not _is_compatible_type(actual_type, field.dataType):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet or ORC table and validate it against ``schema``, keeping any extra columns.

    NaN and infinite values become null, so downstream steps handle only one kind of missing value.
    """
    df = spark.read.format(file_format).load(path)
    check_schema(df.schema, schema, path)
    return nullify_non_finite(df)


def repartition_for_parallelism(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a freshly read table by its unique ``key`` if it would leave most cores idle.

    Parquet splits only at row group boundaries, so parsing a few megabytes can bottleneck on one core.
    A table that already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *quote_identifiers(key))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header row, inferring column types from the data.

    If ``schema`` is given, its columns are selected by name and cast; an invalid value raises an
    error. Disable ``multi_line`` if no field contains a line break, so large files can be split.
    """

    def build_reader():
        return spark.read.options(
            **CSV_DIALECT, multiLine=multi_line, enforceSchema=False
        )

    inferred_df = build_reader().csv(path, inferSchema=True)
    if schema is None:
        return nullify_non_finite(inferred_df)
    if missing_columns := [
        name for name in schema.names if name not in inferred_df.columns
    ]:
        raise SchemaError(
            f"{path}: " + "; ".join(f"{name} is absent" for name in missing_columns)
        )
    # Override inferred types for string columns so that values like '007' are not parsed as numbers.
    string_fields = {
        field.name: field for field in schema if field.dataType.typeName() == "string"
    }
    df = build_reader().csv(
        path, StructType([string_fields.get(f.name, f) for f in inferred_df.schema])
    )
    cast_exprs = [
        f"CAST({quote_identifier(field.name)} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    ]
    return nullify_non_finite(df.selectExpr(*cast_exprs))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    # Writers differ in whether they mark wall-clock timestamps as timezone-aware.
    return actual == expected or {actual, expected} == {
        TimestampType(),
        TimestampNTZType(),
    }
