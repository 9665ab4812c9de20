"""Schema, parsing and validation for the 26 cells of a sheet row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trim, when
from pyspark.sql.types import IntegerType, StringType, TimestampNTZType

from panelkit.functions.numbers import NUMBER_PATTERN
from panelkit.functions.syntax import array_sql, sql_literal, quote_identifier
from panelkit.operators.reshape import pivot_longer
from panelkit.sources.tables import (
    repartition_for_parallelism,
    read_table,
    build_schema,
)

ROW_KEY = ("file_name", "row_no")
CHILD_ID = "pseudo_id"
IDENTIFIERS = ("real_id", CHILD_ID)

# The parents' 15 yes/no items (PPMD), and the five signs that add up to the observed score (KUSS).
ITEMS = tuple(f"p{number}" for number in range(1, 16))
SIGNS = ("w", "g", "r", "b", "m")

# Maximum valid value of each measure, in sheet column order. The minimum is always 0.
MAX_VALUES = (
    dict.fromkeys(ITEMS, 1)
    | {"kuss": 10}
    | dict.fromkeys(SIGNS, 2)
    | {"faces": 10, "interv": 1}
)
MEASURES = tuple(MAX_VALUES)
TEXT_COLUMNS = (*IDENTIFIERS, "time_code")
CELL_COLUMNS = (*TEXT_COLUMNS, *MEASURES)
PAIN_SCORES = ("kuss", "faces", "ppmd")

# Sentinel the ward enters for "not available". A blank cell means 0.
NOT_AVAILABLE = "N"

SHEET_SCHEMA = build_schema(
    {"file_name": StringType(), "row_no": IntegerType(), "saved_at": TimestampNTZType()}
    | dict.fromkeys(CELL_COLUMNS, StringType())
)


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read stored sheet rows with all cells as strings."""
    return repartition_for_parallelism(read_table(spark, path, SHEET_SCHEMA), ROW_KEY)


def parse_cells(rows: DataFrame, keep: tuple[str, ...] = ROW_KEY) -> DataFrame:
    """Trim the identifiers and time code, parse measures as integers, and pass ``keep`` through."""
    return rows.selectExpr(
        *keep,
        *[f"nullif(trim({name}), '') AS {name}" for name in TEXT_COLUMNS],
        *[f"{_parse_measure_sql(name)} AS {name}" for name in MEASURES],
    )


def has_identifiers() -> Column:
    """Return a predicate for parsed rows with both identifiers. The rest are unused sheet lines."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in IDENTIFIERS))


def find_invalid_cells(rows: DataFrame) -> DataFrame:
    """Return the unparseable, out-of-range and fractional measure cells with their raw text."""
    max_values_sql = ", ".join(
        f"{sql_literal(name)}, {max_value}" for name, max_value in MAX_VALUES.items()
    )
    error_type = (
        when(trim("cell_text") == NOT_AVAILABLE, None)
        .when(expr("reading IS NULL"), "unreadable")
        .when(
            expr(f"reading NOT BETWEEN 0 AND map({max_values_sql})[measure]"),
            "out_of_range",
        )
        .when(col("cell_text").rlike(r"\.[0-9]*[1-9]"), "fractional")
    )
    return (
        pivot_longer(
            rows.where(_has_suspect_cell_sql()),
            ROW_KEY,
            MEASURES,
            "measure",
            "cell_text",
        )
        .withColumn("reading", expr(_parse_measure_sql("cell_text")))
        .withColumn("problem", error_type)
        .where("problem IS NOT NULL")
        .drop("reading")
    )


def _has_suspect_cell_sql() -> str:
    """Build a SQL pre-filter that avoids unpivoting the many rows that are clearly valid."""
    predicates = []
    for max_value in sorted(set(MAX_VALUES.values())):
        cells_sql = array_sql(
            name for name in MEASURES if MAX_VALUES[name] == max_value
        )
        valid_values_sql = ", ".join(
            sql_literal(str(value)) for value in [NOT_AVAILABLE, *range(max_value + 1)]
        )
        predicates.append(
            f"exists({cells_sql}, cell -> cell NOT IN ({valid_values_sql}))"
        )
    return " OR ".join(predicates)


def _parse_measure_sql(column_name: str) -> str:
    """Build SQL to parse a measure as an integer: 0 if blank, truncated if numeric, else null."""
    cell = quote_identifier(column_name)
    fallback_sql = (
        f"CASE WHEN text = '' THEN 0 WHEN text RLIKE {sql_literal(NUMBER_PATTERN)}"
        " THEN try_cast(substring_index(text, '.', 1) AS int) END"
    )
    # Fast path: four comparisons cover nearly all cells. The fallback lambda stops Spark codegen
    # from fusing all 23 measures into one method, too large to JIT-compile and four times as slow.
    return (
        f"CASE WHEN {cell} IS NULL THEN 0 WHEN {cell} = {sql_literal(NOT_AVAILABLE)} THEN NULL"
        f" WHEN {cell} = '0' THEN 0 WHEN {cell} = '1' THEN 1"
        f" ELSE get(transform(array(trim({cell})), text -> {fallback_sql}), 0) END"
    )
