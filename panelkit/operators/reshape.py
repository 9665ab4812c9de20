"""Operators to pivot, unpivot, split and union DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit, split

from panelkit.functions.missing import replace_na
from panelkit.functions.syntax import (
    Scalar,
    quote_identifiers,
    array_sql,
    as_column,
    sql_literal,
    null_safe_match_sql,
    quote_identifier,
    struct_sql,
)
from panelkit.operators.columns import columns_except
from panelkit.operators.sizes import distinct_levels

# SQL templates for resolving duplicates in a pivot cell: {value} is the column, {rows} the filter.
DUPLICATE_STRATEGIES = {
    "error": "IF(count(1) {rows} > 1, raise_error({complaint}), max({value}) {rows})",
    "first": "min_by({value}, {order}) {rows}",
    "max": "max({value}) {rows}",
    "sum": "sum({value}) {rows}",
}


def pivot_longer(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str] | None = None,
    names_to: str = "name",
    values_to: str = "value",
    value_type: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` (by default all except ``ids``) to one row per value, keeping nulls.

    Values are cast to ``value_type`` if given, otherwise to the columns' common type. The result
    is empty if there are no columns to unpivot.
    """
    columns = columns_except(df, ids) if columns is None else columns
    values = quote_identifiers(columns)
    if value_type:
        cast_values_sql = array_sql(
            f"try_cast({value} AS {value_type})" for value in values
        )
        values_sql = f"CAST({cast_values_sql} AS array<{value_type}>)"
    else:
        values_sql = array_sql(values)
    names_sql = f"CAST({array_sql(map(sql_literal, columns))} AS array<string>)"
    return df.selectExpr(
        *quote_identifiers(ids), f"posexplode({values_sql}) AS (_index, _cell)"
    ).selectExpr(
        *quote_identifiers(ids),
        f"{names_sql}[_index] AS {quote_identifier(names_to)}",
        f"_cell AS {quote_identifier(values_to)}",
    )


def pivot_longer_sets(
    df: DataFrame,
    ids: Sequence[str],
    keys: Sequence[str],
    column_sets: Mapping[tuple[Scalar, ...], Mapping[str, str | None]],
) -> DataFrame:
    """Unpivot to one row per set of related columns, such as all readings for one time slot.

    ``column_sets`` maps the values of ``keys`` to {output column: source column or None}. This does
    in one pass what would otherwise take an unpivot, a shuffle and a pivot.
    """
    output_columns = list(next(iter(column_sets.values())))
    values_sql = array_sql(
        struct_sql(
            output_columns,
            [
                quote_identifier(mapping[name]) if mapping[name] else "NULL"
                for name in output_columns
            ],
        )
        for mapping in column_sets.values()
    )
    keys_sql = array_sql(struct_sql(keys, map(sql_literal, key)) for key in column_sets)
    ids = quote_identifiers(ids)
    return (
        df.selectExpr(*ids, f"posexplode({values_sql}) AS (_index, _cells)")
        .selectExpr(*ids, f"{keys_sql}[_index] AS _keys", "_cells")
        .selectExpr(*ids, "_keys.*", "_cells.*")
    )


def pivot_wider(
    df: DataFrame,
    ids: Sequence[str],
    keys: Sequence[str],
    values: Sequence[str],
    levels: Sequence[Scalar | tuple[Scalar, ...]] | None = None,
    prefix: str = "",
    on_duplicate: str = "error",
    order: str | None = None,
) -> DataFrame:
    """Pivot to one row per ``ids`` and one column per value column and level of ``keys``.

    The pivot takes one shuffle. Columns are named ``{prefix}{level}``, with ``{value}_`` prepended
    if there are multiple value columns. Values for levels not in ``levels`` are ignored; if it is
    omitted, an extra job collects the distinct levels. ``on_duplicate`` is a key of
    ``DUPLICATE_STRATEGIES``, where "first" picks the row with the lowest ``order`` value.
    """
    if on_duplicate not in DUPLICATE_STRATEGIES or (
        on_duplicate == "first" and order is None
    ):
        raise ValueError(
            f"on_duplicate is one of {list(DUPLICATE_STRATEGIES)}; 'first' needs an order."
        )
    levels = distinct_levels(df, keys) if levels is None else levels
    levels = [level if isinstance(level, tuple) else (level,) for level in levels]
    aggregates = []
    for value in values:
        for level in levels:
            label = prefix + "_".join(
                "NA" if part is None else str(part) for part in level
            )
            name = f"{value}_{label}" if len(values) > 1 else label
            aggregate_sql = DUPLICATE_STRATEGIES[on_duplicate].format(
                value=quote_identifier(value),
                rows=f"FILTER (WHERE {null_safe_match_sql(dict(zip(keys, level, strict=True)))})",
                order=order and quote_identifier(order),
                complaint=sql_literal(f"Several rows fall into one cell of {name}"),
            )
            aggregates.append(expr(f"{aggregate_sql} AS {quote_identifier(name)}"))
    if not aggregates:
        return df.select(*quote_identifiers(ids)).distinct()
    return df.groupBy(*quote_identifiers(ids)).agg(*aggregates)


def find_duplicate_cells(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return pivot cells with duplicate keys, with ``n_rows``, ``n_values``, ``max`` and ``sum``.

    ``n_values`` counts distinct values including null, so 1 means the duplicates do not conflict.
    """
    return (
        df.groupBy(*quote_identifiers(keys), as_column(value_column).alias("_value"))
        .agg(count("*").alias("_rows"), F.sum(as_column(value_column)).alias("_sum"))
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.sum("_rows").alias("n_rows"),
            count("*").alias("n_values"),
            F.max("_value").alias("max"),
            F.sum("_sum").alias("sum"),
        )
        .where("n_rows > 1")
    )


def split_column(
    df: DataFrame,
    column: str,
    into: Sequence[str],
    separator: str = "[^A-Za-z0-9]+",
    default: str | None = None,
) -> DataFrame:
    """Replace a delimited column with its parts, padding with ``default`` and dropping extras."""
    parts = {
        name: replace_na(get("_pieces", index), default)
        for index, name in enumerate(into)
    }
    split_df = df.withColumn("_pieces", split(as_column(column), separator)).drop(
        column
    )
    return split_df.withColumns(parts).drop("_pieces")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Apply :func:`union_by_name`, recording each table's name in a leading ``source_column``."""
    return union_by_name(
        table.select(lit(name).alias(source_column), "*")
        for name, table in tables.items()
    )


def split_by(df: DataFrame, category: str) -> dict[Scalar, DataFrame]:
    """Split ``df`` by category. Prefer ``groupBy`` unless the subsets need different schemas."""
    return {
        level: df.where(as_column(category).eqNullSafe(level))
        for (level,) in distinct_levels(df, [category])
    }


def apply_per_category(
    df: DataFrame, category: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each category and union the results, whose columns may differ."""
    category_type = df.schema[category].dataType
    subsets = split_by(df, category) or {None: df}
    return union_by_name(
        transform(subset).withColumn(category, lit(level).cast(category_type))
        for level, subset in subsets.items()
    )


def create_label_table(
    spark: SparkSession, name: str, labels: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per label, for reports that must list labels with no data."""
    labels = f"CAST({array_sql(map(sql_literal, labels))} AS array<string>)"
    return spark.sql(f"SELECT explode({labels}) AS {quote_identifier(name)}")
