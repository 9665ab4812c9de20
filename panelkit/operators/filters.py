"""Row filters with explicit null handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from panelkit.functions.rowwise import null_column_names, row_null_count, row_sum
from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.operators.columns import columns_except
from panelkit.operators.joins import natural_join


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` is null. Checks all columns by default."""
    names = quote_identifiers(df.columns if columns is None else columns)
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in names) or "true")


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where all of ``columns`` are null. Checks all columns by default."""
    return df.dropna(
        how="all", subset=quote_identifiers(df.columns if columns is None else columns)
    )


def filter_row_sum(
    df: DataFrame, columns: Sequence[str], threshold: float = 0
) -> DataFrame:
    """Keep rows where the sum of ``columns`` exceeds ``threshold``, treating null as 0."""
    return df.where(row_sum(columns, nulls="zero") > threshold)


def filter_partially_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where only some ``columns`` are null; add ``n_missing`` and ``missing_items``."""
    return (
        df.withColumn("n_missing", row_null_count(columns))
        .where(~col("n_missing").isin(0, len(columns)))
        .withColumn("missing_items", null_column_names(columns))
    )


def exclude_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it is null are kept."""
    return df.where(~condition.eqNullSafe(True))


def keep_entities_with_levels(
    df: DataFrame, entity: Sequence[str], level: str, n_levels: int = 2
) -> DataFrame:
    """Keep the rows of entities with exactly ``n_levels`` distinct non-null values of ``level``."""
    level_counts_df = df.groupBy(*quote_identifiers(entity)).agg(
        count_distinct(as_column(level)).alias("_levels")
    )
    return natural_join(
        df, level_counts_df.where(col("_levels") == n_levels), "semi", entity
    )


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the highest ``version`` and optionally adding a row count.

    Partial aggregation reduces skewed keys before the shuffle. Every column of ``df`` is
    shuffled, so select only the required columns first.
    """
    value_cols_sql = ", ".join(quote_identifiers(columns_except(df, key)))
    latest_df = df.groupBy(*quote_identifiers(key)).agg(
        expr(
            f"max_by(struct({value_cols_sql}), struct({', '.join(quote_identifiers(version))})) AS _row"
        ),
        count("*").alias("_rows"),
    )
    count_cols = [col("_rows").alias(count_as)] if count_as else []
    return latest_df.select(*quote_identifiers(key), "_row.*", *count_cols)
