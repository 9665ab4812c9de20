"""Operators for dropping sparse columns.

The output schema depends on the data, so pruning eagerly runs one aggregation and returns a
projection of its input. Materialise the input first if it is expensive to recompute. A pruning
rule is a predicate on the counts from :func:`panelkit.operators.profile.count_missing`.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, when

from panelkit.functions.syntax import Scalar, as_column, quote_identifier
from panelkit.operators.columns import columns_except, select_any
from panelkit.operators.profile import LABEL_COLUMN, count_missing
from panelkit.operators.sizes import collect_levels


def empty_percent_at_most(limit: float) -> Column:
    """Keep a column if at most ``limit`` percent of its values are null or 0."""
    return col("n_null_or_zero") * 100 <= col("n_rows") * limit


def empty_share_below(limit: Fraction) -> Column:
    """Keep a column if its null-or-zero fraction is below ``limit``, using exact arithmetic."""
    return col("n_null_or_zero") * limit.denominator < col("n_rows") * limit.numerator


def empty_count_below(limit: int) -> Column:
    """Keep a column if fewer than ``limit`` of its values are null or 0."""
    return col("n_null_or_zero") < limit


def non_null_count_above(limit: int) -> Column:
    """Keep a column if it has more than ``limit`` non-null values, including zeros."""
    return col("n_rows") - col("n_null") > limit


def prune_columns(
    df: DataFrame, keep_if: Column, always: Sequence[str] = ()
) -> DataFrame:
    """Drop columns that fail ``keep_if`` unless listed in ``always``, preserving column order."""
    counts = count_missing(df, columns_except(df, always))
    columns_to_drop = [
        name for (name,) in counts.where(~keep_if).select(LABEL_COLUMN).collect()
    ]
    return select_any(df, columns_except(df, columns_to_drop))


def split_and_prune(
    df: DataFrame, category: str, keep_if: Column, always: Sequence[str] = ()
) -> dict[Scalar, DataFrame]:
    """Split ``df`` by category and prune each subset independently, using a single aggregation."""
    counts = count_missing(df, columns_except(df, [category, *always]), by=[category])
    drops_by_category = counts.groupBy(quote_identifier(category)).agg(
        collect_list(when(~keep_if, col(LABEL_COLUMN)))
    )
    return {
        level: select_any(
            df.where(as_column(category).eqNullSafe(level)),
            columns_except(df, columns_to_drop),
        )
        for level, columns_to_drop in collect_levels(
            drops_by_category.orderBy(quote_identifier(category))
        )
    }
