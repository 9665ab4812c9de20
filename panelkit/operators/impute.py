"""Simple column imputation, nullification and scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, expr, ifnull, when

from panelkit.functions.numbers import rescale
from panelkit.functions.syntax import Scalar, quote_identifiers, as_column
from panelkit.operators.columns import transform_columns
from panelkit.operators.joins import join_group_aggregates


def impute_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with the global or per-group column mean. The columns become doubles."""
    means = array(*[avg(as_column(name)) for name in columns])
    imputed_cols = {
        name: coalesce(as_column(name), expr(f"_means[{index}]"))
        for index, name in enumerate(columns)
    }
    with_means_df = join_group_aggregates(df, by, {"_means": means}, few_groups=True)
    return with_means_df.withColumns(imputed_cols).drop("_means")


def fill_partially_null(
    df: DataFrame, columns: Sequence[str], default: Scalar = 0
) -> DataFrame:
    """Fill nulls in ``columns`` unless all are null in that row, as in an unanswered survey."""
    has_any_value = expr(
        f"coalesce({', '.join(quote_identifiers(columns))}) IS NOT NULL"
    )
    with_fill_df = df.withColumn("_filler", when(has_any_value, default))
    fill_value = col("_filler")
    return transform_columns(
        with_fill_df, columns, lambda value: ifnull(value, fill_value)
    ).drop("_filler")


def nullify_where(
    df: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Set ``columns`` to null where ``condition`` is true. A null condition counts as false."""
    keep = ~condition.eqNullSafe(True)
    return transform_columns(df, columns, lambda value: when(keep, value))


def min_max_scale(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), suffix: str = ""
) -> DataFrame:
    """Min-max scale columns to [0, 1], globally or per group. Constant columns become null.

    The results overwrite the input columns, or are added as new columns if ``suffix`` is given.
    """
    values = [as_column(name) for name in columns]
    bounds = {"_low": array(*map(F.min, values)), "_high": array(*map(F.max, values))}
    scaled_cols = {
        name + suffix: rescale(name, col("_low")[index], col("_high")[index])
        for index, name in enumerate(columns)
    }
    return (
        join_group_aggregates(df, by, bounds, few_groups=True)
        .withColumns(scaled_cols)
        .drop(*bounds)
    )
