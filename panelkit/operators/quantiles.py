"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
computes value counts first, then uses the cumulative counts to find the value at each position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from panelkit.functions.aggregates import sum_or_zero
from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.operators.ordered import add_running_total
from panelkit.session import materialise

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEDIAN = {"median": 0.5}


def value_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return the frequency ``n`` of each ``value``, including null, per group."""
    grouped = df.groupBy(*quote_identifiers(by), as_column(column).alias("value"))
    return grouped.agg(count("*").alias("n"))


def describe(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the :func:`describe_counts` statistics for a numeric column."""
    return describe_counts(materialise(value_counts(df, by, column)), by, quantiles)


def describe_counts(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``min``, ``max``, ``sum`` and ``quantiles`` per group.

    ``counts`` has the schema returned by :func:`value_counts` and is scanned more than once. Nulls
    are ignored, and the sum is 0 if there are no values. For n sorted values, quantile q is
    linearly interpolated at position 1 + q * (n - 1).
    """
    value, n = col("value"), col("n")
    non_null_count = when(value.isNotNull(), n).otherwise(0)
    cumulative_counts = add_running_total(
        counts, by, ["value"], non_null_count, "_up_to", "_values"
    )
    return cumulative_counts.groupBy(*quote_identifiers(by)).agg(
        sum_or_zero(n).alias("n_rows"),
        sum_or_zero(non_null_count).alias("n_values"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        sum_or_zero(value * n).alias("sum"),
        *[
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute ``n_values`` and approximate quantiles per group in a single pass.

    All-null groups are omitted. Each estimate is an actual value from the group, with a rank error
    of at most ``n_values / accuracy``.
    """
    column = as_column(column)
    estimates = percentile_approx(column, list(quantiles.values()), accuracy)
    return (
        df.where(column.isNotNull())
        .groupBy(*quote_identifiers(by))
        .agg(count("*").alias("n_values"), estimates.alias("_estimates"))
        .withColumns(
            {name: col("_estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("_estimates")
    )


def _interpolate_quantile(probability: float) -> Column:
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile lies from 0 to 1, not at {probability}.")
    index = f"((_values - 1) * {float(probability)}D)"
    lower = f"double(min(value) FILTER (WHERE _up_to > floor({index})))"
    upper = f"double(min(value) FILTER (WHERE _up_to > ceil({index})))"
    return expr(f"{lower} + max({index} - floor({index})) * ({upper} - {lower})")
