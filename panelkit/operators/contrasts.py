"""Paired within-entity comparisons between two conditions, coded 0 and 1."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.operators.quantiles import MEDIAN, describe


def contrast_summary(
    df: DataFrame, entity: Sequence[str], condition: str, value: str
) -> DataFrame:
    """Compute ``n_rows``, ``min``, ``median`` and ``max`` per entity and condition, ignoring nulls.

    Only entities with values under both conditions are kept.
    """
    valid_df = df.where(as_column(value).isNotNull() & as_column(condition).isin(0, 1))
    summary_df = describe(valid_df, [*entity, condition], value, MEDIAN)
    # After aggregation, each window partition has at most two rows.
    n_conditions = count("*").over(Window.partitionBy(*quote_identifiers(entity)))
    return (
        summary_df.withColumn("_conditions", n_conditions)
        .where("_conditions = 2")
        .select(
            *quote_identifiers([*entity, condition]), "n_rows", "min", "median", "max"
        )
    )


def paired_differences(
    summary_df: DataFrame,
    entity: Sequence[str],
    condition: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Compute each entity's value under condition 1 minus its value under condition 0.

    ``summary_df`` has one row per entity and condition; ``aliases`` maps input to output columns.
    """
    is_treated = as_column(condition) == 1
    is_control = as_column(condition) == 0
    differences = []
    for column, alias in aliases.items():
        value = as_column(column)
        difference = F.max(when(is_treated, value)) - F.max(when(is_control, value))
        differences.append(difference.alias(alias))
    return summary_df.groupBy(*quote_identifiers(entity)).agg(*differences)
