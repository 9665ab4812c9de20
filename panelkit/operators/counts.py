"""Frequencies and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from panelkit.functions.aggregates import sum_or_zero
from panelkit.functions.missing import label_missing
from panelkit.functions.numbers import integer_divide
from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.operators.joins import join_group_aggregates
from panelkit.operators.reshape import pivot_longer


def count_by(
    df: DataFrame, by: Sequence[str], weight: str | None = None, name: str = "n_rows"
) -> DataFrame:
    """Count the rows in each group, or sum their non-null ``weight`` values if given."""
    count = F.count("*") if weight is None else sum_or_zero(weight)
    return df.groupBy(*quote_identifiers(by)).agg(count.alias(name))


def count_where(
    df: DataFrame, by: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the matching rows per group, with one output column for each named condition."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(*quote_identifiers(by)).agg(*counts)


def entity_count_frequencies(
    df: DataFrame, entity: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the entities with ``n_per_entity`` matching rows for each condition (``counted``).

    Entities with no matching rows are excluded.
    """
    per_entity_df = count_where(df, entity, conditions)
    counts_df = pivot_longer(
        per_entity_df, [], list(conditions), "counted", "n_per_entity"
    )
    by = ["counted", "n_per_entity"]
    return count_by(counts_df.where("n_per_entity > 0"), by, name="n_entities")


def count_rows_and_entities(
    df: DataFrame, entity: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row with exact ``{name}_rows`` and ``{name}_entities`` counts for each condition.

    Pre-aggregating by entity takes one shuffle, whereas each ``count_distinct`` duplicates rows.
    """
    totals = []
    for name in conditions:
        totals.append(sum_or_zero(name).alias(f"{name}_rows"))
        totals.append(count_if(as_column(name) > 0).alias(f"{name}_entities"))
    return count_where(df, entity, conditions).agg(*totals)


def add_share_of_total(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    name: str = "share",
    whole: float = 1.0,
) -> DataFrame:
    """Add each value's share of its group's total; use ``whole=100`` for percentages."""
    value = as_column(column)
    with_total_df = join_group_aggregates(df, by, {"_total": F.sum(value)})
    return with_total_df.withColumn(
        name, try_divide(value * float(whole), "_total")
    ).drop("_total")


def value_distribution(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct value's ``label``, ``n_rows`` and ``share``; null becomes 'missing'."""
    shares_df = add_share_of_total(count_by(df, [*by, value]), "n_rows", by)
    return shares_df.select(
        *quote_identifiers(by), label_missing(value).alias("label"), "n_rows", "share"
    )


def compare_distribution(
    df: DataFrame,
    value: str,
    conditions: Mapping[str, Column],
    by: Sequence[str] = (),
    list_if: Column | None = None,
) -> DataFrame:
    """Compute the distribution under each named condition, over a common set of non-null values.

    Returns one row per group, value and ``condition``, with ``n_rows`` and ``pct``, the integer
    percentage of that condition's total. A value is included if it occurs under any condition and
    satisfies ``list_if``, which can reference each condition's count by name. Excluded values do
    not count toward the totals.
    """
    counts_df = count_where(
        df.where(as_column(value).isNotNull()), [*by, value], conditions
    )
    included_df = counts_df.where(" + ".join(quote_identifiers(conditions)) + " > 0")
    if list_if is not None:
        included_df = included_df.where(list_if)
    long_df = pivot_longer(
        included_df, [*by, value], list(conditions), "condition", "n_rows"
    )
    with_total_df = join_group_aggregates(
        long_df, [*by, "condition"], {"_total": F.sum("n_rows")}
    )
    integer_pct = integer_divide(col("n_rows") * 100, "_total").cast("int")
    return with_total_df.withColumn("pct", integer_pct).drop("_total")
