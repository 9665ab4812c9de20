"""Null-safe joins, so that null keys such as an unrecorded time slot match each other."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from panelkit.functions.syntax import quote_identifiers, as_column, quote_identifier
from panelkit.operators.columns import columns_except
from panelkit.operators.reshape import union_by_name
from panelkit.operators.sizes import broadcast_if_small

JoinType = Literal["inner", "left", "right", "full", "semi", "anti"]


def shared_columns(first: DataFrame, *others: DataFrame) -> list[str]:
    """Return the columns common to all DataFrames. Raise if none exist, to avoid a cross join."""
    shared = [
        name for name in first.columns if all(name in other.columns for other in others)
    ]
    if not shared:
        raise ValueError("The tables have no column in common.")
    return shared


def natural_join(
    left: DataFrame, right: DataFrame, how: JoinType = "left", on: Sequence[str] = ()
) -> DataFrame:
    """Null-safe join using ``on`` (all shared columns by default); key columns appear only once."""
    key_aliases = {
        key: f"_right_{index}"
        for index, key in enumerate(on or shared_columns(left, right))
    }
    join_condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(as_column(key), alias) for key, alias in key_aliases.items()}
        )
    return (
        joined_df if how in ("semi", "anti") else joined_df.drop(*key_aliases.values())
    )


def natural_join_all(dfs: Iterable[DataFrame], how: JoinType = "full") -> DataFrame:
    """Join DataFrames from left to right with :func:`natural_join`."""
    return reduce(lambda left, right: natural_join(left, right, how), dfs)


def merge_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Full outer join panels on their shared columns, assuming repeated keys are exact duplicates.

    Returns one row per key, with a boolean ``in_{name}`` for each panel. A union followed by an
    aggregation deduplicates and joins in a single shuffle, and partial aggregation reduces heavily
    duplicated keys before the shuffle.
    """
    join_keys = shared_columns(*panels.values())
    name_counts = Counter(
        name for panel in panels.values() for name in columns_except(panel, join_keys)
    )
    if collisions := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"Only some of the panels share the columns {collisions}.")
    union_df = union_by_name(
        panel.withColumns({f"in_{other}": lit(other == name) for other in panels})
        for name, panel in panels.items()
    )
    value_cols = quote_identifiers([*name_counts, *(f"in_{name}" for name in panels)])
    return union_df.groupBy(*quote_identifiers(join_keys)).agg(
        *[expr(f"max({name}) AS {name}") for name in value_cols]
    )


def join_group_aggregates(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    few_groups: bool = False,
) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if ``by`` is empty.

    A window would move each group into one task; this aggregates in parallel and joins back.
    Set ``few_groups`` when ``df`` is large and the aggregated result is likely small: its size is
    then checked first, so it can be broadcast to avoid shuffling ``df``.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if not by:
        global_aggs = df.agg(struct(*agg_exprs)).scalar()
        return (
            df.withColumn("_summary", global_aggs)
            .select("*", "_summary.*")
            .drop("_summary")
        )
    agg_df = df.groupBy(*quote_identifiers(by)).agg(*agg_exprs)
    return natural_join(
        df, broadcast_if_small(agg_df) if few_groups else agg_df, "left", by
    )
