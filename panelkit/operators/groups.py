"""Skew handling: separate groups that fit in one task from those that must be distributed."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import IntegralType

from panelkit.functions.syntax import quote_identifiers
from panelkit.operators.joins import natural_join
from panelkit.operators.reshape import union_by_name
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise

MAX_GROUP_ROWS_SETTING = "spark.panelkit.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 16_384

Transform = Callable[[DataFrame], DataFrame]


class GroupsBySize(NamedTuple):
    """Rows split into small and large groups; a field is None if there are no such groups."""

    small: DataFrame | None
    large: DataFrame | None = None
    n_large_rows: int = 0

    def apply(
        self, transform_small: Transform, transform_large: Transform
    ) -> DataFrame:
        """Apply the matching transform to each split and union the results."""
        splits = [(self.small, transform_small), (self.large, transform_large)]
        return union_by_name(
            transform(df) for df, transform in splits if df is not None
        )


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per group that an operator may process in one task."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def split_by_size(
    df: DataFrame, by: Sequence[str], positions: Sequence[str] = ()
) -> GroupsBySize:
    """Split off the groups with more than :func:`get_max_group_rows` rows.

    ``positions`` are the columns that uniquely identify a row within a group, such as day and slot.
    Providing them usually avoids the pass that counts each group.
    """
    max_rows = get_max_group_rows(df)
    if _positions_bound_group_size(df, positions, max_rows):
        return GroupsBySize(df)
    if not by:
        n_rows = df.count()
        return (
            GroupsBySize(df) if n_rows <= max_rows else GroupsBySize(None, df, n_rows)
        )
    sizes_df = df.groupBy(*quote_identifiers(by)).agg(count("*").alias("_size"))
    large_groups_df = materialise(sizes_df.where(col("_size") > max_rows))
    (n_rows,) = large_groups_df.agg(F.sum("_size")).first()
    if not n_rows:
        return GroupsBySize(df)
    large_keys_df = broadcast_if_small(large_groups_df.drop("_size"))
    return GroupsBySize(
        natural_join(df, large_keys_df, "anti"),
        natural_join(df, large_keys_df, "semi"),
        n_rows,
    )


def _positions_bound_group_size(
    df: DataFrame, positions: Sequence[str], max_rows: int
) -> bool:
    """Check whether ``positions`` are integers in a range too narrow to allow a large group.

    This holds for nearly all datasets. The check is cheap because the out-of-range filter is
    pushed down and evaluated against Parquet statistics.
    """
    data_types = [df.schema[name].dataType for name in positions]
    if not data_types or not all(
        isinstance(data_type, IntegralType) for data_type in data_types
    ):
        return False
    bound = int(max_rows ** (1 / len(positions))) // 2
    out_of_range = " OR ".join(
        f"{name} <= {-bound} OR {name} >= {bound}"
        for name in quote_identifiers(positions)
    )
    return df.where(out_of_range).isEmpty()
