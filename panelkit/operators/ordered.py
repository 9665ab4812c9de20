"""Ordered window operators that scale to groups of any size.

A window moves a whole group into one task, so only small groups use one directly. Large groups are
range-partitioned into buckets; each bucket has its own window and is joined to one row that
aggregates the group's other buckets.

The ``order`` columns must uniquely identify rows within a group. They sort ascending, nulls last.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from panelkit.functions.missing import replace_na
from panelkit.functions.ranges import bucket_index
from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.operators.groups import Transform, get_max_group_rows, split_by_size

MAX_BUCKETS = 8_192

_SAMPLES_PER_BUCKET = 16
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def add_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    amount: Column,
    name: str,
    total_name: str = "_total",
) -> DataFrame:
    """Add the cumulative sum of ``amount``, including the current row, and the group total.

    ``amount`` must not be null.
    """

    def sum_small_groups(small_df: DataFrame) -> DataFrame:
        group_window = _group_window(small_df, by)
        running_total = F.sum(amount).over(_cumulative_window(group_window, order))
        return small_df.withColumns(
            {name: running_total, total_name: F.sum(amount).over(group_window)}
        )

    def sum_large_groups(bucketed_df: DataFrame) -> DataFrame:
        buckets_window = _group_buckets_window(by)
        offsets_df = (
            bucketed_df.groupBy("_slice")
            .agg(F.sum(amount).alias("_amount"))
            .select(
                "_slice",
                replace_na(
                    F.sum("_amount").over(_preceding_buckets_window(buckets_window))
                ).alias("_before"),
                F.sum("_amount").over(buckets_window).alias(total_name),
            )
        )
        bucket_running_total = F.sum(amount).over(
            _cumulative_window(Window.partitionBy("_slice"), order)
        )
        return (
            bucketed_df.withColumn(name, bucket_running_total)
            .join(offsets_df.hint("merge"), "_slice")
            .withColumn(name, as_column(name) + col("_before"))
            .drop("_before")
        )

    return _apply_ordered(df, by, order, sum_small_groups, sum_large_groups)


def add_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "seq"
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return add_running_total(df, by, order, lit(1), name).drop("_total")


def fill_down_up(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each group, then backfill any leading nulls."""

    def fill_small_groups(small_df: DataFrame) -> DataFrame:
        running_window = _cumulative_window(_group_window(small_df, by), order)
        # The backfill value for leading nulls is the group's first non-null value.
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return small_df.withColumns(
            {
                name: coalesce(
                    _last_non_null(name).over(running_window),
                    _first_non_null(name).over(full_window),
                )
                for name in columns
            }
        )

    def fill_large_groups(bucketed_df: DataFrame) -> DataFrame:
        running_window = _cumulative_window(Window.partitionBy("_slice"), order)
        fill_values = col("_carried")
        return (
            bucketed_df.withColumns(
                {name: _last_non_null(name).over(running_window) for name in columns}
            )
            .join(
                _bucket_fill_values(bucketed_df, columns, by, order).hint("merge"),
                "_slice",
            )
            .withColumns(
                {name: coalesce(as_column(name), fill_values[name]) for name in columns}
            )
            .drop("_carried")
        )

    return _apply_ordered(df, by, order, fill_small_groups, fill_large_groups)


def _apply_ordered(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    groups = split_by_size(df, by, order)
    return groups.apply(
        transform_small,
        lambda large_df: transform_large(
            _assign_range_buckets(large_df, by, order, groups.n_large_rows)
        ).drop("_slice"),
    )


def _bucket_fill_values(
    bucketed_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Compute the fill values for each bucket's leading nulls."""
    sort_key = _sort_key(order)
    preceding_window = _preceding_buckets_window(_group_buckets_window(by))
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs, fill_exprs = [], []
    for index, name in enumerate(columns):
        value = as_column(name)
        first = f"_first_{index}"
        last = f"_last_{index}"
        non_null_key = when(value.isNotNull(), sort_key)
        agg_exprs += [
            min_by(value, non_null_key).alias(first),
            max_by(value, non_null_key).alias(last),
        ]
        fill_exprs.append(
            coalesce(
                _last_non_null(last).over(preceding_window),
                _first_non_null(first).over(full_window),
            ).alias(name)
        )
    per_bucket_df = bucketed_df.groupBy("_slice").agg(*agg_exprs)
    return per_bucket_df.select("_slice", struct(*fill_exprs).alias("_carried"))


def _assign_range_buckets(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n_rows: int
) -> DataFrame:
    """Add the bucket key ``_slice``, a struct of the group keys and a bucket index.

    Boundaries are sampled quantiles of the full sort key, so each bucket holds a small fraction of
    the rows. They are literals in the query plan, so a retried task assigns the same buckets.
    """
    n_buckets = min(math.ceil(2 * n_rows / get_max_group_rows(df)), MAX_BUCKETS)
    sort_key = _sort_key(order)
    fraction = min(_SAMPLES_PER_BUCKET * n_buckets / n_rows, 1.0)
    sample_df = df.select(sort_key.alias("at")).sample(fraction, seed=0)
    sorted_keys = sort_array(collect_list("at"))
    quantiles = F.filter(sorted_keys, lambda _, rank: rank % _SAMPLES_PER_BUCKET == 0)
    (quantiles_json,) = sample_df.agg(
        to_json(quantiles, _LOSSLESS_TIMESTAMP_OPTIONS)
    ).first()
    schema = ArrayType(sample_df.schema["at"].dataType)
    boundaries = sort_array(
        from_json(lit(quantiles_json), schema, _LOSSLESS_TIMESTAMP_OPTIONS)
    )
    # Use one struct key for both window and join, so they share a shuffle and null keys match.
    bucket_key = struct(
        *quote_identifiers(by),
        bucket_index(sort_key, boundaries, n_buckets).alias("_number"),
    )
    return df.withColumn("_slice", bucket_key)


def _sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order`` columns, with nulls last."""
    fields = [field for key in map(as_column, order) for field in (key.isNull(), key)]
    return struct(*[field.alias(f"part{index}") for index, field in enumerate(fields)])


def _group_window(df: DataFrame, by: Sequence[str]) -> WindowSpec:
    keys = quote_identifiers(by)
    if by and isinstance(df.schema[by[0]].dataType, StringType):
        # Hash first: Spark's prefix sort uses the first key's first 8 bytes, which names often share.
        return Window.partitionBy(xxhash64(*keys), *keys)
    return Window.partitionBy(*keys)


def _cumulative_window(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    ordered_window = window.orderBy(
        *[as_column(name).asc_nulls_last() for name in order]
    )
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _group_buckets_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*[col("_slice")[name] for name in by])


def _preceding_buckets_window(buckets_window: WindowSpec) -> WindowSpec:
    return buckets_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )


def _first_non_null(name: str) -> Column:
    return F.first(as_column(name), ignorenulls=True)


def _last_non_null(name: str) -> Column:
    return F.last(as_column(name), ignorenulls=True)
