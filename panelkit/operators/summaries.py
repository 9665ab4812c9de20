"""Grouped summary statistics for multiple columns, in wide format, from one aggregation.

``min``, ``median`` and ``max`` ignore nulls and return null if all values are null. ``sum`` ignores
nulls and returns 0 if all values are null. ``range``, ``strict_min`` and ``strict_max`` return null
if any value is null. Every statistic is null if no rows match.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, lit, struct

from panelkit.functions.syntax import (
    Scalar,
    quote_identifiers,
    array_sql,
    null_safe_match_sql,
    quote_identifier,
    struct_sql,
)
from panelkit.operators.groups import split_by_size
from panelkit.operators.joins import natural_join
from panelkit.operators.quantiles import MEDIAN, describe
from panelkit.operators.reshape import pivot_longer, pivot_wider


class Formula(NamedTuple):
    """SQL templates for computing a statistic over small and large groups.

    ``of_arrays`` is for small groups. It reads the array ``cells``, with element type {type}, and
    its sorted non-null values ``known``. ``aggregate`` is for large groups. It aggregates the
    column {x} with the filter clause {rows}, and is None for the median.
    """

    of_arrays: str
    aggregate: str | None

    def strict(self) -> "Formula":
        """Return a variant of this formula that evaluates to null if any input value is null."""
        return Formula(
            f"IF(size(known) = size(cells), {self.of_arrays}, NULL)",
            f"IF(count({{x}}) {{rows}} = count(1) {{rows}}, {self.aggregate}, NULL)",
        )


_MIN = Formula("get(known, 0)", "min({x}) {rows}")
_MAX = Formula("get(known, size(known) - 1)", "max({x}) {rows}")
STATISTICS = {
    "min": _MIN,
    "max": _MAX,
    "strict_min": _MIN.strict(),
    "strict_max": _MAX.strict(),
    "range": Formula(
        *(f"{max_sql} + 0L - {min_sql}" for max_sql, min_sql in zip(_MAX, _MIN))
    ).strict(),
    "median": Formula(
        "(double(get(known, (size(known) - 1) div 2)) + get(known, size(known) div 2)) / 2",
        None,
    ),
    "sum": Formula(
        "IF(size(cells) = 0, NULL, reduce(known, CAST(0 AS {type}) + 0L, (a, b) -> a + b))",
        "sum(nvl({x}, 0)) {rows}",
    ),
}
DEFAULT_STATISTICS = ("min", "median", "max", "sum", "range")


@dataclass(frozen=True)
class Feature:
    """An output column: a statistic of ``column`` over the group's rows that match ``where``.

    ``statistic`` is a key of ``STATISTICS``, "value" if at most one row can match, or a callable
    that builds an aggregate from a column. The callable's input is null for non-matching rows.
    """

    name: str
    statistic: str | Callable[[Column], Column]
    column: str
    where: Mapping[str, Scalar] = field(default_factory=dict)

    def source(self) -> Column:
        """Return ``column`` for rows that match ``where``, and null otherwise."""
        return expr(
            f"IF({null_safe_match_sql(self.where)}, {quote_identifier(self.column)}, NULL)"
        )

    def aggregate(self) -> Column:
        """Build the aggregate expression, aliased to the feature name."""
        if callable(self.statistic):
            return self.statistic(self.source()).alias(self.name)
        template = (
            _MAX if self.statistic == "value" else STATISTICS[self.statistic]
        ).aggregate
        sql = template.format(
            x=quote_identifier(self.column),
            rows=f"FILTER (WHERE {null_safe_match_sql(self.where)})",
        )
        return expr(f"{sql} AS {quote_identifier(self.name)}")


def statistic_features(
    columns: Sequence[str],
    statistics: Sequence[str] = DEFAULT_STATISTICS,
    where: Mapping[str, Scalar] | None = None,
    suffix: str = "",
) -> list[Feature]:
    """Create a feature named ``{column}_{statistic}{suffix}`` for each column and statistic."""
    return [
        Feature(f"{column}_{statistic}{suffix}", statistic, column, where or {})
        for column in columns
        for statistic in statistics
    ]


def value_feature(column: str, where: Mapping[str, Scalar], suffix: str) -> Feature:
    """Create the feature ``{column}{suffix}`` from the single row that matches ``where``."""
    return Feature(f"{column}{suffix}", "value", column, where)


def summarise(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[Feature],
    positions: Sequence[str] = (),
    labels: Sequence[str] = (),
) -> DataFrame:
    """Compute features of integer or floating-point columns per group. Medians are exact.

    Each small group is collected into an array. Larger groups are aggregated in parallel, with
    medians computed from value counts. Passing ``positions``, the columns that uniquely identify a
    row within its group (such as day and slot), usually avoids the scan that detects large groups.

    ``labels`` are additional grouping keys; the result stays partitioned for a join on ``by``.
    """
    if not by:
        single_group = df.withColumn("_all", lit(0))
        return _aggregate_large_groups(single_group, ["_all", *labels], features).drop(
            "_all"
        )
    keys = [*by, *labels]
    return split_by_size(df, by, positions).apply(
        lambda small_groups: _aggregate_small_groups(
            small_groups.repartition(*quote_identifiers(by)), keys, features
        ),
        lambda large_groups: _aggregate_large_groups(large_groups, keys, features),
    )


def _aggregate_small_groups(
    df: DataFrame, by: Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    """Collect each group's rows once, then apply one compact expression to all its value arrays.

    With hundreds of features, this is several times faster than one aggregate per feature.
    """
    schema = df.schema
    subset_aliases: dict[str, str] = {}
    arrays_by_type: dict[str, list[str]] = defaultdict(list)
    output_exprs = []
    for feature in features:
        if callable(feature.statistic):
            output_exprs.append(quote_identifier(feature.name))
            continue
        filter_sql = (
            f"filter(_rows, row -> {null_safe_match_sql(feature.where, 'row.')})"
        )
        subset_alias = subset_aliases.setdefault(
            filter_sql, f"_subset_{len(subset_aliases)}"
        )
        if feature.statistic == "value":
            feature_sql = f"get({subset_alias}, 0).{quote_identifier(feature.column)}"
        else:
            values_sql, data_type = (
                f"{subset_alias}.{quote_identifier(feature.column)}",
                schema[feature.column].dataType,
            )
            arrays = arrays_by_type[data_type.typeName()]
            if values_sql not in arrays:
                arrays.append(values_sql)
            feature_sql = f"get(_of_{data_type.typeName()}, {arrays.index(values_sql)}).{feature.statistic}"
        output_exprs.append(f"{feature_sql} AS {quote_identifier(feature.name)}")

    requested_stats = [
        name for name in STATISTICS if any(f.statistic == name for f in features)
    ]
    formulas = struct_sql(
        requested_stats, [STATISTICS[name].of_arrays for name in requested_stats]
    )
    stats_exprs = [
        f"zip_with({array_sql(arrays)},"
        f" transform({array_sql(arrays)}, cells -> sort_array(array_compact(cells))),"
        f" (cells, known) -> {formulas.format(type=data_type)}) AS _of_{data_type}"
        for data_type, arrays in arrays_by_type.items()
    ]
    fields = dict.fromkeys(name for f in features for name in (f.column, *f.where))
    collected = df.groupBy(*quote_identifiers(by)).agg(
        collect_list(struct(*quote_identifiers(fields))).alias("_rows"),
        *[feature.aggregate() for feature in features if callable(feature.statistic)],
    )
    return (
        collected.selectExpr(
            "*", *[f"{sql} AS {name}" for sql, name in subset_aliases.items()]
        )
        .selectExpr("*", *stats_exprs)
        .selectExpr(*quote_identifiers(by), *output_exprs)
    )


def _aggregate_large_groups(
    df: DataFrame, by: Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    keys = quote_identifiers(by)
    median_features = [feature for feature in features if feature.statistic == "median"]
    aggregates = [
        feature.aggregate() for feature in features if feature.statistic != "median"
    ]
    summary = (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )
    if median_features:
        median_inputs = df.select(
            *keys,
            *[feature.source().alias(feature.name) for feature in median_features],
        )
        unpivoted = pivot_longer(
            median_inputs, by, names_to="_feature", values_to="_value"
        )
        medians = describe(
            unpivoted.where("_value IS NOT NULL"), [*by, "_feature"], "_value", MEDIAN
        )
        names = [feature.name for feature in median_features]
        medians_wide = pivot_wider(
            medians, by, ["_feature"], ["median"], names, on_duplicate="max"
        )
        summary = natural_join(summary, medians_wide, "left", by)
    return summary.selectExpr(
        *keys, *quote_identifiers(feature.name for feature in features)
    )
