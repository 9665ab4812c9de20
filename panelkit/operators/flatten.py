"""Flatten a panel to one row of features per entity, using a single aggregation and no joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from panelkit.functions.syntax import Scalar
from panelkit.operators.columns import columns_of_type
from panelkit.operators.prune import prune_columns
from panelkit.operators.sizes import distinct_levels
from panelkit.operators.summaries import statistic_features, summarise, value_feature
from panelkit.session import materialise


def flatten_days(
    panel: DataFrame,
    entity: Sequence[str],
    day: str,
    days: Sequence[Scalar] | None = None,
    day_prefix: str = "day",
    keep_if: Column | None = None,
) -> DataFrame:
    """Flatten a panel with one row per entity and day, treating other numeric columns as measures.

    Each measure M produces the five statistics ``M_{statistic}`` over all the entity's rows, and
    ``M_{day_prefix}{d}`` for each of ``days`` (all observed days by default). ``keep_if`` is a
    predicate from :mod:`panelkit.operators.prune` used to drop sparse features.
    """
    measures = _measure_columns(panel, [*entity, day])
    days = _resolve_levels(panel, day, days)
    features = statistic_features(measures) + [
        value_feature(measure, {day: d}, f"_{day_prefix}{d}")
        for measure in measures
        for d in days
    ]
    return _maybe_prune(
        summarise(panel, entity, features, positions=[day]), entity, keep_if
    )


def flatten_days_and_slots(
    panel: DataFrame,
    entity: Sequence[str],
    day: str,
    slot: str,
    days: Sequence[Scalar] | None = None,
    slots: Sequence[Scalar] | None = None,
    day_prefix: str = "day",
    keep_if: Column | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Flatten a panel with one row per entity, day and slot, like :func:`flatten_days`.

    Each measure M produces ``M_{statistic}`` over all the entity's rows,
    ``M_{statistic}_{day_prefix}{d}`` over each day's rows, and the individual values ``M_{d}_{s}``.
    ``labels`` are pass-through entity attributes; an entity gets one row per distinct combination.
    """
    measures = _measure_columns(panel, [*entity, *labels, day, slot])
    days, slots = _resolve_levels(panel, day, days), _resolve_levels(panel, slot, slots)
    features = statistic_features(measures)
    for d in days:
        features += statistic_features(
            measures, where={day: d}, suffix=f"_{day_prefix}{d}"
        )
    features += [
        value_feature(measure, {day: d, slot: s}, f"_{d}_{s}")
        for measure in measures
        for d in days
        for s in slots
    ]
    wide_df = summarise(panel, entity, features, positions=[day, slot], labels=labels)
    return _maybe_prune(wide_df, [*entity, *labels], keep_if)


def _measure_columns(panel: DataFrame, keys: Sequence[str]) -> list[str]:
    return sorted(set(columns_of_type(panel)) - set(keys))


def _resolve_levels(
    panel: DataFrame, column: str, levels: Sequence[Scalar] | None
) -> Sequence[Scalar]:
    if levels is not None:
        return levels
    return [level for (level,) in distinct_levels(panel, [column]) if level is not None]


def _maybe_prune(
    wide_df: DataFrame, entity: Sequence[str], keep_if: Column | None
) -> DataFrame:
    return (
        wide_df
        if keep_if is None
        else prune_columns(materialise(wide_df), keep_if, always=entity)
    )
