"""Raw and imputed feature tables for model training, with one row per case."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from panelkit.functions.missing import replace_na
from panelkit.functions.numbers import binarise, percent
from panelkit.operators.columns import add_affix, columns_except, order_columns
from panelkit.operators.filters import drop_incomplete
from panelkit.operators.flatten import flatten_days, flatten_days_and_slots
from panelkit.operators.impute import impute_mean
from panelkit.operators.ordered import fill_down_up
from panelkit.operators.profile import LABEL_COLUMN, count_missing
from panelkit.operators.prune import empty_share_below, prune_columns, split_and_prune
from panelkit.operators.reshape import union_by_name, pivot_longer
from panelkit.plans.cohort.daily import exposure_flags
from panelkit.plans.cohort.tables import (
    CASE,
    DAY,
    DAY_SLOTS,
    DOSES,
    FIRST_READINGS,
    SCALE,
    SCORES,
    SLOT,
    STUDY_DAYS,
    Cohort,
)
from panelkit.session import materialise, run_concurrently

KEYS = (CASE, SCALE)
ATTRIBUTE_PREFIX = "nr_"

# The study drops a feature that is null or 0 in at least 95 of 158 cases.
EMPTY_FEATURE_THRESHOLD = Fraction(95, 158)

# Attributes derived manually from the doses, which makes them redundant with the dose features.
DOSE_ATTRIBUTES = ("dipidolor_01", "sum_dipigabe")

# Name prefix patterns for each feature group, in output column order.
SCORE_AND_DOSE_PATTERNS = ("^(kuss|faces|ppmd)_", "^dipi_")
FEATURE_GROUP_PATTERNS = (
    *SCORE_AND_DOSE_PATTERNS,
    "^(metamizol|paracetamol|ibuprofen)_",
    "^(infusion|ponv)_",
    f"^{ATTRIBUTE_PREFIX}",
)

CELL_SCHEMA = f"{CASE} bigint, {SCALE} string, feature string, feature_value bigint"
NULL_COUNT_SCHEMA = (
    f"{SCALE} string, feature string, n_cases bigint, n_null bigint, n_complete bigint"
)


def flatten_scores(scores: DataFrame) -> DataFrame:
    """Flatten only the first readings into features, without truncating or pruning."""
    return _flatten_slots(scores.select(*KEYS, DAY, SLOT, *FIRST_READINGS).distinct())


def build_flat_table(cohort: Cohort) -> DataFrame:
    """Build the unimputed feature table for all scored cases, dropping sparse features."""
    slots = cohort.slots.selectExpr(CASE, SCALE, DAY, SLOT, *SCORES, *DOSES)
    slots = slots.withColumn("dipi", binarise("dipi"))
    scores, flags = run_concurrently(
        slots.sparkSession,
        lambda: _flatten_slots(slots, day_prefix="day_"),
        lambda: flatten_days(exposure_flags(cohort.days), [CASE], DAY, STUDY_DAYS),
    )
    features = _join_and_truncate(cohort, scores, flags, _prefixed_attributes(cohort))
    pruned = prune_columns(
        features, empty_share_below(EMPTY_FEATURE_THRESHOLD), always=KEYS
    )
    return order_columns(pruned, KEYS, FEATURE_GROUP_PATTERNS)


def flat_imputed(cohort: Cohort) -> dict[str, DataFrame]:
    """Build an imputed feature table for each pain scale, dropping sparse features.

    Scores are forward- then backward-filled, null doses and flags become 0, and null attributes
    take the cohort mean. Score and flag features are pruned separately before the join, then each
    scale's table is pruned again.
    """
    keep_if = empty_share_below(EMPTY_FEATURE_THRESHOLD)

    def build_score_features() -> DataFrame:
        dose_flag = when(col("in_doses"), replace_na(binarise("dipi"))).alias("dipi")
        slots = cohort.slots.select(CASE, SCALE, DAY, SLOT, *FIRST_READINGS, dose_flag)
        filled = fill_down_up(slots, FIRST_READINGS, by=[CASE], order=[DAY, SLOT])
        return _flatten_slots(filled, keep_if=keep_if)

    def build_flag_features() -> DataFrame:
        flags = exposure_flags(cohort.days).fillna(0)
        return flatten_days(flags, [CASE], DAY, STUDY_DAYS, keep_if=keep_if)

    scores, flags = run_concurrently(
        cohort.cases.sparkSession, build_score_features, build_flag_features
    )
    attributes = _prefixed_attributes(cohort)
    attributes = impute_mean(attributes, columns_except(attributes, [CASE]))
    features = _join_and_truncate(cohort, scores, flags, attributes)
    ordered = order_columns(features, KEYS, SCORE_AND_DOSE_PATTERNS)
    return split_and_prune(ordered, SCALE, keep_if, always=KEYS)


def feature_names(table: DataFrame) -> list[str]:
    """Return the non-key columns of a flat table."""
    return columns_except(table, KEYS)


def unpivot_features(spark: SparkSession, tables: Sequence[DataFrame]) -> DataFrame:
    """Unpivot and union flat tables into one row per case and feature, keeping nulls."""
    unpivoted = [
        pivot_longer(table, KEYS, None, "feature", "feature_value", value_type="bigint")
        for table in tables
    ]
    return (
        union_by_name(unpivoted)
        if unpivoted
        else spark.createDataFrame([], CELL_SCHEMA)
    )


def count_remaining_nulls(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count nulls per pain scale and feature, along with each scale's complete cases."""
    null_counts = []
    for scale, table in tables.items():
        n_complete = drop_incomplete(table).agg(count("*")).scalar()
        null_counts.append(
            count_missing(table, feature_names(table)).select(
                lit(scale).alias(SCALE),
                col(LABEL_COLUMN).alias("feature"),
                col("n_rows").alias("n_cases"),
                "n_null",
                n_complete.alias("n_complete"),
            )
        )
    combined = (
        union_by_name(null_counts)
        if null_counts
        else spark.createDataFrame([], NULL_COUNT_SCHEMA)
    )
    pct_null = percent("n_null", "n_cases").alias("pct_null")
    return combined.select(
        SCALE, "feature", "n_cases", "n_null", pct_null, "n_complete"
    )


def _flatten_slots(
    slots: DataFrame, day_prefix: str = "day", keep_if: Column | None = None
) -> DataFrame:
    return flatten_days_and_slots(
        slots,
        [CASE],
        DAY,
        SLOT,
        STUDY_DAYS,
        DAY_SLOTS,
        day_prefix,
        keep_if,
        labels=[SCALE],
    )


def _prefixed_attributes(cohort: Cohort) -> DataFrame:
    attributes = cohort.cases.drop(*DOSE_ATTRIBUTES)
    return add_affix(
        attributes, columns_except(attributes, [CASE]), prefix=ATTRIBUTE_PREFIX
    )


def _join_and_truncate(
    cohort: Cohort, scores: DataFrame, flags: DataFrame, attributes: DataFrame
) -> DataFrame:
    joined = scores.join(flags, CASE, "left").join(attributes, CASE, "left")
    return materialise(cohort.truncated(joined, feature_names(joined)))
