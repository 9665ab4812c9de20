"""Queries over the cohort tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.models.least_squares import GOODNESS_OF_FIT_COLUMNS
from panelkit.operators.flatten import flatten_days
from panelkit.operators.impute import impute_mean
from panelkit.operators.reshape import union_by_name, union_with_source
from panelkit.plans.cohort import daily, flat, jobs
from panelkit.plans.cohort.tables import (
    ATTRIBUTES,
    CASE,
    DAY,
    SCALE,
    STUDY_DAYS,
    read_cohort,
    read_cohort_table,
    read_days,
    read_slots,
)
from panelkit.session import make_scratch_path


def once_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table for each pain scale and return their union."""
    release = jobs.write_once_daily(
        spark, data_dir, make_scratch_path(spark, "once-daily")
    )
    return union_by_name(release.values())


def flat_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table and return it unpivoted to one row per case and feature."""
    release = jobs.write_flat(spark, data_dir, make_scratch_path(spark, "flat"))
    return flat.unpivot_features(spark, list(release.values()))


def flat_imputed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed flat table for each pain scale and return their unpivoted union."""
    release = jobs.write_flat_imputed(
        spark, data_dir, make_scratch_path(spark, "flat-imputed")
    )
    return flat.unpivot_features(spark, list(release.values()))


def flat_imputed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the remaining nulls in each feature of the imputed flat tables."""
    return flat.count_remaining_nulls(
        spark, flat.flat_imputed(read_cohort(spark, data_dir))
    )


def exposure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binary flags per case and day for painkillers, infusion, and nausea or vomiting."""
    return daily.exposure_flags(read_days(spark, data_dir))


def scores_with_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pain score with the opioid dose for the same slot."""
    return daily.scores_with_doses(read_slots(spark, data_dir))


def scores_and_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every slot that has a score, a dose or both."""
    return daily.outer_join_scores_and_doses(
        *_read_tables(spark, data_dir, "scores", "doses")
    )


def filled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pain scores, forward- then backward-filled within each case."""
    return daily.fill_score_gaps(read_cohort_table(spark, data_dir, "scores"))


def flattened_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case with each painkiller's daily values and five summary statistics."""
    drugs = read_cohort_table(spark, data_dir, "drugs").distinct()
    return flatten_days(drugs, [CASE], DAY, STUDY_DAYS)


def flattened_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case with each score's nine readings and daily and overall statistics."""
    return flat.flatten_scores(read_cohort_table(spark, data_dir, "scores"))


def mean_imputed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases with missing attributes imputed with the cohort mean."""
    return impute_mean(read_cohort_table(spark, data_dir, "cases"), ATTRIBUTES)


def drug_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, non-zero doses and distinct treated cases for each painkiller."""
    return daily.drug_use(read_cohort_table(spark, data_dir, "drugs"))


def scaled_fluids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fluid intake min-max scaled across the cohort and within each day."""
    return daily.scale_fluids(read_cohort_table(spark, data_dir, "fluids"))


def highest_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of cases by total opioid dose."""
    return daily.top_cases_by_dose(read_cohort_table(spark, data_dir, "doses"))


def stacked_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four detail tables by column name, tagging each row with its source table."""
    names = ("scores", "doses", "drugs", "fluids")
    tables = {name: read_cohort_table(spark, data_dir, name) for name in names}
    return union_with_source(tables, "source_table")


def discharge_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scale's discharge-day regression and return coefficients and fit statistics."""
    release = jobs.write_discharge_models(
        spark, data_dir, make_scratch_path(spark, "discharge")
    )
    return release["coefficients"].join(
        release["summaries"].select(SCALE, *GOODNESS_OF_FIT_COLUMNS), SCALE
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed KUSS table's importance matrix and return one row per feature pair."""
    return jobs.write_importance(
        spark, data_dir, make_scratch_path(spark, "importance")
    )["pairs"]


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each scale's imputed table to its top 25% of features and return the selection."""
    output = make_scratch_path(spark, "selection")
    return jobs.write_feature_selection(spark, data_dir, output)["selection"]


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_cohort_table(spark, data_dir, name) for name in names]
