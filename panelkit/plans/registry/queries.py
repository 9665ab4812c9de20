"""Queries over the registry export in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from panelkit.operators.columns import columns_of_type
from panelkit.operators.profile import profile_extended, profile_missing, rank_columns
from panelkit.operators.reshape import union_by_name, pivot_longer
from panelkit.plans.registry import forms, inspection, jobs, panels
from panelkit.plans.registry.export import (
    ATTRIBUTES,
    CODE_BOOK_SCHEMA,
    DRUG_SOURCE_COLUMNS,
    FLUID_SOURCE_COLUMNS,
    NUMERIC_STRING_COLUMNS,
    read_export,
    slot_columns,
)
from panelkit.session import materialise, make_scratch_path
from panelkit.sources.releases import save_tables
from panelkit.sources.tables import read_table, table_path

EXPORT_TABLE = "survey_wide"
CODE_BOOK_TABLE = "value_labels"


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and validate its schema."""
    return read_export(spark, table_path(data_dir, EXPORT_TABLE))


def import_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the export, reload the saved tables and return their control totals."""
    path = table_path(data_dir, EXPORT_TABLE)
    return jobs.describe_import(
        jobs.import_export(spark, path, make_scratch_path(spark, "import"))
    )


def study_once_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study pipeline and return the union of the once-daily tables of all scales."""
    path = table_path(data_dir, EXPORT_TABLE)
    stages = jobs.run_study(spark, path, make_scratch_path(spark, "study"))
    return union_by_name(stages["once_daily"].values())


def current_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's latest form with its form number, weight and parsed numeric strings."""
    latest_forms = forms.get_latest_forms(
        export(spark, data_dir), NUMERIC_STRING_COLUMNS
    )
    return latest_forms.select("id", "nr", "n_forms", "weight", *NUMERIC_STRING_COLUMNS)


def case_attribute_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retained attributes and their report, and return the attributes in long format."""
    latest_forms = materialise(
        forms.get_latest_forms(export(spark, data_dir), ATTRIBUTES)
    )
    release = save_tables(
        spark,
        jobs.build_attribute_tables(latest_forms),
        make_scratch_path(spark, "attributes"),
    )
    return pivot_longer(
        release["cases"], ["id"], None, "attribute", "attribute_value", "int"
    )


def attribute_emptiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases where each attribute is null or 0, and flag whether it is retained."""
    return forms.profile_attribute_sparsity(
        forms.get_latest_forms(export(spark, data_dir), ATTRIBUTES)
    )


def dose_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opioid doses in µg/kg per case, day and slot, with a flag for a second dose."""
    columns = slot_columns("dipi_mg", "dipi_given")
    return panels.build_dose_panel(
        forms.get_latest_forms(export(spark, data_dir), columns)
    )


def daily_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analgesic doses in mg/kg per case and day."""
    return panels.build_daily_drugs(
        forms.get_latest_forms(export(spark, data_dir), DRUG_SOURCE_COLUMNS)
    )


def daily_fluids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oral intake and infusion in ml/kg, vomiting and anti-emetics per case and day."""
    return panels.build_daily_fluids(
        forms.get_latest_forms(export(spark, data_dir), FLUID_SOURCE_COLUMNS)
    )


def score_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pain ratings per case, day and slot. Scores pruned from a scale's table are null."""
    columns = slot_columns("kuss", "faces", "ppmd")
    panel = panels.build_score_panel(
        materialise(forms.get_latest_forms(export(spark, data_dir), columns))
    )
    return union_by_name(
        [panel.limit(0), *panels.split_scores_by_scale(panel).values()]
    )


def measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per form and slot column, with its day, slot, reading and measure."""
    return panels.unpivot_measures(export(spark, data_dir))


def fluid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fluid and nausea values in long format, skipping forms that have none."""
    return panels.unpivot_fluids(export(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forms per code in each coded column, including unlabelled codes and unused labels."""
    code_book = read_table(
        spark, table_path(data_dir, CODE_BOOK_TABLE), CODE_BOOK_SCHEMA
    )
    return inspection.label_counts(export(spark, data_dir), code_book)


def recoded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each score column's old and new name, new position and completeness."""
    return inspection.build_rename_report(export(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and null-or-zero values per column, ranking the sparsest first."""
    profile = profile_missing(export(spark, data_dir))
    return rank_columns(profile, "n_null_or_zero").drop("column_no", "n_rows")


def kept_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pruned export for each of three pruning rules and return the retained columns."""
    path = table_path(data_dir, EXPORT_TABLE)
    return jobs.prune_export(spark, path, make_scratch_path(spark, "pruned"))[
        "kept_columns"
    ]


def extended_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, mean, dispersion and missingness for every double column."""
    export_df = export(spark, data_dir)
    return profile_extended(export_df, columns_of_type(export_df, DoubleType))
