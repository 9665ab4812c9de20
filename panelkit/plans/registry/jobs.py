"""Jobs that prune and import a registry export and run the end-to-end study pipeline."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from panelkit.functions.aggregates import sum_or_zero
from panelkit.operators.columns import rename
from panelkit.operators.reshape import union_by_name, union_with_source, pivot_longer
from panelkit.plans.cohort import daily
from panelkit.plans.cohort import jobs as cohort_jobs
from panelkit.plans.cohort.tables import CASE, SCORES, Cohort, merge_scores_and_doses
from panelkit.plans.registry import inspection, panels
from panelkit.plans.registry.export import read_export
from panelkit.plans.registry.forms import (
    profile_attribute_sparsity,
    case_attributes,
    get_latest_forms,
)
from panelkit.session import run_concurrently, materialise_as_parquet
from panelkit.sources.files import SharedPath
from panelkit.sources.releases import Release, Tables, create_release, run_stage

SCORE_TABLES = ("scores_kuss", "scores_faces")
LONG_TABLES = ("cases", "doses", "drugs", "fluids", *SCORE_TABLES, "flags")


def prune_export(spark: SparkSession, export_path: str, output: str) -> Release:
    """Write one pruned copy of the export per sparsity rule, plus the ``kept_columns`` report."""
    export = read_export(spark, export_path)
    with create_release(spark, output) as release:
        retained_columns = release.save("kept_columns", inspection.kept_columns(export))
        pruned = inspection.prune_export_by_rule(export, retained_columns)
        release.save_all(
            {f"by_{rule}": table for rule, table in pruned.items() if table.columns}
        )
    return release


def build_attribute_tables(forms: DataFrame) -> Tables:
    """Return builders for the pruned ``cases`` table and its attribute sparsity report."""
    return {
        "cases": lambda: case_attributes(forms),
        "attribute_emptiness": lambda: profile_attribute_sparsity(forms),
    }


def long_tables(export: DataFrame) -> Tables:
    """Build the ``LONG_TABLES``, the case IDs per pain scale and the attribute sparsity report.

    ``days`` holds both the drug and fluid columns, so downstream analyses avoid a join.
    """
    forms = materialise_as_parquet(get_latest_forms(export), "forms")
    days = panels.build_daily_drugs_and_fluids(forms)
    tables = {
        **build_attribute_tables(forms),
        "doses": panels.build_dose_panel(forms),
        "drugs": panels.build_daily_drugs(forms),
        "fluids": panels.build_daily_fluids(forms),
        "days": days,
        "flags": daily.exposure_flags(days, case="id"),
    }
    for scale, panel in panels.split_scores_by_scale(
        panels.build_score_panel(forms)
    ).items():
        tables[f"scores_{scale.lower()}"] = panel
        # Every case has exactly one row for its first slot.
        tables[f"ids_{scale.lower()}"] = panel.where("day_no = 0 AND slot = 0").select(
            "id"
        )
    return tables


def import_export(spark: SparkSession, export_path: str, output: str) -> Release:
    """Write an export's long tables as one release, skipping the import if it is unchanged."""
    fingerprint = SharedPath(spark, export_path).fingerprint()
    return run_stage(
        spark, output, fingerprint, lambda: long_tables(read_export(spark, export_path))
    )


def describe_import(saved: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals (row count, non-null count, sum) per long-table value column."""
    unpivoted = {
        name: pivot_longer(
            saved[name].drop(*panels.PANEL_KEYS),
            [],
            names_to="value_column",
            value_type="double",
        )
        for name in LONG_TABLES
    }
    return (
        union_with_source(unpivoted, "saved_table")
        .groupBy("saved_table", "value_column")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_filled"),
            sum_or_zero("value").alias("total"),
        )
    )


def merge_imported_slots(saved: Mapping[str, DataFrame]) -> DataFrame:
    """Merge all scales' imported scores with the doses, restoring dropped scores as nulls."""
    scores = union_by_name(saved[name] for name in SCORE_TABLES)
    missing = {
        name: lit(None).cast("double") for name in SCORES if name not in scores.columns
    }
    return merge_scores_and_doses(scores.withColumns(missing), saved["doses"])


def build_cohort(saved: Mapping[str, DataFrame], slots: DataFrame) -> Cohort:
    """Build a :class:`Cohort` from the imported tables, using the import's 32-bit integer range."""
    tables = (saved["cases"], slots, saved["days"])
    return Cohort(*[rename(table, {"id": CASE}) for table in tables], whole_range="int")


def run_study(spark: SparkSession, export_path: str, output: str) -> dict[str, Release]:
    """Import the export and write the daily, flat and imputed tables, one subdirectory per stage.

    On restart, stages that already completed for this export are skipped.
    """
    imported = import_export(spark, export_path, f"{output}/long")
    fingerprint = imported.notes["source"]
    merged = run_stage(
        spark,
        f"{output}/slots",
        fingerprint,
        lambda: {"slots": merge_imported_slots(imported)},
    )
    cohort = build_cohort(imported, merged["slots"])

    def write_stage(name: str, build: Callable[[], Mapping[str, DataFrame]]) -> Release:
        def build_with_id_key() -> dict[str, DataFrame]:
            return {
                table_name: rename(df, {CASE: "id"})
                for table_name, df in build().items()
            }

        return run_stage(spark, f"{output}/{name}", fingerprint, build_with_id_key)

    stages = {
        "once_daily": lambda: cohort_jobs.split_by_scale(
            "once_daily", daily.once_daily(cohort)
        ),
        "flat": lambda: cohort_jobs.flat_tables(cohort),
        "flat_imputed": lambda: cohort_jobs.flat_imputed_tables(cohort),
    }
    releases = run_concurrently(
        spark, *[partial(write_stage, *stage) for stage in stages.items()]
    )
    return {"long": imported, **dict(zip(stages, releases, strict=True))}
