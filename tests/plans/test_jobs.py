"""Test job outputs, failure recovery and idempotent reruns."""

import re

import pyarrow.parquet as pq
import pytest

from panelkit import cli
from panelkit.expected import expected_sql
from panelkit.operators.reshape import union_by_name
from panelkit.plans.cohort import jobs as cohort_jobs
from panelkit.plans.registry import inspection
from panelkit.plans.registry import jobs as registry_jobs
from panelkit.plans.registry.queries import export
from panelkit.plans.sheets.uploads import get_quarantine_table, get_sheet_table
from panelkit.sources.releases import load_tables
from panelkit.sources.tables import SchemaError
from tests.support import SimulatedJobFailure, assert_same_table, rows, run_sql, stop


def assert_matches_expected_sql(df, data_dir, name):
    assert_same_table(df.toArrow(), run_sql(data_dir, expected_sql(name)))


def get_column_prefixes(df):
    """Return the distinct column name prefixes in order, joined by spaces."""
    return " ".join(dict.fromkeys(name.split("_")[0] for name in df.columns))


def test_study_resumes_from_failed_stage(spark, data_dir, tmp_path, monkeypatch):
    path = f"{data_dir}/survey_wide.parquet"
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(cohort_jobs, "flat_imputed_tables", stop)
        registry_jobs.run_study(spark, path, output_dir)
    monkeypatch.setattr(registry_jobs, "long_tables", stop)
    monkeypatch.setattr(cohort_jobs, "flat_tables", stop)
    stages = registry_jobs.run_study(spark, path, output_dir)

    assert_matches_expected_sql(
        union_by_name(stages["once_daily"].values()), data_dir, "study_once_daily"
    )
    long_tables = stages["long"]
    assert rows(long_tables["ids_kuss"]) == rows(
        long_tables["scores_kuss"].select("id").distinct()
    )
    assert list(stages["once_daily"]) == ["once_daily_FACES", "once_daily_KUSS"]
    assert re.fullmatch(
        "id pain (faces |kuss |ppmd )+dipi (ibuprofen |metamizol |paracetamol )+infusion ponv nr",
        get_column_prefixes(stages["flat"]["flat"]),
    )
    imputed_df = stages["flat_imputed"]["flat_imputed_KUSS"]
    assert get_column_prefixes(imputed_df).startswith("id pain kuss ppmd dipi")


def test_import_reports_missing_column_before_writing(spark, data_dir, tmp_path):
    incomplete = pq.read_table(f"{data_dir}/survey_wide.parquet").drop_columns(
        "gewicht"
    )
    pq.write_table(incomplete, tmp_path / "export.parquet")
    with pytest.raises(SchemaError, match="gewicht is absent"):
        cli.main(
            ["import", str(tmp_path / "export.parquet"), str(tmp_path / "out")], spark
        )
    assert not (tmp_path / "out").exists()


def test_pruned_exports_preserve_rows_and_values(spark, data_dir, tmp_path):
    path = f"{data_dir}/survey_wide.parquet"
    cli.main(["prune-export", path, str(tmp_path)], spark)
    retained = (
        run_sql(data_dir, expected_sql("kept_columns")).sort_by("column_no").to_pylist()
    )
    for rule in inspection.prune_rules():
        pruned_df = load_tables(spark, str(tmp_path))[f"by_{rule}"]
        assert pruned_df.columns == [
            row["column_label"] for row in retained if row["prune_rule"] == rule
        ]
        assert_same_table(
            pruned_df.toArrow(), pq.read_table(path, columns=pruned_df.columns)
        )


def test_rename_score_columns_preserves_values_and_rejects_collisions(spark, data_dir):
    forms_df = export(spark, data_dir)
    renamed_df = inspection.rename_score_columns(forms_df)
    assert renamed_df.columns[:2] == ["nr", "0_0#faces"]
    assert rows(renamed_df.select("nr", "0_0_second#kuss")) == rows(
        forms_df.select("nr", "awr_kuss_15")
    )
    with pytest.raises(ValueError, match="share a name"):
        inspection.rename_score_columns(forms_df.selectExpr("*", "0 AS awr_15_kuss"))


def test_upsert_sheets_is_idempotent(spark, data_dir, tmp_path):
    command = ["upsert-sheets", f"{data_dir}/sheet_uploads.parquet", str(tmp_path)]
    command += ["--stored", f"{data_dir}/sheet_rows.parquet"]
    cli.main(command, spark)
    cli.main([*command, "--compact"], spark)
    assert_matches_expected_sql(
        get_sheet_table(spark, f"{tmp_path}/sheets").read(), data_dir, "upserted_rows"
    )
    assert_matches_expected_sql(
        get_quarantine_table(spark, str(tmp_path)).read(), data_dir, "invalid_uploads"
    )


def test_quality_report_tables_match_expected_sql(spark, data_dir, tmp_path):
    cli.main(["quality-report", f"{data_dir}/sheet_rows.parquet", str(tmp_path)], spark)
    sql_names = {
        "sheet_scores_by_sequence": "scores_by_sequence",
        "sheet_missing_share": "missing_share",
        "sheet_numeric_profile": "numeric_profile",
        "ppmd_item_domain": "item_domain",
        "ppmd_partly_missing": "partly_missing_items",
        "score_shares": "score_shares",
        "child_count_frequencies": "child_count_frequencies",
        "zero_score_first_rows": "first_pain_free_rows",
        "positive_subset_export": "positive_subset",
        "positive_score_counts": "positive_score_counts",
        "headline": "quality_headline",
    }
    report = load_tables(spark, str(tmp_path))
    assert set(report) == set(sql_names)
    for table_name, sql_name in sql_names.items():
        assert_matches_expected_sql(report[table_name], data_dir, sql_name)


def test_export_replaces_previous_output(spark, data_dir, tmp_path):
    uploads_path = f"{data_dir}/sheet_uploads.parquet"
    cli.main(
        ["export-positive", uploads_path, str(tmp_path), "--source", "uploads"], spark
    )
    cli.main(
        ["export-positive", f"{data_dir}/sheet_rows.parquet", str(tmp_path)], spark
    )
    assert_matches_expected_sql(
        load_tables(spark, str(tmp_path))["positive"], data_dir, "positive_subset"
    )


def test_parser_omits_unspecified_options():
    options = cli.build_parser().parse_args(
        ["importance", "in", "out", "--max-trials", "9"]
    )
    assert vars(options) == {
        "job": "importance",
        "input": "in",
        "output": "out",
        "max_trials": 9,
    }
