"""Jobs that process bedside sheets and write tables to an output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.plans.sheets import account, interventions, odds, quality, scores, uploads
from panelkit.plans.sheets.cells import find_invalid_cells, has_identifiers, parse_cells
from panelkit.session import materialise, run_concurrently, materialise_as_parquet
from panelkit.sources.releases import Release, create_release, save_tables
from panelkit.sources.upserts import UpsertTable


def analyse_interventions(
    rows: DataFrame, output: str, seed: int = interventions.SAMPLE_SEED
) -> Release:
    """Write the scores by slot, their distributions, contrasts and models, and a ``digest``."""
    with create_release(rows.sparkSession, output) as release:
        scores_by_slot = release.save(
            "sheet_scores_by_slot", scores.scores_by_slot(parse_cells(rows))
        )
        release.save_all(
            {
                "contrast_summary": lambda: interventions.contrast_summary(
                    scores_by_slot
                ),
                "score_distributions": lambda: interventions.score_distributions(
                    scores_by_slot
                ),
                "sample_one_per_child": lambda: interventions.sample_one_row_per_child(
                    scores_by_slot, seed
                ),
            }
        )
        summary = release["contrast_summary"]
        release.save_all(
            {
                "contrast_quartiles": lambda: interventions.contrast_quartiles(summary),
                "intervention_logit": lambda: interventions.fit_intervention_logit(
                    summary
                ),
            }
        )
        quartiles = release["contrast_quartiles"]
        coefficients = release["intervention_logit"]
        release.save(
            "digest",
            interventions.build_digest(scores_by_slot, quartiles, coefficients),
        )
    return release


def model_items(
    rows: DataFrame,
    output: str,
    target: str = "interv",
    predictors: Sequence[str] = odds.ITEM_PREDICTORS,
) -> Release:
    """Fit a model per pain scale, adding time and PPMD items, and write its ``coefficients``."""
    coefficients = odds.fit_item_models(
        scores.scores_by_slot(parse_cells(rows)), target, predictors
    )
    return save_tables(
        rows.sparkSession, {"coefficients": coefficients.coalesce(1)}, output
    )


def bootstrap_interventions(
    rows: DataFrame,
    output: str,
    resamples: int = odds.N_RESAMPLES,
    seed: int = odds.SEED,
) -> Release:
    """Refit each pain score's logistic model on Poisson-weighted resamples of the children.

    ``weights`` has every child's weight in every replicate, for use with any other model.
    ``replicates`` has the coefficients of each fit, and ``intervals`` their 95% intervals.
    """
    summary = interventions.contrast_summary(scores.scores_by_slot(parse_cells(rows)))
    with create_release(rows.sparkSession, output, seed=seed) as release:
        bootstrap = odds.child_bootstrap(
            release.save("contrast_summary", summary), resamples, seed
        )
        release.save_all(
            {
                "replicates": lambda: odds.fit_replicates(bootstrap),
                "weights": bootstrap.weights,
            }
        )
        release.save("intervals", odds.log_odds_intervals(release["replicates"]))
    return release


def report_quality(rows: DataFrame, output: str) -> Release:
    """Write the scores by sequence, the data quality tables and the ``headline`` metrics."""
    parsed_df = materialise(parse_cells(rows).where(has_identifiers()))
    with create_release(rows.sparkSession, output) as release:
        scores_by_sequence = release.save(
            "sheet_scores_by_sequence", scores.scores_by_sequence(parsed_df)
        )
        positive_scores = scores.positive_subset(scores_by_sequence)
        release.save_all(
            {
                "sheet_numeric_profile": lambda: quality.numeric_profile(
                    parsed_df, scores_by_sequence
                ),
                "sheet_missing_share": lambda: quality.missing_share(parsed_df),
                "ppmd_item_domain": lambda: quality.item_domain(parsed_df),
                "ppmd_partly_missing": lambda: quality.partly_missing_items(parsed_df),
                "score_shares": lambda: quality.score_shares(scores_by_sequence),
                "child_count_frequencies": lambda: quality.child_count_frequencies(
                    scores_by_sequence
                ),
                "zero_score_first_rows": lambda: quality.first_pain_free_rows(
                    scores_by_sequence
                ),
                "positive_subset_export": positive_scores,
                "positive_score_counts": lambda: quality.score_counts(positive_scores),
                "headline": lambda: quality.headline_metrics(scores_by_sequence),
            }
        )
    return release


def export_positive(rows: DataFrame, output: str) -> Release:
    """Write the observations that show any pain to ``positive``, overwriting any earlier export."""
    positive_scores = scores.positive_subset(
        scores.scores_by_sequence(parse_cells(rows))
    )
    return save_tables(rows.sparkSession, {"positive": positive_scores}, output)


def quarantine_bad_cells(rows: DataFrame, output: str) -> Release:
    """Write invalid cells to ``bad_cells`` for the wards to correct."""
    return save_tables(
        rows.sparkSession, {"bad_cells": find_invalid_cells(rows)}, output
    )


def accept_uploads(raw_uploads: DataFrame, output: str) -> DataFrame:
    """Parse each file's latest valid upload and quarantine invalid ones in ``output/invalid``."""
    quarantine_table = uploads.get_quarantine_table(raw_uploads.sparkSession, output)
    quarantine_table.merge(uploads.invalid_uploads(raw_uploads))
    return uploads.parse_upload_rows(uploads.get_latest_uploads(raw_uploads))


def run_bedside_study(raw_uploads: DataFrame, output: str) -> dict[str, Release]:
    """Run the intervention analysis and quality report on the uploads, and reconcile every file.

    Results are written to the subdirectories ``interventions``, ``quality`` and ``account``, and
    invalid uploads to ``invalid``. A rerun replaces them.
    """
    spark = raw_uploads.sparkSession
    latest_uploads = materialise(uploads.get_latest_uploads(raw_uploads))
    rows = materialise_as_parquet(account.flag_empty_rows(latest_uploads), "sheet-rows")
    non_empty_rows = rows.where("NOT is_empty")
    analysis, report, _ = run_concurrently(
        spark,
        lambda: analyse_interventions(non_empty_rows, f"{output}/interventions"),
        lambda: report_quality(non_empty_rows, f"{output}/quality"),
        lambda: uploads.get_quarantine_table(spark, output).merge(
            uploads.invalid_uploads(raw_uploads)
        ),
    )
    scores_by_sequence = report["sheet_scores_by_sequence"]
    contrasts = analysis["contrast_summary"]
    outcomes = account.reconcile_uploads(
        raw_uploads, latest_uploads, rows, scores_by_sequence, contrasts
    )
    reconciliation = save_tables(spark, {"account": outcomes}, f"{output}/account")
    return {"interventions": analysis, "quality": report, "account": reconciliation}


def upsert_uploads(
    raw_uploads: DataFrame, output: str, initial_rows: DataFrame | None = None
) -> UpsertTable:
    """Upsert uploads into ``output/sheets`` and quarantine invalid ones in ``output/invalid``.

    ``initial_rows`` seeds the table and is read only if the table does not exist yet.
    """
    spark = raw_uploads.sparkSession
    sheet_table = uploads.get_sheet_table(spark, f"{output}/sheets")
    quarantine_table = uploads.get_quarantine_table(spark, output)

    def seed_if_missing() -> None:
        if initial_rows is not None and not sheet_table.exists():
            uploads.seed_sheet_table(sheet_table, initial_rows)

    latest_uploads, *_ = run_concurrently(
        spark,
        lambda: materialise(uploads.get_latest_uploads(raw_uploads)),
        lambda: quarantine_table.merge(uploads.invalid_uploads(raw_uploads)),
        seed_if_missing,
    )
    sheet_table.merge(
        uploads.parse_upload_rows(latest_uploads), versions=latest_uploads
    )
    return sheet_table
