"""Queries over the stored and uploaded bedside sheets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.registry.queries import export
from panelkit.plans.sheets import (
    cells,
    interventions,
    jobs,
    odds,
    quality,
    scores,
    uploads,
)
from panelkit.session import make_scratch_path
from panelkit.sources.tables import table_path

SHEET_TABLE = "sheet_rows"
UPLOAD_TABLE = "sheet_uploads"
WORKBOOK_TABLE = "sheet_workbooks"


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored sheet rows and validate their schema."""
    return cells.read_sheet_rows(spark, table_path(data_dir, SHEET_TABLE))


def delivered_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads and validate their schema."""
    return uploads.read_uploads(spark, table_path(data_dir, UPLOAD_TABLE))


def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid uploads and return the rows of each file's latest valid version."""
    return jobs.accept_uploads(
        delivered_uploads(spark, data_dir), make_scratch_path(spark, "uploads")
    )


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid workbooks and return the rows of each file's latest valid version."""
    workbooks_df = uploads.read_workbooks(spark, table_path(data_dir, WORKBOOK_TABLE))
    return jobs.accept_uploads(workbooks_df, make_scratch_path(spark, "uploads"))


def workbook_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bedside study on the workbooks and return the outcome for each file and its rows."""
    workbooks_df = uploads.read_workbooks(spark, table_path(data_dir, WORKBOOK_TABLE))
    return jobs.run_bedside_study(workbooks_df, make_scratch_path(spark, "bedside"))[
        "account"
    ]["account"]


def invalid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable uploads with their rejection reasons."""
    return uploads.invalid_uploads(delivered_uploads(spark, data_dir))


def upserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into a table seeded with the stored rows and return its contents."""
    uploads_df = delivered_uploads(spark, data_dir)
    stored_df = stored_rows(spark, data_dir)
    return jobs.upsert_uploads(
        uploads_df, make_scratch_path(spark, "sheet-store"), stored_df
    ).read()


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded rows that are not yet stored."""
    return uploads.get_changed_rows(
        delivered_uploads(spark, data_dir), stored_rows(spark, data_dir)
    )


def clean_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's headers with their snake_case names."""
    return uploads.normalise_headers(delivered_uploads(spark, data_dir))


def typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with their measures parsed as integers."""
    return cells.parse_cells(stored_rows(spark, data_dir))


def bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid cells."""
    output_dir = make_scratch_path(spark, "quarantine")
    return jobs.quarantine_bad_cells(stored_rows(spark, data_dir), output_dir)[
        "bad_cells"
    ]


def scores_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table indexed by decoded time slot."""
    return scores.scores_by_slot(typed_cells(spark, data_dir))


def excluded_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations excluded from :func:`scores_by_slot`, with the reasons."""
    return scores.get_excluded_observations(typed_cells(spark, data_dir))


def scores_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table using row order as the time axis."""
    return scores.scores_by_sequence(typed_cells(spark, data_dir))


def positive_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observations with a positive pain score and read them back."""
    output_dir = make_scratch_path(spark, "positive")
    return jobs.export_positive(stored_rows(spark, data_dir), output_dir)["positive"]


def intervention_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full intervention analysis and return its key metrics."""
    output_dir = make_scratch_path(spark, "interventions")
    return jobs.analyse_interventions(stored_rows(spark, data_dir), output_dir)[
        "digest"
    ]


def score_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each pain score by intervention status."""
    return interventions.score_distributions(scores_by_slot(spark, data_dir))


def contrast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each pain score by condition for children observed under both conditions."""
    return interventions.contrast_summary(scores_by_slot(spark, data_dir))


def contrast_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's pain score difference (intervention minus no intervention)."""
    return interventions.contrast_differences(contrast_summary(spark, data_dir))


def contrast_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of the per-child score differences."""
    return interventions.contrast_quartiles(contrast_summary(spark, data_dir))


def intervention_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of intervention on median score for each pain scale."""
    return interventions.fit_intervention_logit(contrast_summary(spark, data_dir))


def item_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model intervention log odds from score, time and the 15 parent-rated items per pain scale."""
    return odds.fit_item_models(scores_by_slot(spark, data_dir))


def resampled_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic fits on 1000 bootstrap samples of children, with confidence intervals."""
    output_dir = make_scratch_path(spark, "resampled-logits")
    tables = jobs.bootstrap_interventions(stored_rows(spark, data_dir), output_dir)
    intervals_df = tables["intervals"].select("measure", "ci_low", "ci_high")
    return tables["replicates"].join(intervals_df, "measure")


def one_row_per_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one random observation per child."""
    return interventions.sample_one_row_per_child(scores_by_slot(spark, data_dir))


def interventions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rescue doses over time."""
    return interventions.interventions_over_time(scores_by_slot(spark, data_dir))


def children_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of children observed and treated at each time point."""
    return interventions.children_over_time(scores_by_slot(spark, data_dir))


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers that map to multiple identifiers of the other type."""
    return interventions.find_identifier_conflicts(scores_by_slot(spark, data_dir))


def summary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the pain scores by child and day, by child, and overall."""
    return interventions.rollup_scores(scores_by_slot(spark, data_dir))


def quality_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full data quality report and return its key metrics."""
    output_dir = make_scratch_path(spark, "quality")
    return jobs.report_quality(stored_rows(spark, data_dir), output_dir)["headline"]


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values for each measure."""
    return quality.missing_share(typed_cells(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate, mean, spread and histogram of each measure."""
    parsed_df = typed_cells(spark, data_dir)
    return quality.numeric_profile(parsed_df, scores.scores_by_sequence(parsed_df))


def item_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of the yes/no items."""
    return quality.item_domain(typed_cells(spark, data_dir))


def partly_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with some, but not all, yes/no items missing."""
    return quality.partly_missing_items(typed_cells(spark, data_dir))


def kuss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded KUSS totals with the sum of their sign scores."""
    return quality.audit_kuss_totals(typed_cells(spark, data_dir))


def score_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KUSS and PPMD distributions across all observations."""
    return quality.score_shares(scores_by_sequence(spark, data_dir))


def child_count_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distributions of observation and intervention counts per child."""
    return quality.child_count_frequencies(scores_by_sequence(spark, data_dir))


def first_pain_free_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 pain-free observations for each intervention status."""
    return quality.first_pain_free_rows(scores_by_sequence(spark, data_dir))


def positive_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count score values by intervention status for observations with a positive pain score."""
    return quality.score_counts(
        scores.positive_subset(scores_by_sequence(spark, data_dir))
    )


def children_on_both_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the children who have both KUSS and FACES ratings."""
    return quality.find_children_on_both_scales(scores_by_sequence(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each child has registry forms, bedside sheets or both."""
    return quality.source_coverage(
        export(spark, data_dir), stored_rows(spark, data_dir)
    )
