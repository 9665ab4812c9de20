"""Streaming upserts of the latest version of each form or sheet file.

The queries are stateless: the target table tracks the stored versions, and merging an equal or
older version is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelkit.operators.filters import latest_per_key
from panelkit.plans.registry.forms import add_case_id
from panelkit.plans.sheets import uploads
from panelkit.plans.sheets.cells import parse_cells
from panelkit.plans.sheets.scores import scores_by_sequence
from panelkit.session import materialise, run_concurrently
from panelkit.sources.upserts import UpsertTable
from panelkit.streaming.runner import start


def get_form_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the target table of :func:`start_form_upserts` in ``output``."""
    return UpsertTable(spark, f"{output}/forms", "id", ["nr"])


def get_latest_forms(forms: DataFrame) -> DataFrame:
    """Return the full form with the highest ``nr`` for each case."""
    return latest_per_key(add_case_id(forms), ["id"], ["nr"])


def start_form_upserts(
    forms: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the result of :func:`get_latest_forms` for each micro-batch."""

    def write_batch(batch_df: DataFrame) -> None:
        get_form_table(batch_df.sparkSession, output).merge(get_latest_forms(batch_df))

    return start(forms, write_batch, output, every)


def get_score_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the target table of :func:`start_score_upserts` in ``output``."""
    return uploads.get_sheet_table(spark, f"{output}/scores")


def compute_upload_scores(current: DataFrame) -> DataFrame:
    """Compute scores by sequence for valid uploads, keeping their ``upload_id``."""
    rows = uploads.parse_upload_rows(current)
    return scores_by_sequence(
        parse_cells(rows, keep=("file_name", "row_no", "upload_id"))
    )


def start_score_upserts(
    upload_stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the scores of each file's latest valid version and quarantine invalid uploads."""

    def write_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession

        def upsert_scores() -> None:
            latest_uploads = materialise(uploads.get_latest_uploads(batch_df))
            get_score_table(spark, output).merge(
                compute_upload_scores(latest_uploads), versions=latest_uploads
            )

        def quarantine_invalid_uploads() -> None:
            uploads.get_quarantine_table(spark, output).merge(
                uploads.invalid_uploads(batch_df)
            )

        run_concurrently(spark, upsert_scores, quarantine_invalid_uploads)

    return start(upload_stream, write_batch, output, every)
