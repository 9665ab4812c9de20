"""Reconciliation of uploaded files and their rows against the outputs of a study run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_if, expr, size, when

from panelkit.functions.syntax import array_sql
from panelkit.operators.sizes import broadcast_if_small
from panelkit.plans.sheets import uploads
from panelkit.plans.sheets.cells import CHILD_ID, IDENTIFIERS, MEASURES, TEXT_COLUMNS
from panelkit.plans.sheets.scores import with_sum_of_scales

COUNT_COLUMNS = (
    "n_rows",
    "n_empty",
    "n_without_id",
    "n_observations",
    "n_positive",
    "n_in_contrast",
)


def flag_empty_rows(latest_uploads: DataFrame) -> DataFrame:
    """Parse valid uploads into rows, setting ``is_empty`` if all cells besides time are blank."""
    n_unmatched = size(uploads.get_layout(latest_uploads).lacking_headings(MEASURES))
    rows = uploads.parse_upload_rows(
        latest_uploads.withColumn("n_unmatched", n_unmatched), ("n_unmatched",)
    )
    # A measure missing from the header is parsed as 'N' on every row, so it does not count as data.
    n_filled_sql = f"size(filter({array_sql([*IDENTIFIERS, *MEASURES])}, cell -> trim(cell) <> ''))"
    return rows.withColumn("is_empty", expr(f"{n_filled_sql} = n_unmatched")).drop(
        "n_unmatched"
    )


def reconcile_uploads(
    raw_uploads: DataFrame,
    latest_uploads: DataFrame,
    rows: DataFrame,
    scores_by_sequence: DataFrame,
    contrast_summary: DataFrame,
) -> DataFrame:
    """Classify each upload's ``outcome`` as 'used', 'superseded', 'unreadable' or 'bad_headings'.

    Used uploads also get ``COUNT_COLUMNS``. Each row counts as empty, missing identifiers, or an
    observation. Observations that show pain, and those of children observed under both conditions,
    are also counted.
    """
    n_missing_headers = array_size(
        uploads.get_layout(raw_uploads).lacking_headings(TEXT_COLUMNS)
    )
    skip_reason = when(n_missing_headers == 0, "superseded").when(
        n_missing_headers > 0, "bad_headings"
    )
    fallback_outcome = skip_reason.otherwise("unreadable").alias("fate")

    row_counts = rows.groupBy("file_name").agg(
        count("*").alias("n_rows"), count_if("is_empty").alias("n_empty")
    )
    contrast_children = contrast_summary.selectExpr(
        CHILD_ID, "true AS contrasted"
    ).distinct()
    observation_counts = (
        with_sum_of_scales(scores_by_sequence)
        .groupBy("file_name", CHILD_ID)
        .agg(count("*").alias("n"), expr("count_if(sum_scales > 0) AS n_positive"))
        .join(broadcast_if_small(contrast_children), CHILD_ID, "left")
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("n_observations"),
            F.sum("n_positive").alias("n_positive"),
            expr("sum(n) FILTER (WHERE contrasted) AS n_in_contrast"),
        )
    )
    used_uploads = (
        latest_uploads.selectExpr("upload_id", "file_name", "'used' AS outcome")
        .join(row_counts, "file_name", "left")
        .join(observation_counts, "file_name", "left")
        .fillna(0)
        .withColumn("n_without_id", expr("n_rows - n_empty - n_observations"))
    )
    return (
        raw_uploads.select("upload_id", "file_name", fallback_outcome)
        .distinct()
        .join(used_uploads.drop("file_name"), "upload_id", "left")
        .selectExpr(
            "upload_id",
            "file_name",
            "coalesce(outcome, fate) AS outcome",
            *COUNT_COLUMNS,
        )
    )
