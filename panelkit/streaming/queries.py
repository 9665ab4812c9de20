"""Queries that run each streaming job over a whole data folder and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.registry.queries import EXPORT_TABLE
from panelkit.plans.sheets.queries import SHEET_TABLE, UPLOAD_TABLE
from panelkit.session import make_scratch_path
from panelkit.sources.tables import table_path
from panelkit.streaming import jobs


def streamed_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forms and return the number, age, sex and weight from each case's latest form."""
    path = table_path(data_dir, EXPORT_TABLE)
    forms = jobs.stream_forms(spark, path, make_scratch_path(spark, "forms"))
    return forms.select("id", "nr", "alter_monate", "geschlecht", "gewicht")


def streamed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads and return the scores of each file's latest valid version."""
    path = table_path(data_dir, UPLOAD_TABLE)
    return jobs.stream_scores(spark, path, make_scratch_path(spark, "scores"))


def streamed_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sheet rows and return the final pain score counts."""
    path = table_path(data_dir, SHEET_TABLE)
    return jobs.stream_score_counts(
        spark, path, make_scratch_path(spark, "score-counts")
    )


def streamed_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sheet rows and return the daily intake metrics."""
    path = table_path(data_dir, SHEET_TABLE)
    return jobs.stream_daily_intake(spark, path, make_scratch_path(spark, "intake"))
