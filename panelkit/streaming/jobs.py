"""Streaming jobs that read a folder of Parquet files and maintain a table in an output folder.

Each job processes the available files in micro-batches of ``files_per_batch`` and returns its
table, which is empty if no file has ever arrived. If ``every`` sets a trigger interval, such as
'1 minute', the job polls for new files until it is stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.plans.registry.export import EXPORT_SCHEMA
from panelkit.plans.sheets.cells import SHEET_SCHEMA
from panelkit.plans.sheets.uploads import UPLOAD_SCHEMA
from panelkit.sources.tables import empty_table
from panelkit.sources.upserts import UpsertTable
from panelkit.streaming import monitors, upserts
from panelkit.streaming.runner import FILES_PER_BATCH, read_stream


def stream_forms(
    spark: SparkSession,
    path: str,
    output: str,
    every: str | None = None,
    compact: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest registry form per case from a stream of forms and corrections."""
    forms = read_stream(spark, path, EXPORT_SCHEMA, files_per_batch)
    upserts.start_form_upserts(forms, output, every).awaitTermination()
    return _read_upsert_table(
        upserts.get_form_table(spark, output),
        compact,
        upserts.get_latest_forms,
        forms.schema,
    )


def stream_scores(
    spark: SparkSession,
    path: str,
    output: str,
    every: str | None = None,
    compact: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the scores of each sheet file's latest valid version from a stream of uploads."""
    upload_stream = read_stream(spark, path, UPLOAD_SCHEMA, files_per_batch)
    upserts.start_score_upserts(upload_stream, output, every).awaitTermination()
    return _read_upsert_table(
        upserts.get_score_table(spark, output),
        compact,
        upserts.compute_upload_scores,
        UPLOAD_SCHEMA,
    )


def stream_score_counts(
    spark: SparkSession,
    path: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain pain score counts, with and without intervention, from a stream of sheet rows."""
    rows = read_stream(spark, path, SHEET_SCHEMA, files_per_batch)
    return _read_counts_or_empty(monitors.aggregate_score_counts(rows), output, every)


def stream_daily_intake(
    spark: SparkSession,
    path: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily row, missing-value and intervention counts from a stream of sheet rows."""
    rows = read_stream(spark, path, SHEET_SCHEMA, files_per_batch)
    return _read_counts_or_empty(monitors.aggregate_daily_intake(rows), output, every)


def _read_upsert_table(
    table: UpsertTable,
    compact: bool,
    transform: Callable[[DataFrame], DataFrame],
    source_schema: StructType,
) -> DataFrame:
    if not table.exists():
        return transform(empty_table(table.spark, source_schema))
    if compact:
        table.compact()
    return table.read()


def _read_counts_or_empty(
    counts: DataFrame, output: str, every: str | None
) -> DataFrame:
    monitors.start_counts_stream(counts, output, every).awaitTermination()
    try:
        return monitors.read_current_counts(counts.sparkSession, output)
    except FileNotFoundError:
        return empty_table(counts.sparkSession, counts.schema)
