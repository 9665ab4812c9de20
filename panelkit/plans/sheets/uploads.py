"""Validate and parse uploaded sheet files, and keep the sheet table up to date.

An upload stores its sheet in ``file_text`` for text files or ``file_cells`` for workbooks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampNTZType

from panelkit.functions.headings import clean_name_array
from panelkit.operators.filters import latest_per_key
from panelkit.operators.joins import natural_join
from panelkit.plans.sheets.cells import (
    CELL_COLUMNS,
    CHILD_ID,
    MEASURES,
    NOT_AVAILABLE,
    TEXT_COLUMNS,
)
from panelkit.session import materialise, materialise_as_parquet
from panelkit.sources.folders import read_files
from panelkit.sources.tables import (
    repartition_for_parallelism,
    read_table,
    build_schema,
)
from panelkit.sources.text_files import Layout, TextLayout, decode_utf8
from panelkit.sources.upserts import UpsertTable
from panelkit.sources.workbooks import parse_first_sheets

UPLOAD_METADATA_TYPES = {
    "upload_id": LongType(),
    "file_name": StringType(),
    "saved_at": TimestampNTZType(),
}
UPLOAD_SCHEMA = build_schema(UPLOAD_METADATA_TYPES | {"file_text": StringType()})
WORKBOOK_SCHEMA = build_schema(UPLOAD_METADATA_TYPES | {"file_bytes": BinaryType()})

# Ordering columns for uploads of the same file; the highest values identify the latest version.
VERSION_COLUMNS = ("saved_at", "upload_id")

# The sheet template spells the record number header 'reaI_ID', with a capital i.
HEADER_ALIASES = {
    "real_id": ["realid", "reaiid"],
    CHILD_ID: ["pseudo"],
    "time_code": ["time"],
} | {measure: [measure] for measure in MEASURES}
TEXT_LAYOUT = TextLayout("file_text", HEADER_ALIASES, len(CELL_COLUMNS), NOT_AVAILABLE)
WORKBOOK_LAYOUT = Layout("file_cells", HEADER_ALIASES, len(CELL_COLUMNS), NOT_AVAILABLE)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of uploads."""
    return read_table(spark, path, UPLOAD_SCHEMA).select(*UPLOAD_SCHEMA.names)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of uploaded ``.xlsx`` workbooks, parsing each once."""
    workbooks_df = read_table(spark, path, WORKBOOK_SCHEMA).select(
        *WORKBOOK_SCHEMA.names
    )
    return _with_cells(repartition_for_parallelism(workbooks_df, ["upload_id"]))


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a directory as a workbook, regardless of its extension."""
    return _with_cells(_read_files_as_uploads(spark, folder))


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of text files as uploads, converting any ``.xlsx`` files to text."""
    files_df = _read_files_as_uploads(spark, folder)
    is_workbook = col("file_name").ilike("%.xlsx")
    text_files_df = files_df.where(~is_workbook).select(
        *UPLOAD_METADATA_TYPES, decode_utf8(col("file_bytes"))
    )
    workbook_text = TEXT_LAYOUT.text_of(col("file_cells"))
    workbooks_df = _with_cells(files_df.where(is_workbook)).select(
        *UPLOAD_METADATA_TYPES, workbook_text
    )
    return materialise_as_parquet(
        text_files_df.union(workbooks_df).toDF(*UPLOAD_SCHEMA.names), "uploads"
    )


def get_layout(uploads_df: DataFrame) -> Layout:
    """Return the workbook or text layout, depending on which content column is present."""
    return (
        WORKBOOK_LAYOUT
        if WORKBOOK_LAYOUT.content in uploads_df.columns
        else TEXT_LAYOUT
    )


def invalid_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the distinct unreadable uploads with their rejection ``reason``."""
    layout = get_layout(uploads_df)
    missing_headers = array_join(layout.lacking_headings(TEXT_COLUMNS), ", ")
    reason = (
        when(
            missing_headers.isNull(),
            "no text" if layout is TEXT_LAYOUT else "no readable sheet",
        )
        .when(layout.is_empty(), "empty file")
        .otherwise(concat(lit("no heading for "), missing_headers))
    )
    return (
        uploads_df.where(~_is_valid(uploads_df))
        .select(*UPLOAD_METADATA_TYPES, reason.alias("reason"))
        .distinct()
    )


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest valid upload of each file."""
    return latest_per_key(
        uploads_df.where(_is_valid(uploads_df)), ["file_name"], VERSION_COLUMNS
    )


def parse_upload_rows(
    uploads_df: DataFrame, keep: tuple[str, ...] = ("upload_id",)
) -> DataFrame:
    """Parse valid uploads into one row of string cells per line, retaining the ``keep`` columns."""
    rows_df = get_layout(uploads_df).rows(uploads_df, ["file_name", *keep])
    return rows_df.selectExpr("file_name", "row_no", *keep, *CELL_COLUMNS)


def normalise_headers(uploads_df: DataFrame) -> DataFrame:
    """Return the headers of each non-empty text upload with their unique snake_case names."""
    headers_df = (
        uploads_df.where("file_text <> ''")
        .select("upload_id", TEXT_LAYOUT.heading_line().alias("heading"))
        .distinct()
        .withColumn("clean_name", clean_name_array("heading"))
    )
    return headers_df.selectExpr(
        "upload_id", "posexplode(arrays_zip(heading, clean_name)) AS (position, names)"
    ).selectExpr("upload_id", "position + 1 AS column_no", "names.*")


def get_changed_rows(uploads_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return uploaded rows whose cells match no stored row of the same file, flagging new files."""
    latest_df = materialise(get_latest_uploads(uploads_df))
    existing_df = stored_df.join(latest_df.select("file_name"), "file_name", "semi")
    existing_cells_df = existing_df.selectExpr(
        "file_name", *[f"nullif({c}, '') AS {c}" for c in CELL_COLUMNS]
    )
    existing_files_df = existing_df.select(
        "file_name", lit(False).alias("new_file")
    ).distinct()
    flagged_df = latest_df.join(existing_files_df, "file_name", "left").fillna(
        {"new_file": True}
    )
    rows_df = parse_upload_rows(flagged_df, keep=("upload_id", "new_file"))
    return natural_join(rows_df, existing_cells_df.distinct(), "anti").select(
        "file_name", "row_no", "upload_id", CHILD_ID, "time_code", "new_file"
    )


def get_sheet_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the sheet table, where a newer version of a file replaces all of that file's rows."""
    return UpsertTable(spark, folder, "file_name", VERSION_COLUMNS)


def get_quarantine_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return a job's table of invalid uploads, which deduplicates redeliveries by ``upload_id``."""
    return UpsertTable(spark, f"{output_dir}/invalid", "upload_id", ["saved_at"])


def seed_sheet_table(sheet_table: UpsertTable, stored_df: DataFrame) -> None:
    """Seed the table with existing sheet rows.

    Seed rows have a null ``upload_id``, so any upload with the same ``saved_at`` counts as newer.
    """
    seed_df = stored_df.withColumn("upload_id", lit(None).cast("bigint"))
    versions_df = seed_df.groupBy("file_name", "upload_id").agg(
        F.max("saved_at").alias("saved_at")
    )
    sheet_table.replace(
        seed_df.selectExpr("file_name", "row_no", "upload_id", *CELL_COLUMNS),
        versions_df,
    )


def _read_files_as_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as an upload with its full name, using modification time as ``saved_at``."""
    upload_id = xxhash64("path", "saved_at")
    files_df = read_files(spark, folder).select(
        upload_id, "file_name", "saved_at", "content"
    )
    return files_df.toDF(*WORKBOOK_SCHEMA.names)


def _with_cells(workbooks_df: DataFrame) -> DataFrame:
    return materialise_as_parquet(
        parse_first_sheets(workbooks_df, "file_bytes", "file_cells", len(CELL_COLUMNS)),
        "workbooks",
    )


def _is_valid(uploads_df: DataFrame) -> Column:
    return array_size(get_layout(uploads_df).lacking_headings(TEXT_COLUMNS)).eqNullSafe(
        0
    )
