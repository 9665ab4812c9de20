"""Tests for workbook parsing and the study's reconciliation report, using a reference parser."""

import io
import re
import zipfile
from collections import Counter
from xml.etree import ElementTree

import pyarrow.parquet as pq

from panelkit import cli
from panelkit.plans.sheets import queries, uploads
from panelkit.plans.sheets.cells import CELL_COLUMNS
from panelkit.sources.releases import load_tables
from tests.support import sort_nulls_first, rows


def reference_parse_sheet(content):
    """Parse the first sheet from its first to its last non-empty row. Raise on corrupt input."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name):
        return ElementTree.fromstring(
            archive.read(name[1:] if name[0] == "/" else f"xl/{name}")
        )

    (rel_id,) = (
        v
        for k, v in read_part("workbook.xml").find("*/{*}sheet").items()
        if k.endswith("}id")
    )
    sheet = read_part(
        read_part("_rels/workbook.xml.rels").find(f"*[@Id='{rel_id}']").get("Target")
    )
    shared_strings = (
        read_part("sharedStrings.xml")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    cells = {}
    for row_no, row in enumerate(sheet.iterfind("*/{*}row"), 1):
        for col_index, cell in enumerate(row):
            col_letters = re.sub(r"\d", "", cell.get("r", chr(65 + col_index)))
            value = cell.findtext("{*}v")
            if cell.get("t") in ("s", "inlineStr"):
                value = "".join(
                    (shared_strings[int(value)] if value else cell).itertext()
                )
            value = {"b": ["FALSE", "TRUE"][value == "1"], "e": None}.get(
                cell.get("t"), value
            )
            if value and re.fullmatch("[A-Z]", col_letters):
                cells[int(row.get("r", row_no)), col_letters] = value
    populated_rows = [row_no for row_no, _ in cells]
    row_numbers = range(
        min(populated_rows, default=1), max(populated_rows, default=0) + 1
    )
    return [
        [cells.get((row_no, chr(65 + col_index))) for col_index in range(26)]
        for row_no in row_numbers
    ]


def reference_read_uploads(data_dir):
    """Return each upload's outcome, and each file's latest valid upload with its parsed records."""
    all_uploads = pq.read_table(f"{data_dir}/sheet_workbooks.parquet").to_pylist()
    outcomes, latest_by_file = {}, {}
    for upload in sorted(
        all_uploads, key=lambda upload: (upload["saved_at"], upload["upload_id"])
    ):
        try:
            header_row, *data_rows = reference_parse_sheet(upload["file_bytes"]) or [[]]
        except Exception:
            outcomes[upload["upload_id"]] = "unreadable"
            continue
        normalized_headers = [
            re.sub("[^a-zA-Z0-9]", "", header or "").lower() for header in header_row
        ]
        col_indices = {
            name: index
            for index, header in reversed(list(enumerate(normalized_headers)))
            for name in CELL_COLUMNS
            if header in uploads.HEADER_ALIASES[name]
        }
        is_valid = set(CELL_COLUMNS[:3]) <= set(col_indices)
        outcomes[upload["upload_id"]] = "superseded" if is_valid else "bad_headings"
        if is_valid:
            latest_by_file[upload["file_name"]] = upload, [
                {c: row[col_indices[c]] for c in col_indices} for row in data_rows
            ]
    return (
        outcomes
        | {upload["upload_id"]: "used" for upload, _ in latest_by_file.values()},
        latest_by_file,
    )


def test_latest_valid_workbook_rows_match_reference(spark, larger_data_dir, tmp_path):
    _, latest_by_file = reference_read_uploads(larger_data_dir)
    expected = [
        (
            name,
            row_no,
            upload["upload_id"],
            *(record.get(column, "N") for column in CELL_COLUMNS),
        )
        for name, (upload, records) in latest_by_file.items()
        for row_no, record in enumerate(records, 1)
    ]
    assert rows(queries.workbook_rows(spark, larger_data_dir)) == sort_nulls_first(
        expected
    )

    assert any(name.startswith("_") for name in latest_by_file)
    for name, (upload, _) in latest_by_file.items():
        (tmp_path / name).write_bytes(upload["file_bytes"])
    folder_df = uploads.parse_upload_rows(
        uploads.read_workbook_folder(spark, str(tmp_path)), keep=()
    )
    assert rows(folder_df) == sort_nulls_first(row[:2] + row[3:] for row in expected)


def test_study_reconciles_every_file_and_row(spark, larger_data_dir, tmp_path):
    cli.main(
        ["bedside-study", f"{larger_data_dir}/sheet_workbooks.parquet", str(tmp_path)],
        spark,
    )
    outcomes, latest_by_file = reference_read_uploads(larger_data_dir)
    analysis, report = (
        load_tables(spark, f"{tmp_path}/{n}") for n in ("interventions", "quality")
    )
    summary_ids = {row.pseudo_id for row in analysis["contrast_summary"].collect()}
    positive_counts = Counter(
        row.file_name for row in report["positive_subset_export"].collect()
    )

    reconciliation = rows(load_tables(spark, f"{tmp_path}/account")["account"])
    assert [(row[0], row[2]) for row in reconciliation] == sorted(outcomes.items())
    for _, name, outcome, *counts in reconciliation:
        if outcome != "used":
            assert counts == [None] * 6
            continue
        records = [
            {c: (text or "").strip(" ") for c, text in record.items()}
            for record in latest_by_file[name][1]
        ]
        n_empty = sum(
            not any((record | {"time_code": ""}).values()) for record in records
        )
        pseudo_ids = [
            record["pseudo_id"]
            for record in records
            if record["real_id"] and record["pseudo_id"]
        ]
        n_without_id = len(records) - n_empty - len(pseudo_ids)
        assert counts[:4] == [len(records), n_empty, n_without_id, len(pseudo_ids)]
        assert counts[4:] == [
            positive_counts[name],
            sum(pseudo_id in summary_ids for pseudo_id in pseudo_ids),
        ]
    quarantined = uploads.get_quarantine_table(spark, str(tmp_path)).read().collect()
    invalid_ids = [
        upload_id
        for upload_id, status in outcomes.items()
        if status not in ("used", "superseded")
    ]
    assert sorted(row.upload_id for row in quarantined if row.reason) == sorted(
        invalid_ids
    )
