"""Tests for reading tables, CSV files, and directories of text files and workbooks."""

import math
import re
import zipfile

import pytest
from pyspark.sql.types import StructType

from panelkit.plans.brewing.materials import REPORT_SCHEMA, read_reports
from panelkit.plans.sheets import uploads
from panelkit.sources.tables import CSV_DIALECT, SchemaError, read_csv, read_table
from tests.support import assert_same_table, rows, temporary_conf

# Synthetic workbook with shared, rich-text and inline strings, skipped cells and a skipped row.
MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
WORKBOOK = {
    "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="links"><sheets><sheet r:id="b"/>'
    '<sheet r:id="a"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="other.xml"/>'
    '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
    "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}><si><t>reaI_ID</t></si><si><r><t>Pseu</t></r>"
    "<r><t>do</t></r></si><si><t>Time</t></si><si><t>KUSS</t></si></sst>",
    "xl/worksheets/sheet2.xml": f'<worksheet {MAIN_XMLNS}><sheetData><row r="2"><c t="s"><v>0</v></c>'
    '<c t="s"><v>1</v></c><c t="s"><v>2</v></c><c r="Z2" t="s"><v>3</v></c></row>'
    '<row r="4"><c r="B4" t="inlineStr"><is><t>K;1</t></is></c><c r="Z4"><v>3.7</v></c></row>'
    '<row r="9"><c r="A9"/><c r="AA9"><v>1</v></c></row></sheetData></worksheet>',
}


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, table, tmp_path):
    path = str(tmp_path / "t")
    table("a int, b double, extra int", (1, math.nan, 2)).write.orc(path)
    assert rows(read_table(spark, path, StructType.fromDDL("b double"), "orc")) == [
        (1, None, 2)
    ]
    with pytest.raises(SchemaError, match="a is int, not string; c is absent"):
        read_table(spark, path, StructType.fromDDL("a string, b double, c int"), "orc")


def test_csv_round_trip(spark, table, tmp_path):
    texts = [
        'a, "b"',
        " é ",
        " ",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\\",
        '\\"',
        "#1",
        "NULL",
        None,
    ]
    amounts = [0.1 + 0.2, 1e22, -5e-324, 3.0, None] * 3
    records = [(2**60 + n, *fields) for n, fields in enumerate(zip(texts, amounts))]
    df = table("id long, text string, x double", *records, records[0])
    df.repartition(3).write.options(**CSV_DIALECT).csv(str(tmp_path / "t"))
    assert rows(read_csv(spark, str(tmp_path / "t"), df.schema)) == rows(df)


def test_read_csv_infers_types_unless_schema_is_given(spark, tmp_path):
    (tmp_path / "a.csv").write_text('code,n,none\n007,1,\n"",2,\n')
    assert read_csv(spark, str(tmp_path)).dtypes[:2] == [("code", "int"), ("n", "int")]
    schema = StructType.fromDDL("n double, code string, none int")
    assert rows(read_csv(spark, str(tmp_path), schema)) == [
        (1, "007", None),
        (2, None, None),
    ]
    with pytest.raises(SchemaError, match="other is absent"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("other int"))


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    lines = [
        ",".join(REPORT_SCHEMA.names),
        *(f"{n},2010,1,Hops,2.5," for n in range(2000)),
    ]
    (tmp_path / "reports.csv").write_text("\n".join(lines))
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        reports_df = read_reports(spark, str(tmp_path), "csv", multi_line=False)
        assert reports_df.rdd.getNumPartitions() > 4 and reports_df.count() == 2000


def test_upload_folder_matches_uploads_table(spark, data_dir, tmp_path):
    latest_df = uploads.get_latest_uploads(
        uploads.read_uploads(spark, f"{data_dir}/sheet_uploads.parquet")
    )
    for upload in latest_df.collect():
        (tmp_path / upload.file_name).write_bytes(upload.file_text.encode())
    folder_df = uploads.get_latest_uploads(
        uploads.read_upload_folder(spark, str(tmp_path))
    )
    actual, expected = (
        uploads.parse_upload_rows(df, keep=()).toArrow()
        for df in (folder_df, latest_df)
    )
    assert_same_table(actual, expected)


def test_every_file_in_folder_is_parsed_or_quarantined(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "ward 1+ü%.xlsx", "w") as workbook:
        for name, content in WORKBOOK.items():
            workbook.writestr(name, content)
    # Synthetic files, some of them deliberately corrupt.
    workbook_bytes = (tmp_path / "ward 1+ü%.xlsx").read_bytes()
    header = b"real_id;pseudo;time\n"
    files = {
        "a.csv": header + b"1;K1;",
        "a.txt": header + b"2;K2;",
        "_b [ü].csv": header + b"3;K3;",
        ".latin": header + b"4;K\xe4;D11",
        "empty.csv": b"",
        "_empty.xlsx": b"",
        "broken.xlsx": b"PK no archive",
        "method.xlsx": re.sub(rb"(?s)(PK\x01\x02.{6})\0", rb"\1b", workbook_bytes),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    uploads_df = uploads.read_upload_folder(spark, str(tmp_path))
    parsed_df = uploads.parse_upload_rows(uploads.get_latest_uploads(uploads_df))
    assert rows(parsed_df.select("file_name", "row_no", "pseudo_id", "kuss")) == [
        (".latin", 1, "K�", "N"),
        ("_b [ü].csv", 1, "K3", "N"),
        ("a.csv", 1, "K1", "N"),
        ("a.txt", 1, "K2", "N"),
        ("ward 1+ü%.xlsx", 1, None, None),
        ("ward 1+ü%.xlsx", 2, "K 1", "3.7"),
    ]
    assert rows(uploads.invalid_uploads(uploads_df).select("file_name", "reason")) == [
        ("_empty.xlsx", "no text"),
        ("broken.xlsx", "no text"),
        ("empty.csv", "empty file"),
        ("method.xlsx", "no text"),
    ]
