"""Tests for unusual but valid workbooks and for corrupt ones. All files are synthetic."""

import io
import time
import zipfile

import pyarrow as pa

from panelkit.sources import archives
from panelkit.sources.workbooks import parse_first_sheets
from tests.support import rows

SHARED_CELL = '<row r="1"><c r="B1" t="s"><v>0</v></c></row>'


def links(**targets):
    template = '<Relationship Id="to-{0}" Type="kinds/{0}" Target="{1}"/>'
    relationships = (template.format(*target) for target in targets.items())
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def make_workbook(sheet_rows, strings=(), encoding="utf-8"):
    """Return the bytes of an XLSX workbook with non-standard part names."""
    sheets_xml = '<sheets><sheet r:id="to-worksheet"/><sheet r:id="to-other"/></sheets>'
    targets = {
        "other": "b.xml",
        "worksheet": "../tabs/A%201.xml",
        "sharedStrings": "/words.xml",
    }
    parts = {
        "_rels/.rels": links(officeDocument="main/book.xml"),
        "main/book.xml": f'<workbook xmlns:r="links">{sheets_xml}</workbook>',
        "main/_rels/book.xml.rels": links(**targets),
        "main/b.xml": "<never read" * 1000,
        "tabs/a 1.xml": f"<worksheet><sheetData>{sheet_rows}</sheetData><rowBreaks/></worksheet>",
        "words.xml": f"<sst>{''.join(f'<si><t>{text}</t></si>' for text in strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            document = f'<?xml version="1.0" encoding="{encoding}"?>{xml}'
            archive.writestr(name, document.encode(encoding))
    return buffer.getvalue()


def parse_sheet_cells(table, *contents):
    files_df = table("n int, content binary", *enumerate(contents))
    return [
        cells for _, cells in rows(parse_first_sheets(files_df, "content", "cells", 2))
    ]


def test_parses_nonstandard_part_names_and_encodings(table):
    encodings = ["utf-8", "utf-16", "utf-16-be", "iso-8859-1"]
    actual = parse_sheet_cells(
        table,
        *[make_workbook(SHARED_CELL, ["Größe"], encoding) for encoding in encodings],
    )
    assert actual == [[[None, "Größe"]]] * 4


def test_escaped_characters_are_decoded_once(table):
    cases = {
        "a_x000D_b": "a\rb",
        "_x005F_x000D_": "_x000D_",
        "_xD83D__xde00__x0009_": "😀\t",
        "_xD83D_ x_x_x12_": "_xD83D_ x_x_x12_",
    }
    row_template = (
        '<row><c t="inlineStr"><is><t>{0}</t></is></c><c t="str"><v>{0}</v></c></row>'
    )
    actual = parse_sheet_cells(
        table,
        *[
            make_workbook(SHARED_CELL + row_template.format(raw), [raw])
            for raw in cases
        ],
    )
    assert actual == [[[None, text], [text, text]] for text in cases.values()]


def test_missing_row_number_is_inferred_from_previous_row(table):
    cell_xml = "<c><v>1</v></c>"
    rows_xml = f'<row/><row>{cell_xml}</row><row r="4"/><row>{cell_xml}</row><row r="7">{cell_xml}</row>'
    (actual,) = parse_sheet_cells(
        table, make_workbook(f"{rows_xml}<row><c/>{cell_xml * 3000}</row>")
    )
    data_row, null_row = ["1", None], [None, None]
    assert actual == [
        data_row,
        null_row,
        null_row,
        data_row,
        null_row,
        data_row,
        [None, "1"],
    ]


def test_parse_time_scales_linearly_with_row_count(table):
    def measure_parse_time(n_rows):
        empty_rows = "".join(
            f'<row r="{n}"><c r="A{n}" s="1"/></row>' for n in range(2, n_rows)
        )
        last_row = f'<row><c t="s"><v>{n_rows // 10}</v></c></row>'
        content = make_workbook(SHARED_CELL + empty_rows + last_row, range(n_rows // 5))
        start = time.monotonic()
        (actual,) = parse_sheet_cells(table, content)
        assert (len(actual), actual[-1]) == (n_rows, [str(n_rows // 10), None])
        return time.monotonic() - start

    assert 20 * measure_parse_time(20_000) > measure_parse_time(200_000)


def test_corrupt_workbooks_parse_as_null(table):
    corrupt_rows = [
        SHARED_CELL,
        "<row><c>",
        f'<row r="{2**31 - 1}"/><row><c><v>1</v></c></row>',
    ]
    assert parse_sheet_cells(
        table, None, b"", *map(make_workbook, corrupt_rows), make_workbook("")
    ) == [None] * 5 + [[]]


def test_unpacks_only_required_parts_within_size_limit(monkeypatch):
    monkeypatch.setattr(archives, "MAX_PART_BYTES", 1000)
    monkeypatch.setattr(archives, "BATCH_BYTES", 1)
    contents = pa.array([make_workbook("<row/>"), make_workbook("<row/>" * 1000)])
    (small,), (large,) = (
        batch.to_pylist() for batch in archives.unpack_workbooks([contents])
    )
    assert "<row/>" in small["sheet"] and large["sheet"] is None
