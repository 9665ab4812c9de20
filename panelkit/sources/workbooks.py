"""Read the first sheet of many small Excel workbooks.

Python only unzips the archives. Spark's XML reader parses the sheet and its shared strings, and
column expressions resolve the strings and position each cell. The cost scales linearly with sheet
size, even when formatting extends to the last row.
"""

from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelkit.functions.syntax import (
    quote_identifiers,
    array_sql,
    sql_literal,
    bind_once_sql,
    quote_identifier,
)
from panelkit.operators.columns import columns_except
from panelkit.sources.archives import unpack_workbooks

_RICH_TEXT_SCHEMA = "struct<t: string, r: array<struct<t: string>>>"
_CELL_SCHEMA = f"struct<_r: string, _t: string, v: string, is: {_RICH_TEXT_SCHEMA}>"
_ROW_SCHEMA = f"struct<_r: int, c: array<{_CELL_SCHEMA}>>"
_SHARED_STRING_SQL = "get(_strings, try_cast(c.v AS int))"

# Row limit of the XLSX format. A higher row number indicates a corrupt file.
_MAX_ROWS = 2**20

# Spark's XML reader copies an array on every append, so long lists are split into chunks.
_CHUNK_CHARS = 2**15

# Characters that XML cannot represent are escaped as UTF-16 code units, e.g. _x000D_.
_ESCAPE_PATTERN = (
    r"_x(?i:d[89ab]\p{XDigit}{2}__xd[c-f]\p{XDigit}{2}|(?!d[89a-f])\p{XDigit}{4})_"
)


def parse_first_sheets(
    files: DataFrame, content_column: str, output_column: str, n_columns: int
) -> DataFrame:
    """Replace ``content_column`` (``.xlsx`` bytes) with ``output_column``, the first sheet's cells.

    The output spans the first to the last populated row, each as an array of its first
    ``n_columns`` (at most 26) cells as strings. Numbers are kept as stored, booleans become 'TRUE'
    or 'FALSE', formulas yield their cached result, and empty or error cells are null. The output is
    null if any part of the sheet is unreadable.
    """
    empty_row = f"array_repeat(string(NULL), {n_columns})"
    steps = {
        "_shared": _parse_xml_sql(
            "'<all>' || _parts.strings || '</all>'", "sst", "si", _RICH_TEXT_SCHEMA
        ),
        "_strings": f"transform(flatten(array_compact(_shared.sst.si)), s -> {_concat_rich_text_sql('s')})",
        "_sheet": _parse_xml_sql("_parts.sheet", "sheetData", "row", _ROW_SCHEMA),
        "_rows": "flatten(array_compact(_sheet.sheetData.row))",
        "_addressed": "array_compact(transform(_rows, (r, at) -> IF(r._r IS NULL, NULL, at)))",
        "_filled": f"filter({_populated_rows_sql(n_columns)}, r -> r.cells <> {empty_row})",
    }
    parts = arrow_udf(unpack_workbooks, "sheet string, strings string")(
        quote_identifier(content_column)
    )
    parsed = files.withColumn("_parts", parts)
    for step, sql in steps.items():
        parsed = parsed.selectExpr("*", bind_once_sql(sql, step))

    has_unresolved_string = (
        f"exists(r.c, c -> c._t = 's' AND c.v <> '' AND {_SHARED_STRING_SQL} IS NULL)"
    )
    has_invalid_row = (
        f"exists(_rows, r -> r._r < 1 OR r._r > {_MAX_ROWS} OR {has_unresolved_string})"
    )
    is_readable = f"_sheet IS NOT NULL AND _sheet._corrupt_record IS NULL AND {has_invalid_row} IS NOT TRUE"
    gap_size = "int(coalesce(r.number - get(_filled, i - 1).number - 1, 0))"
    rows = f"flatten(transform(_filled, (r, i) -> array_repeat({empty_row}, {gap_size}) || array(r.cells)))"
    return parsed.selectExpr(
        *quote_identifiers(columns_except(files, [content_column])),
        f"IF({is_readable}, coalesce({rows}, array()), NULL) AS {quote_identifier(output_column)}",
    )


def _populated_rows_sql(n_columns: int) -> str:
    """Build SQL for the populated rows, each with its ``number`` and column-aligned ``cells``."""
    cell_text = f"""nullif(CASE c._t
        WHEN 's' THEN {_SHARED_STRING_SQL}
        WHEN 'inlineStr' THEN {_concat_rich_text_sql("c.is")}
        WHEN 'str' THEN {_unescape_sql("c.v")}
        WHEN 'b' THEN upper(string(try_cast(c.v AS boolean)))
        WHEN 'e' THEN NULL
        ELSE c.v END, '')"""
    fields = f"transform(r.c, c -> {cell_text}) AS texts, {_column_numbers_sql(n_columns)} AS columns"
    has_value = "exists(r.c, c -> c.v IS NOT NULL OR c.is IS NOT NULL)"
    row = f"IF({has_value}, struct({_row_number_sql()} AS number, {fields}), NULL)"
    cell = "get(r.texts, int(array_position(r.columns, n)) - 1)"
    cells = f"transform(sequence(1, {n_columns}), n -> {cell})"
    populated_rows = f"array_compact(transform(_rows, (r, at) -> {row}))"
    return f"transform({populated_rows}, r -> struct(r.number AS number, {cells} AS cells))"


def _row_number_sql() -> str:
    """Build SQL for the row number of ``r``, the row at array index ``at``.

    An unnumbered row is offset from the nearest preceding numbered row, found by binary search.
    """
    step_sizes = array_sql(
        str(2**power) for power in range(_MAX_ROWS.bit_length(), -1, -1)
    )
    search_step = (
        "(last, step) -> IF(get(_addressed, last + step) < at, last + step, last)"
    )
    row_offset = "last -> IF(last < 0, 1L, bigint(_rows[_addressed[last]]._r) - _addressed[last])"
    return f"coalesce(r._r, at + reduce({step_sizes}, -1, {search_step}, {row_offset}))"


def _column_numbers_sql(n_columns: int) -> str:
    """Build SQL for the column number of each cell in ``r``.

    A cell without a cell reference takes the column after the previous cell.
    """
    letters = array_sql(map(sql_literal, ascii_uppercase[:n_columns]))
    position = f"int(array_position({letters}, btrim(c._r, '0123456789')))"
    # Out-of-range columns have position 0, which is mapped to n_columns + 1.
    explicit = f"transform(r.c, c -> pmod({position} - 1, {n_columns + 1}) + 1)"
    append_next = (
        "(so_far, n) -> array_append(so_far, coalesce(n, element_at(so_far, -1) + 1))"
    )
    drop_initial = f"so_far -> slice(so_far, 2, {n_columns})"
    inferred = f"reduce(slice({explicit}, 1, {n_columns}), array(0), {append_next}, {drop_initial})"
    return f"IF(exists(r.c, c -> c._r IS NULL), {inferred}, {explicit})"


def _parse_xml_sql(xml: str, parent_tag: str, child_tag: str, child_schema: str) -> str:
    """Build SQL that parses an XML part, splitting the children of ``parent_tag`` into chunks."""
    chunk_pattern = (
        rf"(?s)\G.{{{_CHUNK_CHARS}}}.*?(?:{child_tag}|/)>(?=\s*<(\w+:)?{child_tag}\b)"
    )
    chunked_xml = f"regexp_replace({xml}, {sql_literal(chunk_pattern)}, '$0</$1{parent_tag}><$1{parent_tag}>')"
    schema = f"{parent_tag} array<struct<{child_tag}: array<{child_schema}>>>, _corrupt_record string"
    options = "map('ignoreNamespace', 'true', 'ignoreSurroundingSpaces', 'false')"
    return f"from_xml({chunked_xml}, '{schema}', {options})"


def _concat_rich_text_sql(rich_text: str) -> str:
    return _unescape_sql(f"concat_ws('', {rich_text}.t, {rich_text}.r.t)")


def _unescape_sql(text: str) -> str:
    tokens = (
        f"regexp_extract_all({text}, {sql_literal(_ESCAPE_PATTERN + '|[^_]+|_')}, 0)"
    )
    character = "decode(unhex(translate(piece, '_xX', '')), 'UTF-16BE')"
    decoded = (
        f"transform({tokens}, piece -> IF(startswith(piece, '_x'), {character}, piece))"
    )
    return f"IF(contains({text}, '_x'), array_join({decoded}, ''), {text})"
