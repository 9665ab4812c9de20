"""Parse many small files with different headers into a single table of string columns.

Spark's CSV reader applies one header to all files and does not preserve line numbers. Here each
file is a row containing its text or cells, and is mapped to the output columns by its own header.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    expr,
    make_valid_utf8,
    regexp_replace,
    transform,
)

from panelkit.functions.syntax import (
    quote_identifiers,
    array_sql,
    sql_literal,
    bind_once_sql,
    quote_identifier,
)

LINE_END = sql_literal(r"\r?\n")
FINAL_LINE_END = sql_literal(r"\r?\n\z")


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return make_valid_utf8(content.cast("string"))


@dataclass(frozen=True)
class Layout:
    """Mapping from a file's fields to columns. The ``content`` column holds a field array per line.

    Only the first ``max_fields`` fields are used. ``headings`` lists each column's accepted headers
    in normalised form (lowercase ASCII letters and digits); the leftmost match is used. A column
    with no matching header is filled with ``absent``.
    """

    content: str
    headings: Mapping[str, Sequence[str]]
    max_fields: int
    absent: str | None = None

    def lacking_headings(self, columns: Sequence[str]) -> Column:
        """Return an array of the ``columns`` missing from the header, or null for null content."""
        cases = " ".join(
            f"WHEN {sql_literal(header)} THEN {sql_literal(name)}"
            for name in columns
            for header in self.headings[name]
        )
        matched_columns = f"transform({self._reduced_headings()}, heading -> CASE heading {cases} END)"
        return expr(
            f"array_except({array_sql(map(sql_literal, columns))}, {matched_columns})"
        )

    def is_empty(self) -> Column:
        """Return whether the file has no lines, not even a header."""
        return expr(f"array_size({quote_identifier(self.content)}) = 0")

    def rows(self, files: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return one row per data line: ``id_columns``, a 1-based ``row_no`` and the mapped columns.

        Empty lines are kept as rows. Empty fields become null.
        """
        id_columns = quote_identifiers(id_columns)
        accepted_headers = array_sql(
            array_sql(map(sql_literal, names)) for names in self.headings.values()
        )
        match_positions = "transform(names, name -> array_position(_headings, name))"
        positions = f"transform({accepted_headers}, names -> array_min(array_remove({match_positions}, 0)))"
        cell = f"IF(at IS NULL, {sql_literal(self.absent)}, nullif(get(_fields, at - 1), ''))"
        cells = [
            f"get(_cells, {i}) AS {quote_identifier(name)}"
            for i, name in enumerate(self.headings)
        ]
        return (
            files.selectExpr("*", bind_once_sql(self._reduced_headings(), "_headings"))
            .selectExpr(
                *id_columns, quote_identifier(self.content), f"{positions} AS _at"
            )
            .selectExpr(
                *id_columns, "_at", f"posexplode({self._lines()}) AS (row_no, _line)"
            )
            .where("row_no > 0")
            .selectExpr(
                *id_columns,
                "row_no",
                "_at",
                bind_once_sql(self._fields("_line"), "_fields"),
            )
            .selectExpr(
                *id_columns, "row_no", f"transform(_at, at -> {cell}) AS _cells"
            )
            .selectExpr(*id_columns, "row_no", *cells)
        )

    def _lines(self) -> str:
        return quote_identifier(self.content)

    def _fields(self, line: str) -> str:
        return line

    def _reduced_headings(self) -> str:
        header = f"slice(flatten(slice({self._lines()}, 1, 1)), 1, {self.max_fields})"
        return f"transform({header}, field -> lower(regexp_replace(field, '[^A-Za-z0-9]', '')))"


@dataclass(frozen=True)
class TextLayout(Layout):
    """A :class:`Layout` whose ``content`` is delimited text.

    Lines end in LF or CRLF, and a trailing newline does not add an empty line. Fields are split on
    every ``separator`` character; quoting is not supported.
    """

    separator: str = ";"

    def heading_line(self) -> Column:
        """Return all fields of the header line, verbatim."""
        return expr(self._fields(self._first_line()))

    def is_empty(self) -> Column:
        """Return whether the text is empty."""
        return expr(f"{quote_identifier(self.content)} = ''")

    def text_of(self, lines: Column) -> Column:
        """Serialise ``lines`` as delimited text. Separators and line breaks in fields become spaces."""
        reserved_pattern = f"[\r\n{re.escape(self.separator)}]"

        def format_line(fields: Column) -> Column:
            sanitised = transform(
                fields, lambda field: regexp_replace(field, reserved_pattern, " ")
            )
            return array_join(sanitised, self.separator, "")

        return array_join(transform(lines, format_line), "\n")

    def _lines(self) -> str:
        return f"split(regexp_replace({quote_identifier(self.content)}, {FINAL_LINE_END}, ''), {LINE_END})"

    def _fields(self, line: str) -> str:
        return f"split({line}, {sql_literal(re.escape(self.separator))})"

    def _reduced_headings(self) -> str:
        strip_pattern = sql_literal(f"[^A-Za-z0-9{re.escape(self.separator)}]")
        header = f"lower(regexp_replace({self._first_line()}, {strip_pattern}, ''))"
        return f"slice({self._fields(header)}, 1, {self.max_fields})"

    def _first_line(self) -> str:
        return f"split({quote_identifier(self.content)}, {LINE_END}, 2)[0]"
