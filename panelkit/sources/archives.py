"""Extract the first sheet and the shared strings from a workbook archive as XML text.

Both parts are located through the archive's relationships, regardless of their names. Other sheets,
styles and images are not decompressed.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import unquote
from xml.etree import ElementTree

import pyarrow as pa

# Parts that decompress to over MAX_PART_BYTES are treated as corrupt. Results are returned to Spark
# in batches of about BATCH_BYTES, since a few compressed kilobytes can hold many megabytes of XML.
MAX_PART_BYTES, BATCH_BYTES = 2**28, 2**23

# Exceptions raised when extracting a truncated, corrupt, encrypted or unsupported archive.
_PARSE_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, ElementTree.ParseError)
_CORRUPT_ARCHIVE_ERRORS = (
    *_PARSE_ERRORS,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Leading bytes that identify a UTF-16 part, with or without a byte order mark.
_UTF16_ENCODINGS_BY_PREFIX = {
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
    b"<\x00": "utf-16-le",
    b"\x00<": "utf-16-be",
}
_PARTS_TYPE = pa.struct({"sheet": pa.string(), "strings": pa.string()})


def unpack_workbooks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Extract each workbook's ``sheet`` and ``strings`` XML. Missing or corrupt parts are null."""
    for batch in batches:
        buffer, buffer_size = [], 0
        for content in batch:
            if buffer_size > BATCH_BYTES:
                yield pa.array(buffer, _PARTS_TYPE)
                buffer, buffer_size = [], 0
            buffer.append(_extract_required_parts(content.as_py()))
            buffer_size += sum(map(len, buffer[-1].values()))
        yield pa.array(buffer, _PARTS_TYPE)


def _extract_required_parts(content: bytes | None) -> dict[str, str]:
    parts, workbook_path = {}, "/xl/workbook.xml"
    with suppress(*_CORRUPT_ARCHIVE_ERRORS), zipfile.ZipFile(
        io.BytesIO(content)
    ) as archive:
        package = _Package(archive)
        with suppress(*_CORRUPT_ARCHIVE_ERRORS):
            workbook_path = package.links("/")["Type", "officeDocument"]
        relationships = package.links(workbook_path)
        first_sheet = package.tree(workbook_path).findall("{*}sheets/{*}sheet")[0]
        (relationship_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        parts["sheet"] = package.text(relationships["Id", relationship_id])
        strings_path = relationships.get(
            ("Type", "sharedStrings"), "/xl/sharedStrings.xml"
        )
        parts["strings"] = package.text(strings_path)
    return parts


class _Package:
    """An archive whose parts are looked up by absolute, case-insensitive name."""

    def __init__(self, archive: zipfile.ZipFile):
        self.archive = archive
        self.entries = {
            _normalise_part_name(entry.filename): entry for entry in archive.infolist()
        }

    def text(self, name: str) -> str:
        """Return a part's decoded text without its XML declaration."""
        with self.archive.open(self.entries[_normalise_part_name(name)]) as part:
            content = part.read(MAX_PART_BYTES + 1)
        if len(content) > MAX_PART_BYTES:
            raise ValueError(f"{name} unpacks to over {MAX_PART_BYTES} bytes.")
        encoding_match = re.match(rb"""<\?xml[^>]*encoding=["']([\w-]+)""", content)
        fallback_encoding = (
            encoding_match[1].decode() if encoding_match else "utf-8-sig"
        )
        text = content.decode(
            _UTF16_ENCODINGS_BY_PREFIX.get(content[:2], fallback_encoding)
        )
        return text.partition("?>")[2] if text.startswith("<?xml") else text

    def tree(self, name: str) -> ElementTree.Element:
        """Parse a small metadata part into an element tree."""
        return ElementTree.fromstring(self.text(name))

    def links(self, name: str) -> dict[tuple[str, str], str]:
        """Return a part's relationship targets, keyed by 'Id' and by the last segment of 'Type'."""
        folder, file_name = posixpath.split(name)
        return {
            (attr, relationship.get(attr, "").split("/")[-1]): posixpath.join(
                folder, relationship.get("Target", "")
            )
            for relationship in self.tree(
                posixpath.join(folder, "_rels", f"{file_name}.rels")
            )
            for attr in ("Id", "Type")
        }


def _normalise_part_name(name: str) -> str:
    return posixpath.normpath(unquote(name).replace("\\", "/")).lstrip("/").lower()
