"""Parse the cell values of an XLSX (ECMA-376) worksheet using only the standard library."""

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Iterator
from lzma import LZMAError
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

# Exceptions that reading a truncated, corrupt, encrypted or non-XLSX file can raise.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    LZMAError,
    OSError,
    OverflowError,
    ParseError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)

# Maximum row and column numbers allowed by the format.
MAX_ROW, MAX_COLUMN = 1_048_576, 16_384

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")

Rows = dict[int, list[str | None]]


def read_tab(content: bytes, tab: str) -> Rows | None:
    """Return the non-empty rows of ``tab`` by row number, or ``None`` if the worksheet is missing.

    Each row spans column A through its last non-empty cell. Numbers, errors and formulas are
    returned as the raw text of their stored value.
    """
    with ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook_part)
        sheets = fromstring(package.read(workbook_part)).iterfind("{*}sheets/{*}sheet")
        sheet = next((sheet for sheet in sheets if sheet.get("name") == tab), None)
        if sheet is None:
            return None
        (rel_id,) = [value for name, value in sheet.items() if name.endswith("}id")]
        shared_strings = {}
        if "sharedStrings" in parts:
            shared_strings = dict(
                enumerate(
                    map(_text, _iter_elements(package, parts["sharedStrings"], "si"))
                )
            )
        return _parse_rows(
            _iter_elements(package, parts[rel_id], "row"), shared_strings
        )


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _iter_elements(package: ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream the elements with tag ``name`` to avoid loading a large part's full XML tree."""
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _parse_rows(elements: Iterator[Element], shared_strings: dict[int, str]) -> Rows:
    rows, row_no = {}, 0
    for row in elements:
        row_no = int(row.get("r", row_no + 1))
        values, column_no = {}, 0
        for cell in row.iterfind("{*}c"):
            column_no = (
                _parse_column_number(cell.get("r")) if cell.get("r") else column_no + 1
            )
            if not (1 <= row_no <= MAX_ROW and 1 <= column_no <= MAX_COLUMN):
                raise ValueError(
                    f"row {row_no}, column {column_no} is outside a worksheet"
                )
            if value := _parse_cell_value(cell, shared_strings):
                values[column_no] = value
        if values:
            rows[row_no] = [values.get(number) for number in range(1, max(values) + 1)]
    return rows


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(cell: Element, shared_strings: dict[int, str]) -> str:
    inline_string = cell.find("{*}is")
    if inline_string is not None:
        return _text(inline_string)
    raw_value = cell.findtext("{*}v", "")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else _unescape(raw_value)
    )


def _text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    text_nodes = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return _unescape("".join(node.text or "" for node in text_nodes))


def _unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes, which XLSX uses for UTF-16 code units that are invalid in XML."""
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
