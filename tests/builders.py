"""Builders for small test tables, worksheets and workbooks. All data is synthetic."""

import io
from collections.abc import Callable, Iterable
from datetime import datetime, time, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from firstcart.settings import AS_OF, OFFER_TAB

TIME = pa.timestamp("us")
ID = pa.int64()
CELLS = pa.list_(pa.string())

COLUMNS = {
    "client_cards": {
        "push_id": ID,
        "card_number": ID,
        "createdate": TIME,
        "loaded_at": TIME,
    },
    "trial_cards": {"push_id": ID, "card_number": ID, "createdate": pa.date32()},
    "receipts": {
        "id_check": ID,
        "card_number": ID,
        "check_time": TIME,
        "amount": pa.decimal128(12, 2),
        "loaded_at": TIME,
    },
    "online_sales": {"id_check": ID, "line_no": pa.int32(), "loaded_at": TIME},
    "registry": {"push_id": ID},
    "registry_files": {"path": pa.string(), "content": pa.string()},
    "offer_sheet": {"row_no": ID, "cells": CELLS},
    "offer_versions": {
        "path": pa.string(),
        "saved_at": TIME,
        "row_no": ID,
        "cells": CELLS,
    },
    "offer_workbooks": {"path": pa.string(), "content": pa.binary()},
    "message_log": {
        "message_id": ID,
        "push_id": ID,
        "round_no": pa.int32(),
        "step": pa.int32(),
        "sent_at": TIME,
        "status": pa.string(),
    },
}

STEPS = (1, *range(3, 61, 3))

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

Sheet = dict[int, list[str | None]]


def days_ago(days: int, time_of_day: str = "00:00") -> datetime:
    """Return the timestamp at ``time_of_day`` on the date ``days`` before ``AS_OF``."""
    return datetime.combine(
        AS_OF - timedelta(days=days), time.fromisoformat(time_of_day)
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> Path:
    """Write all input tables. Omitted tables are empty, except for a valid sheet and workbook."""
    tables.setdefault("offer_sheet", build_worksheet().items())
    tables.setdefault(
        "offer_workbooks",
        [("plans/main.xlsx", workbook({OFFER_TAB: build_worksheet()}))],
    )
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return folder


def coded_offer(round_no: int, audience: int, step: int) -> str | None:
    """Return offer text encoding its round, audience and step, or None for one in seven cells."""
    return (
        f"R{round_no}-A{audience}-D{step}" if (round_no + audience + step) % 7 else None
    )


def build_worksheet(
    offer_fn: Callable[[int, int, int], str | None] = coded_offer,
) -> Sheet:
    """Build a valid sheet with misleading captions, an extra row and opposite step orders."""
    rows = {1: ["Title"]}
    for round_no, label_row, steps in ((1, 3, STEPS), (2, 14, STEPS[::-1])):
        rows[label_row] = ["Who", *[f"{step} день" for step in steps]]
        for audience in range(1, 7):
            offers = [offer_fn(round_no, audience, step) for step in steps]
            rows[label_row + audience] = [f"Audience {7 - audience}", *offers]
    return rows


def build_offer_version_rows(
    path: str, saved_at: datetime, sheet: Sheet
) -> list[tuple]:
    """Build the ``offer_versions`` rows for one saved worksheet version."""
    return [(path, saved_at, row_no, cells) for row_no, cells in sheet.items()]


def workbook(
    sheets: dict[str, Sheet | str], shared_strings: str | None = None
) -> bytes:
    """Build an XLSX file. Each sheet is given as rows or as raw ``sheetData`` XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        elements = [
            f'<Relationship Id="r{n}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    parts = {"xl/workbook.xml": workbook_xml}
    targets = []
    for n, sheet in enumerate(sheets.values()):
        target = f"worksheets/sheet{len(sheets) - n}.xml"
        targets.append(("worksheet", target))
        rows_xml = sheet if isinstance(sheet, str) else _render_rows_xml(sheet)
        parts[f"xl/{target}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    if shared_strings:
        targets.append(("sharedStrings", "/xl/texts.xml"))
        parts["xl/texts.xml"] = f"<sst {main_xmlns}>{shared_strings}</sst>"
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(targets)
    parts["_rels/.rels"] = render_relationships([("officeDocument", "xl/workbook.xml")])

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _render_rows_xml(sheet: Sheet) -> str:
    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return "".join(
        f'<row r="{n}">{"".join(map(render_cell, cells))}</row>'
        for n, cells in sheet.items()
    )
