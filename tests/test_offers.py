"""Tests for offer workbook parsing, loading and worksheet validation."""

from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstcart.errors import OfferSheetError
from firstcart.operators.offers import get_validated_offers
from firstcart.plans.offers.workbooks import (
    load_offer_workbooks,
    load_workbooks,
    scan_workbooks,
)
from firstcart.settings import AUDIENCES, OFFER_TAB, ROUND_ONE, ROUND_TWO, ROUNDS
from firstcart.sources import xlsx
from firstcart.sources.tables import Tables
from firstcart.statements import get_report_sql
from firstcart.streaming.offers import offers_stream
from tests.builders import (
    days_ago,
    coded_offer,
    workbook,
    build_worksheet,
    write_tables,
)
from tests.compare import assert_same_table, to_sorted_rows, run_sql

CODED_OFFERS = [
    (r.number, audience, step, coded_offer(r.number, audience, step))
    for r in ROUNDS
    for audience in AUDIENCES
    for step in r.steps
]


def make_relabelled_sheet(row_no, old_label, new_label):
    sheet = build_worksheet()
    sheet[row_no][sheet[row_no].index(old_label)] = new_label
    return sheet


def test_read_tab_preserves_cell_text_and_position():
    shared_strings_xml = (
        "<si><t> plain </t></si>"
        "<si><r><rPr><b/></rPr><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si>"
    )
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" s="1"/></row>'
        '<row><c><v>0.15</v></c><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v>text</v></c></row>'
        '<row r="9"><c r="AB9" t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c></row>'
    )
    assert xlsx.read_tab(
        workbook({"First": {1: ["x"]}, "Tab": rows_xml}, shared_strings_xml), "Tab"
    ) == {
        2: [None, " plain ", "two runs"],
        4: ["0.15", "#N/A", "text"],
        9: [None] * 27 + ["a\rb_x0041_"],
    }


@settings(database=None, derandomize=True, max_examples=500, deadline=None)
@given(position=st.floats(0, 1), patch=st.binary(min_size=1, max_size=4))
def test_corrupt_file_raises_only_expected_errors(position, patch):
    content = bytearray(workbook({"Tab": {1: ["text"]}}))
    start = int(position * len(content))
    content[start : start + len(patch)] = patch
    with suppress(*xlsx.CORRUPT_FILE_ERRORS):
        assert xlsx.read_tab(bytes(content), "Tab") == {1: ["text"]}


def test_every_file_is_loaded_or_rejected_with_its_original_path(spark, tmp_path):
    valid_content = workbook({"Budget": {1: ["x"]}, OFFER_TAB: build_worksheet()})
    # Deliberately invalid files, with names that are file system edge cases.
    invalid_files = {
        "cut.xlsx": (valid_content[:400], "unreadable"),
        "no bytes.xlsx": (b"", "unreadable"),
        "../other tab.xlsx": (
            workbook({f"{OFFER_TAB} ": build_worksheet()}),
            "no_sheet",
        ),
        "_blank/.xlsx": (workbook({OFFER_TAB: {}}), "missing_step"),
        "a=1/b:c": (
            workbook({OFFER_TAB: make_relabelled_sheet(14, "33 день", "30 день")}),
            "missing_step",
        ),
        "/50%+[1].xlsx": (
            workbook({OFFER_TAB: make_relabelled_sheet(3, "Who", "9 день")}),
            "repeated_step",
        ),
    }
    files = [
        ("филиал 1/план.xlsx", valid_content),
        *[(path, content) for path, (content, _) in invalid_files.items()],
    ]
    loaded_df = load_offer_workbooks(
        spark, write_tables(tmp_path, offer_workbooks=files)
    )
    assert to_sorted_rows(loaded_df.filter("status = 'ok'")) == [
        (files[0][0], "ok", *o) for o in CODED_OFFERS
    ]
    expected_rejected = sorted(
        (path, status, None, None, None, None)
        for path, (_, status) in invalid_files.items()
    )
    assert to_sorted_rows(loaded_df.filter("status != 'ok'")) == expected_rejected


@pytest.mark.parametrize("name", ["plan.xlsx", "_draft.xlsx"])
def test_reload_overwrites_both_tables(spark, tmp_path, name):
    file = tmp_path / "workbooks" / name
    file.parent.mkdir()
    file.write_bytes(b"not yet a workbook")
    assert load_workbooks(spark, file.parent, tmp_path / "output").count() == 1
    file.write_bytes(workbook({OFFER_TAB: build_worksheet()}))
    assert load_workbooks(spark, file.parent, tmp_path / "output").count() == len(
        CODED_OFFERS
    )


def test_worksheets_round_trip_through_xlsx(spark, tangled, tmp_path):
    sheet_versions = {}
    for row in pq.read_table(tangled / "offer_versions.parquet").to_pylist():
        sheet_versions.setdefault(f"{row['saved_at']} {row['path']}", {})[
            row["row_no"]
        ] = row["cells"]
    expected = []
    for path, sheet in sheet_versions.items():
        for row_no, cells in sheet.items():
            non_empty_positions = [
                position for position, cell in enumerate(cells) if cell
            ]
            if non_empty_positions:
                expected.append(
                    (
                        path,
                        row_no,
                        tuple(c or None for c in cells[: non_empty_positions[-1] + 1]),
                    )
                )
    files = [
        (path, workbook({OFFER_TAB: sheet})) for path, sheet in sheet_versions.items()
    ]
    scanned_df = scan_workbooks(spark, write_tables(tmp_path, offer_workbooks=files))
    assert to_sorted_rows(scanned_df) == sorted(expected)


def test_sample_workbook_offers_match_sql(spark, sample, tmp_path):
    version_rows = [
        (path, days_ago(0), *row)
        for path, *row in to_sorted_rows(scan_workbooks(spark, sample))
    ]
    expected = run_sql(
        get_report_sql(offers_stream),
        write_tables(tmp_path, offer_versions=version_rows),
    )
    accepted_df = (
        load_offer_workbooks(spark, sample).filter("status = 'ok'").drop("status")
    )
    assert expected.num_rows > 0
    assert_same_table(accepted_df, expected.drop_columns("saved_at"))


def collect_live_offers(spark, folder, sheet, rounds=ROUNDS):
    tables = Tables(spark, write_tables(folder, offer_sheet=sheet.items()))
    return to_sorted_rows(get_validated_offers(tables.offer_sheet, rounds))


def test_unreachable_step_labels_may_be_missing_or_duplicated(spark, tmp_path):
    assert (
        collect_live_offers(
            spark, tmp_path, make_relabelled_sheet(14, "60 день", "3 день")
        )
        == CODED_OFFERS
    )


@pytest.mark.parametrize("label", ["9 День", "9 день ", "09 день", None, "6 день"])
def test_invalid_label_fails_only_its_own_round(spark, tmp_path, label):
    sheet = make_relabelled_sheet(3, "9 день", label)
    with pytest.raises(OfferSheetError, match="round 1 has 0 labels for step 9"):
        collect_live_offers(spark, tmp_path, sheet, [ROUND_ONE])
    assert len(collect_live_offers(spark, tmp_path, sheet, [ROUND_TWO])) == 50


@pytest.mark.parametrize(
    "sheet",
    [{}, make_relabelled_sheet(14, "Who", "57 день")],
    ids=["blank", "repeated"],
)
def test_invalid_worksheet_is_rejected(spark, tmp_path, sheet):
    with pytest.raises(OfferSheetError, match="labels for step 57"):
        collect_live_offers(spark, tmp_path, sheet)
