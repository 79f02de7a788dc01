"""Tests for the daily run and its persisted outputs against hand-computed cases."""

import csv
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from firstcart.errors import FolderError, MissingRegistryError, OfferSheetError
from firstcart.functions.dates import next_run_date
from firstcart.operators.customers import drop_null_ids
from firstcart.operators.exclusion import BuyerExclusion
from firstcart.operators.frames import build_dimension_grid
from firstcart.operators.purchases import find_buyers
from firstcart.plans.daily import rehearsals, run
from firstcart.plans.daily.run import Site, enroll_days, run_day
from firstcart.plans.purchases.tracing import anti_join_buyers, join_online_purchases
from firstcart.plans.stages.delivery import (
    filter_audience,
    lookup_offer,
    project_upload_layout,
)
from firstcart.plans.stages.enrollment import union_registry
from firstcart.plans.stages.selection import step_half_rate
from firstcart.plans.timeline.history import campaign_replay
from firstcart.settings import AS_OF, ROUND_ONE, ROUND_TWO, ROUNDS
from firstcart.sources import exports
from firstcart.sources.registry import Registry
from firstcart.sources.tables import Tables
from firstcart.sources.workbooks import read_worksheet
from firstcart.statements import get_report_sql
from firstcart.storage import folders
from tests.builders import days_ago, workbook, build_worksheet, write_tables
from tests.compare import assert_same_table, to_sorted_rows, run_sql
from tests.tangle import generate_random_tables

# Fields: ID, card, days since sign-up, sign-up time, already enrolled, expected offer.
CASES = [
    (10, 1, 0, "09:00", False, None),  # signed up today
    (11, 2, 1, "23:59", False, "R1-A2-D1"),  # enrolls and gets an offer in the same run
    (13, 3, 2, "00:00", True, None),  # between steps
    (14, 4, 3, "10:00", True, "R1-A5-D3"),  # in-store purchase only
    (15, 5, 3, "10:00", True, None),  # online purchase
    (16, 6, 3, "10:00", False, None),  # missed the enrollment date
    (17, 7, 3, "10:00", True, None),  # blank offer cell
    (18, 8, 6, "10:00", True, None),  # online purchase with the card in the next row
    (18, 9, 200, "10:00", True, None),
    (19, 10, 6, "08:00", True, "R1-A5-D6"),  # two same-day sign-ups both get an offer
    (19, 11, 6, "20:00", True, "R1-A5-D6"),
    (
        20,
        12,
        60,
        "00:00",
        True,
        "R1-A1-D60",
    ),  # on the exclusive bound of the round two window
    (
        21,
        13,
        61,
        "10:00",
        True,
        "R2-A2-D30",
    ),  # in both windows, 60 full days since sign-up
    (22, 14, 61, "00:00", True, None),  # an odd age has no half-rate step
    (23, 15, 66, "00:00", True, "R2-A4-D33"),
    (24, 16, 66, "10:00", True, None),
    (25, 17, 67, "10:00", True, "R2-A1-D33"),
    (26, 18, 114, "00:00", True, "R2-A2-D57"),
    (27, 19, 120, "00:00", True, None),  # on the exclusive bound
    (28, 20, 120, "10:00", True, None),
    (-7, 21, 12, "00:00", True, "R1-A4-D12"),  # negative ID
    (29, None, 9, "00:00", True, "R1-A5-D9"),  # null card, so never matched as a buyer
    (30, 23, -3, "00:00", True, None),  # future sign-up date
    (None, 24, 1, "00:00", False, None),  # null ID
]

EXPECTED_RECIPIENTS = sorted((case[0], case[5]) for case in CASES if case[5])
ENROLLED_IDS = {case[0] for case in CASES if case[4]}

HEADER_LINE = (
    '"ID пользователя\t""Имя пользователя""\t""Дата проникновения в аудиторию""\t'
    '""Дата исчезновения из аудитории""\t""Номер телефона пользователя""\t'
    '""Номер карты пользователя"""'
)


class DailyRunEnvironment:
    """Test environment with input tables built from CASES and an output site."""

    def __init__(self, spark, folder, online_cards=(5, 9), with_registry=True):
        now = days_ago(0)
        self.source = write_tables(
            folder / "tables",
            client_cards=[(*case[:2], days_ago(*case[2:4]), now) for case in CASES] * 2,
            receipts=[(100 + card, card, now, None, now) for card in (4, 5, 9, 24)],
            online_sales=[(100 + card, 1, now) for card in online_cards],
            registry=[(case[0],) for case in CASES if case[4]] + [(None,)],
        )
        self.spark, self.tables = spark, Tables(spark, self.source)
        self.folder = folder / "site"
        self.site = Site.under(self.folder)
        self.registry = Registry(spark, self.site.registry)
        if with_registry:
            Registry.starting_from(self.tables.registry, self.site.registry)
        self.directory = self.tables.client_cards
        buyers_df = find_buyers(
            self.directory, self.tables.receipts, self.tables.online_sales
        )
        self.exclusion = BuyerExclusion(buyers_df)

    def run(self, rounds=ROUNDS, as_of=AS_OF, offers=None):
        offers = offers or (lambda: self.tables.offer_sheet)
        recipients_df = run_day(
            self.directory, self.exclusion, offers, self.site, as_of, rounds
        )
        return to_sorted_rows(recipients_df.select("push_id", "offer"))

    def enrolled(self):
        return [push_id for (push_id,) in to_sorted_rows(self.registry.read())]

    def lists(self):
        """Validate each exported file's header and return the ID lines by partition."""
        ids_by_partition = {}
        for file in Path(self.site.upload_lists).rglob("*.csv"):
            header, *lines = file.read_text(encoding="utf-8").splitlines()
            assert header == HEADER_LINE
            ids_by_partition.setdefault(
                f"{file.parts[-3]}/{file.parts[-2]}", []
            ).extend(lines)
        return ids_by_partition


EXPECTED_LISTS = {
    "step=1/audience=2": ["11"],
    "step=3/audience=5": ["14"],
    "step=6/audience=5": ["19", "19"],
    "step=9/audience=5": ["29"],
    "step=12/audience=4": ["-7"],
    "step=60/audience=1": ["20"],
}


@pytest.fixture
def installation(spark, tmp_path):
    return DailyRunEnvironment(spark, tmp_path)


def test_both_rounds_enroll_and_export(installation):
    assert installation.run() == EXPECTED_RECIPIENTS
    assert installation.enrolled() == sorted(ENROLLED_IDS | {11})
    assert installation.lists() == EXPECTED_LISTS
    details_df = exports.read_audience_details(
        installation.spark, installation.site.audience_details
    )
    assert to_sorted_rows(details_df) == [
        (days_ago(114), 26, 114, 2, "R2-A2-D57"),
        (days_ago(67, "10:00"), 25, 66, 1, "R2-A1-D33"),
        (days_ago(66), 23, 66, 4, "R2-A4-D33"),
        (days_ago(61, "10:00"), 21, 60, 2, "R2-A2-D30"),
    ]


def test_upload_layout_has_expected_columns_and_rows(installation):
    layout_df = project_upload_layout(installation.spark, installation.source)
    assert layout_df.columns == ["step", "audience", *next(csv.reader([HEADER_LINE]))]
    assert [
        (f"step={s}/audience={a}", str(push_id))
        for s, a, push_id in to_sorted_rows(layout_df)
    ] == [
        (partition, line)
        for partition, lines in EXPECTED_LISTS.items()
        for line in lines
    ]


def test_daily_run_is_idempotent(installation):
    installation.run()
    files = sorted(installation.folder.rglob("*"))
    assert installation.run() == EXPECTED_RECIPIENTS
    assert sorted(installation.folder.rglob("*")) == files
    assert installation.lists() == EXPECTED_LISTS


@pytest.mark.parametrize("failing_move", [1, 2])
def test_failed_swap_preserves_previous_lists(
    spark, tmp_path, monkeypatch, failing_move
):
    original_move = folders.move
    move_counter = count(1)
    folder = tmp_path / "lists"

    def flaky_move(*args):
        if next(move_counter) == failing_move:
            raise FolderError("lost")
        original_move(*args)

    exports.write_upload_lists(
        build_dimension_grid(spark, step=[1], audience=[2], push_id=[11]), folder
    )
    monkeypatch.setattr(folders, "move", flaky_move)
    with pytest.raises(FolderError, match="lost"):
        exports.write_upload_lists(
            build_dimension_grid(spark, step=[3], audience=[2], push_id=[11]), folder
        )
    assert to_sorted_rows(exports.read_upload_lines(spark, folder)) == [
        (1, 2, HEADER_LINE, "11")
    ]


def test_overwrites_corrupt_export_even_when_rows_are_unchanged(spark, tmp_path):
    df = build_dimension_grid(spark, step=[1], audience=[2], push_id=[11])
    folder = tmp_path / "lists"
    (folder / "step=1/audience=2").mkdir(parents=True)
    # Deliberately write an invalid header.
    (folder / "step=1/audience=2/list.csv").write_text("id\n11\n")
    exports.write_upload_lists(df, folder)
    assert to_sorted_rows(exports.read_upload_lines(spark, folder)) == [
        (1, 2, HEADER_LINE, "11")
    ]


def test_individual_stages_return_expected_rows(spark, installation):
    source = installation.source
    audience_df = filter_audience(spark, source, audience=2).select("push_id", "offer")
    assert to_sorted_rows(audience_df) == [
        (11, "R1-A2-D1"),
        (21, "R2-A2-D30"),
        (26, "R2-A2-D57"),
    ]
    labels_df = lookup_offer(spark, source).filter("push_id IN (13, 17, 23)")[
        "push_id", "step_label"
    ]
    assert to_sorted_rows(labels_df) == [(13, None), (17, "3 день"), (23, None)]
    registry_df = union_registry(spark, source, AS_OF - timedelta(days=5))
    # Two existing registry rows plus two sign-ups from the day before the run.
    assert registry_df.filter("push_id = 19").count() == 4


def test_half_rate_rule_applies_outside_round_two_window(spark, tmp_path):
    step_by_age = {0: None, 6: 3, 54: 27, 67: None, 120: 60, 126: None}
    source = write_tables(
        tmp_path,
        client_cards=[(age, 1, days_ago(age), days_ago(0)) for age in step_by_age],
    )
    assert (
        dict(to_sorted_rows(step_half_rate(spark, source).select("age_days", "step")))
        == step_by_age
    )
    assert ROUND_TWO.steps == (30, 33, 36, 39, 42, 45, 48, 51, 54, 57)


def test_run_without_recipients_clears_both_exports(installation):
    installation.run()
    assert installation.run(as_of=AS_OF + timedelta(days=400)) == []
    for export_path in (
        installation.site.upload_lists,
        installation.site.audience_details,
    ):
        assert not list(Path(export_path).rglob("audience=*"))
        assert list(Path(f"{export_path}.history").rglob("audience=*"))


def test_null_buyer_id_excludes_all_customers_and_logs_warning(spark, tmp_path, caplog):
    installation = DailyRunEnvironment(spark, tmp_path, online_cards=(5, 9, 24))
    assert installation.run() == []
    assert installation.enrolled() == sorted(ENROLLED_IDS)
    assert "no customer is eligible" in caplog.text


def test_empty_buyer_set_excludes_no_customers(spark, tmp_path):
    installation = DailyRunEnvironment(spark, tmp_path, online_cards=())
    assert installation.run() == sorted(
        [*EXPECTED_RECIPIENTS, (15, "R1-A1-D3"), (18, "R1-A4-D6")]
    )
    assert (
        anti_join_buyers(spark, installation.source).filter("push_id IS NULL").count()
        == 2
    )


def test_only_round_one_initializes_registry(spark, tmp_path):
    installation = DailyRunEnvironment(spark, tmp_path, with_registry=False)
    with pytest.raises(MissingRegistryError):
        installation.run([ROUND_TWO])
    assert installation.run([ROUND_ONE], as_of=AS_OF + timedelta(days=400)) == []
    assert [f.read_text() for f in installation.folder.rglob("*.csv")] == ["push_id\n"]
    assert installation.run([ROUND_TWO]) == []
    assert installation.run() == [(11, "R1-A2-D1")]


def test_round_two_does_not_modify_registry(installation):
    files_before = sorted(Path(installation.site.registry).rglob("*"))
    assert installation.run([ROUND_TWO]) == [
        row for row in EXPECTED_RECIPIENTS if row[1].startswith("R2")
    ]
    assert sorted(Path(installation.site.registry).rglob("*")) == files_before


def test_invalid_workbook_preserves_exports_and_commits_enrollment(
    spark, installation, tmp_path
):
    installation.run()
    # Deliberately invalid workbook files.
    contents = {
        "blank": b"",
        "text": b"no workbook",
        "tabless": workbook({"Other": build_worksheet()}),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    for name in [*contents, "absent"]:
        read_offers = partial(read_worksheet, spark, tmp_path / name)
        with pytest.raises(OfferSheetError):
            installation.run(as_of=AS_OF + timedelta(days=1), offers=read_offers)
    assert installation.lists() == EXPECTED_LISTS
    assert 10 in installation.enrolled()


def test_rerun_recovers_from_partial_export_failure(installation, monkeypatch):
    def fail_while_writing(recipients_df, folder):
        failing_expr = when(col("push_id") != 19, col("push_id")).otherwise(
            raise_error("lost")
        )
        exports.write_upload_lists(
            recipients_df.withColumn("push_id", failing_expr), folder
        )

    installation.run(as_of=AS_OF - timedelta(days=3))
    previous_lists = installation.lists()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(run, "write_upload_lists", fail_while_writing)
        installation.run()
    assert installation.enrolled() == sorted(ENROLLED_IDS | {11})
    assert installation.lists() == previous_lists
    assert not list(installation.folder.glob("*.draft-*"))
    assert installation.run() == EXPECTED_RECIPIENTS
    assert installation.lists() == EXPECTED_LISTS


def test_does_not_overwrite_folder_with_unrelated_files(installation):
    notes_path = Path(installation.site.upload_lists, "notes.txt")
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FolderError):
        installation.run()
    assert notes_path.read_text() == "keep"


def test_backfill_matches_incremental_enrollment(spark, tmp_path):
    backfill_env = DailyRunEnvironment(spark, tmp_path, with_registry=False)
    incremental_registry = Registry(spark, tmp_path / "other")
    enroll = partial(enroll_days, backfill_env.directory, backfill_env.exclusion)
    for days in (1, 2, 0):
        run_date = AS_OF - timedelta(days=days)
        enroll(incremental_registry, run_date, run_date)
    start_date = AS_OF - timedelta(days=2)
    assert enroll(backfill_env.registry, start_date, AS_OF).count() == 5
    assert enroll(backfill_env.registry, start_date, AS_OF).count() == 0
    assert backfill_env.enrolled() == [11, 13, 14, 16, 17]
    assert to_sorted_rows(incremental_registry.read()) == to_sorted_rows(
        backfill_env.registry.read()
    )


def test_run_from_workbook_covers_both_rounds_and_excludes_buyers(spark, tmp_path):
    tables = generate_random_tables(seed=3)
    del tables["offer_sheet"]
    tables["client_cards"] += [
        (1003, 901, days_ago(1), days_ago(1)),
        (1003, 902, days_ago(66), days_ago(66)),
    ]
    source = write_tables(tmp_path, **tables)
    recipients_df = rehearsals.daily_run(spark, source)
    reference_sql = get_report_sql(rehearsals.daily_run, "messages_of_both_rounds")
    assert_same_table(recipients_df, run_sql(reference_sql, source))
    assert to_sorted_rows(
        recipients_df.filter("push_id = 1003").select("round_no")
    ) == [(1,), (2,)]
    assert join_online_purchases(recipients_df, Tables(spark, source)).isEmpty()


def test_replay_matches_daily_runs_on_point_in_time_data(spark, tangled, tmp_path):
    tables = Tables(spark, tangled)
    site = Site.under(tmp_path)
    run_dates = [AS_OF - timedelta(days=days) for days in (2, 1, 0)]
    contacts = []
    for run_date in run_dates:
        directory_df, receipts_df, sales_df = (
            df.filter(next_run_date("loaded_at") <= run_date)
            for df in (
                drop_null_ids(tables.client_cards),
                tables.receipts,
                tables.online_sales,
            )
        )
        exclusion = BuyerExclusion(find_buyers(directory_df, receipts_df, sales_df))
        recipients_df = run_day(
            directory_df, exclusion, lambda: tables.offer_sheet, site, run_date
        )
        contacts += [
            (run_date, *row) for row in to_sorted_rows(recipients_df.drop("age_days"))
        ]
    assert {row[5] for row in contacts} >= {1, 3}
    assert to_sorted_rows(
        campaign_replay(spark, tangled, first_run=run_dates[0])
    ) == sorted(contacts)
