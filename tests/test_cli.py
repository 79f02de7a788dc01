"""End-to-end tests for the CLI commands and their output files."""

import pytest

from firstcart.cli import main
from firstcart.plans.messaging.sends import get_rejected_attempts_table
from firstcart.settings import AS_OF, OFFER_TAB
from firstcart.sources.exports import read_upload_lists
from firstcart.sources.registry import Registry
from firstcart.sources.tables import Tables
from firstcart.streaming.feeds import Inbox
from tests.builders import days_ago, workbook, build_worksheet, write_tables
from tests.compare import to_sorted_rows


@pytest.fixture
def work(spark, tmp_path):
    """Create a working directory with a workbook and three customers (customer 2 is a buyer)."""
    write_tables(
        tmp_path / "data",
        client_cards=[
            (1, 1, days_ago(1), days_ago(1)),
            (2, 2, days_ago(1), days_ago(1)),
            (3, 3, days_ago(6), days_ago(6)),
        ],
        receipts=[(20, 2, days_ago(1), None, days_ago(1))],
        online_sales=[(20, 1, days_ago(1))],
    )
    (tmp_path / "plans").mkdir()
    (tmp_path / "plans" / "offers.xlsx").write_bytes(
        workbook({OFFER_TAB: build_worksheet()})
    )
    return tmp_path


def run(work_dir, command, *args, **path_options):
    path_args = [
        f"--{name.replace('_', '-')}={work_dir / path}"
        for name, path in path_options.items()
    ]
    return main([command, *args, *path_args])


def run_daily_command(work_dir, *args, **path_options):
    base_options = {"data": "data", "site": "site", "workbook": "plans/offers.xlsx"}
    return run(
        work_dir, "daily", f"--as-of={AS_OF}", *args, **base_options, **path_options
    )


def test_daily_lists_include_backfilled_customer(spark, work, capsys):
    date_args = ["--first-run=2024-05-01", "--last-run=2024-05-31"]
    assert run(work, "backfill", *date_args, data="data", site="site") == 0
    assert run_daily_command(work) == 0
    assert capsys.readouterr().out == "enrolled: 1\nround_no 1: 2\n"
    assert to_sorted_rows(read_upload_lists(spark, work / "site/upload_lists")) == [
        (1, 1, 2),
        (3, 6, 4),
    ]


def test_failed_job_reports_error_on_stderr(work, capsys):
    assert run_daily_command(work, "--rounds=second") == 1
    assert "no registry" in capsys.readouterr().err


def test_daily_can_use_buyer_table_instead_of_purchases(spark, work):
    assert run_daily_command(work, buyer_table="buyers") == 1
    assert run(work, "load-buyers", "--number=1", data="data", output="buyers") == 0
    assert run_daily_command(work, "--receipts=absent", buyer_table="buyers") == 0
    assert to_sorted_rows(read_upload_lists(spark, work / "site/upload_lists")) == [
        (1, 1, 2)
    ]


def test_null_id_in_buyer_table_produces_empty_lists(spark, work):
    write_tables(work / "later", client_cards=[(None, 2, days_ago(9), days_ago(0))])
    for load_no, data_dir in enumerate(["data", "later"]):
        assert (
            run(
                work,
                "load-buyers",
                f"--number={load_no}",
                data=data_dir,
                output="buyers",
            )
            == 0
        )
    assert run_daily_command(work, buyer_table="buyers") == 0
    assert to_sorted_rows(read_upload_lists(spark, work / "site/upload_lists")) == []


def test_reconcile_writes_discrepancies_and_rejected_attempts(spark, tmp_path, capsys):
    sent_at = days_ago(1, "08:00")
    attempts = [
        (1, sent_at, "sent"),
        (2, sent_at, "sent"),
        (2, sent_at, "sent"),
        (3, sent_at, "failed"),
    ]
    attempts += [(5, sent_at, "SENT"), (9, sent_at, "sent"), (9, days_ago(0), "sent")]
    attempts.append((None, sent_at, "sent"))
    write_tables(
        tmp_path / "data",
        client_cards=[
            (push_id, None, days_ago(2), days_ago(2)) for push_id in (1, 2, 3, 5)
        ],
        message_log=[
            (n, push_id, 1, 1, *rest) for n, (push_id, *rest) in enumerate(attempts)
        ]
        * 2,
    )
    assert (
        run(tmp_path, "reconcile", f"--as-of={AS_OF}", data="data", output="out") == 0
    )
    issues = ("failed", "surplus", "unexpected", "unsent")
    assert capsys.readouterr().out == "".join(f"issue {issue}: 1\n" for issue in issues)
    rejected_df = (
        get_rejected_attempts_table(spark, tmp_path / "out")
        .read()
        .select("message_id", "reason")
    )
    assert to_sorted_rows(rejected_df) == [(4, "unknown_status"), (7, "null_push_id")]


def test_maintenance_commands_print_summary_counts(work, capsys):
    (work / "copies").mkdir()
    (work / "copies" / "old.csv").write_text("push_id\n3.0\n")
    run(work, "import-registry", site="site", copies="copies", quarantine="quarantine")
    run(work, "load-offers", workbooks="plans", output="offers")
    run(work, "sync-trial", data="data", output="trial")
    assert (
        capsys.readouterr().out
        == "in_registry False: 1\nstatus ok: 1\naction insert: 3\n"
    )


def test_enrollment_stream_writes_to_site_registry(spark, work):
    Inbox(spark, work / "inbox").deliver(
        "client_cards", Tables(spark, work / "data").client_cards
    )
    assert (
        run(work, "stream", "enrollment", site="site", inbox="inbox", data="data") == 0
    )
    assert to_sorted_rows(Registry(spark, work / "site/registry").read()) == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("first-round", f"{AS_OF}/recipients"),
        ("buyers", "buyers"),
        ("matches", "matches"),
    ],
)
def test_stream_writes_table_under_site_directory(spark, work, name, table):
    tables = Tables(spark, work / "data")
    landing_zone = Inbox(spark, work / "inbox")
    for feed in ("client_cards", "receipts", "online_sales"):
        landing_zone.deliver(feed, getattr(tables, feed))
    path_options = {"site": "site", "inbox": "inbox", "data": "data"}
    assert run(work, "stream", name, f"--as-of={AS_OF}", **path_options) == 0
    assert spark.read.parquet(f"{work}/site/streams/{name}/{table}").count() == 1


def test_report_is_written_for_as_of_date(spark, work):
    as_of_arg = "--as-of=2024-05-27"
    assert (
        run(work, "report", "select_day_one", as_of_arg, data="data", output="out") == 0
    )
    assert to_sorted_rows(spark.read.parquet(str(work / "out"))) == [(3,)]
    assert run(work, "report", "heavy_cards", as_of_arg, data="data") == 1
