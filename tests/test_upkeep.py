"""Tests for jobs that update stored tables, checking table state after each step and after interruptions."""

import random

import pytest
from pyspark.sql.functions import col, raise_error

from firstcart.errors import FolderError
from firstcart.plans.upkeep import buyers
from firstcart.plans.upkeep.buyers import IncrementalBuyerLoader, buyers_incremental
from firstcart.plans.upkeep.registry_import import (
    import_registry_copies,
    get_rejected_lines_table,
)
from firstcart.plans.upkeep.trial_directory import sync, get_trial_directory_table
from firstcart.sources.registry import Registry
from firstcart.sources.registry_copies import read_registry_copies
from firstcart.sources.tables import Tables
from firstcart.statements import get_report_sql
from firstcart.storage.folders import materialize
from tests.builders import BOM, days_ago, write_tables
from tests.compare import (
    assert_same_table,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    count_column_scans,
)
from tests.tangle import generate_random_tables

LOADED_TABLES = ("client_cards", "receipts", "online_sales")


def test_incremental_loads_match_full_recompute_despite_interruptions(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    tables = {name: generate_random_tables(seed=4)[name] for name in LOADED_TABLES}
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    loader = IncrementalBuyerLoader(spark, tmp_path / "store")
    cumulative_rows = {name: [] for name in LOADED_TABLES}
    for load_number in range(3):
        load_rows = {name: rows[load_number::3] for name, rows in tables.items()}
        cumulative_rows = {
            name: cumulative_rows[name] + load_rows[name] for name in LOADED_TABLES
        }
        source = Tables(
            spark, write_tables(tmp_path / f"load-{load_number}", **load_rows)
        )
        load_dfs = [getattr(source, name) for name in LOADED_TABLES]
        if load_number == 1:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(buyers, "_buyer_totals", raise_interrupted)
                loader.apply(load_number, *load_dfs)
            with pytest.raises(FolderError, match="load 1 was interrupted"):
                loader.apply(load_number + 1, *load_dfs)
        loader.apply(load_number, *load_dfs)
        loader.apply(load_number, *load_dfs)

        cumulative_source = write_tables(
            tmp_path / f"whole-{load_number}", **cumulative_rows
        )
        expected = run_sql(get_report_sql(buyers_incremental), cumulative_source)
        assert_same_table(loader.buyers.read().select(expected.schema.names), expected)


def test_large_loads_skip_semi_join_prefilter(spark, tangled, monkeypatch):
    original_update = buyers.BuyerTable.update
    plans = []

    def record_plan_and_update(table, load_number, matches_df, *holders):
        plans.append(get_physical_plan(matches_df))
        original_update(table, load_number, matches_df, *holders)

    monkeypatch.setattr("firstcart.operators.keys.MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(buyers.BuyerTable, "update", record_plan_and_update)
    expected = run_sql(get_report_sql(buyers_incremental), tangled)
    assert_same_table(buyers_incremental(spark, tangled), expected)
    assert ["LeftSemi" in plan for plan in plans] == [False] * 3


def test_edge_case_and_empty_loads_merge_without_count_action(
    spark, tmp_path, monkeypatch
):
    # Synthetic rows with null keys and timestamps. Receipt ID 7 appears on both cards of push_id 1.
    edge_case_rows = {
        "client_cards": [
            (1, 10, None, days_ago(9)),
            (1, 11, None, days_ago(9)),
            (2, None, None, days_ago(9)),
        ]
        + [(None, 12, None, days_ago(9)), (3, 13, None, days_ago(2))],
        "receipts": [
            (7, 10, days_ago(8), None, days_ago(8)),
            (7, 11, None, None, days_ago(7)),
        ]
        + [
            (7, None, days_ago(9), None, days_ago(9)),
            (None, 10, days_ago(9), None, days_ago(9)),
        ]
        + [(8, 12, days_ago(6), None, days_ago(6)), (9, 13, None, None, days_ago(6))],
        "online_sales": [
            (receipt_id, 1, days_ago(5)) for receipt_id in (7, 7, 8, 9, None)
        ],
    }
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("a counting pass")
    )
    loader = IncrementalBuyerLoader(spark, tmp_path / "store")
    states = []
    for load_number, load_rows in enumerate([{}, edge_case_rows, edge_case_rows]):
        source = Tables(
            spark, write_tables(tmp_path / f"load-{load_number}", **load_rows)
        )
        loader.apply(load_number, *[getattr(source, name) for name in LOADED_TABLES])
        states.append(to_sorted_rows(loader.buyers.read()))
    expected = [
        (1, 1, days_ago(8), days_ago(8), days_ago(5), days_ago(5)),
        (3, 1, None, None, days_ago(5), days_ago(2)),
    ]
    assert states == [[], expected, expected]
    assert to_sorted_rows(loader.buyers.ids()) == [(None,), (1,), (3,)]


def test_double_count_adjustments_scan_cardholders_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cardholders_df = spark.sql(
        "VALUES (1, 10), (1, 11), (1, NULL), (2, 10) AS t(push_id, card_number)"
    )
    shared_receipts_df = spark.range(3).selectExpr(
        "id AS id_check", "explode(array(10, 11)) AS card_number"
    )
    adjustments_df = buyers._compute_double_count_adjustments(
        materialize(cardholders_df, "test"), materialize(shared_receipts_df, "test")
    )
    assert count_column_scans(adjustments_df, "push_id") == 1
    assert to_sorted_rows(adjustments_df) == [(1, -3)]


def test_shared_card_receipts_are_counted_without_join_explosion(spark, tmp_path):
    def build_df(num_rows, *columns):
        return spark.range(num_rows).selectExpr(
            *columns, "TIMESTAMP_NTZ '2024-01-01' AS loaded_at"
        )

    # Every customer holds the same two high-volume cards, which share half their receipt IDs, plus a personal card
    # whose only receipt ID is also on the first shared card. Joining holders to receipts would yield five billion rows.
    size = 50_000
    client_cards_df = build_df(
        size, "id AS push_id", "explode(array(-1, -2, id)) AS card_number"
    )
    receipts_expr = f"stack(3, id, -1L, id + {size // 2}, -2L, id % 100, id) AS (id_check, card_number)"
    receipts_df = build_df(size, receipts_expr).withColumn(
        "check_time", col("loaded_at")
    )
    loader = IncrementalBuyerLoader(spark, tmp_path)
    loader.apply(0, client_cards_df, receipts_df, build_df(2 * size, "id AS id_check"))
    assert to_sorted_rows(loader.buyers.read().groupBy("online_receipts").count()) == [
        (75_000, size)
    ]


def test_sync_is_atomic_and_rerun_writes_nothing(spark, tangled, tmp_path):
    tables = Tables(spark, tangled)
    trial_table = get_trial_directory_table(spark, tmp_path)
    trial_table.replace(tables.trial_cards)
    with pytest.raises(Exception, match="lost"):
        sync(tables.client_cards.filter(raise_error("lost").isNull()), trial_table)
    assert to_sorted_rows(trial_table.read()) == to_sorted_rows(tables.trial_cards)

    retained_df = sync(tables.client_cards, trial_table).filter("action != 'delete'")
    assert to_sorted_rows(trial_table.read()) == to_sorted_rows(
        retained_df.select("push_id", "card_number", "new_date")
    )
    commits_before = trial_table.commits()
    assert to_sorted_rows(
        sync(tables.client_cards, trial_table).select("action").distinct()
    ) == [("keep",)]
    assert trial_table.commits() == commits_before


def test_import_quarantines_invalid_files_and_lines_and_is_idempotent(spark, tmp_path):
    # Deliberately malformed registry copies.
    file_contents = {
        "good.csv": f'{BOM}push_id\r\n 1 \r\n"2.0"\r\n\r\npush_id\r\n9223372036854775808\r\n1',
        "cut.csv": "push_id\n2\n3\r",
        "empty.csv": "",
        "other.csv": "id\n4\npush_id\n5\n",
    }
    input_dir = tmp_path / "copies"
    quarantine_dir = tmp_path / "quarantine"
    input_dir.mkdir()
    for name, text in file_contents.items():
        (input_dir / name).write_bytes(text.encode())
    registry = Registry.starting_from(
        spark.range(2).toDF("push_id"), tmp_path / "registry"
    )

    first_import_df = import_registry_copies(input_dir, registry, quarantine_dir)
    assert to_sorted_rows(first_import_df) == [
        (0, True, 0),
        (1, True, 1),
        (2, False, 2),
    ]
    assert (
        import_registry_copies(input_dir, registry, quarantine_dir)
        .filter("NOT in_registry")
        .isEmpty()
    )
    assert to_sorted_rows(registry.read()) == [(0,), (1,), (2,)]
    assert to_sorted_rows(get_rejected_lines_table(spark, quarantine_dir).read()) == [
        ("cut.csv", "3\r", "bad_line"),
        ("empty.csv", None, "empty_file"),
        ("good.csv", "9223372036854775808", "bad_line"),
        ("good.csv", "push_id", "bad_line"),
        ("other.csv", "id", "wrong_header"),
    ]


@pytest.mark.parametrize("split_bytes", [4096, 5])
def test_large_file_header_applies_to_all_splits(spark, tmp_path, split_bytes):
    (tmp_path / "large.csv").write_text(
        "\r\n".join(["push_id", *map(str, range(5000))])
    )
    (tmp_path / "other.csv").write_text("id\n" + "push_id\n7000\n" * 2000)
    lines_df = read_registry_copies(spark, tmp_path, split_bytes).select(
        "push_id", "reason"
    )
    assert to_sorted_rows(lines_df) == [
        (None, "wrong_header"),
        *[(n, None) for n in range(5000)],
    ]


def test_files_are_not_skipped_or_decompressed_based_on_name(spark, tmp_path):
    file_names = [".hidden/a.csv", "_old.csv", "b.csv.gz"]
    (tmp_path / ".hidden").mkdir()
    for name in file_names:
        (tmp_path / name).write_text("push_id\n7\n")
    lines_df = read_registry_copies(spark, tmp_path)
    assert to_sorted_rows(lines_df) == [(name, "7", 7, None) for name in file_names]


def test_missing_file_is_flagged_as_unreadable(spark, tmp_path, monkeypatch):
    file_listing_df = spark.sql("SELECT 'gone.csv' AS path, 10L AS size")
    monkeypatch.setattr(
        "firstcart.sources.registry_copies.list_files", lambda *_: file_listing_df
    )
    lines_df = read_registry_copies(spark, tmp_path)
    assert to_sorted_rows(lines_df) == [("gone.csv", None, None, "unreadable")]
