"""Tests for stored tables, the registry and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from firstcart.errors import FolderError, SchemaError
from firstcart.plans.monitoring.inputs import source_quality
from firstcart.sources.registry import Registry
from firstcart.sources.tables import SCHEMAS, Tables
from firstcart.storage import folders, stored_table
from firstcart.storage.stored_table import StoredTable, keep_latest_by_key
from tests.compare import to_sorted_rows


def create_key_value_df(spark, key_range, value):
    return spark.range(key_range.start, key_range.stop, numPartitions=1).select(
        col("id").alias("key"), lit(value).alias("value")
    )


def ids(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).toDF("push_id")


def inject_failure(df, column):
    """Return a DataFrame that raises an error when evaluating a row where ``column`` is 3."""
    failing_expr = when(col(column) != 3, col(column)).otherwise(raise_error("lost"))
    return df.withColumn(column, failing_expr)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), "key bigint, value string", keep_latest_by_key("key")
    )


def test_commits_upsert_rows(spark, table):
    assert to_sorted_rows(table.read()) == []
    table.append(create_key_value_df(spark, range(0, 2), "old"))
    previous_df = table.read()
    table.append(create_key_value_df(spark, range(1, 3), "new"))
    assert to_sorted_rows(table.read()) == [(0, "old"), (1, "new"), (2, "new")]
    assert (
        to_sorted_rows(previous_df)
        == to_sorted_rows(table.read(before=1))
        == [(0, "old"), (1, "old")]
    )
    assert to_sorted_rows(table.read(keep=lambda df: df.filter("key = 1"))) == [
        (1, "new")
    ]


def test_numbered_commit_is_idempotent(spark, table):
    table.append(create_key_value_df(spark, range(1), "first"), number=5)
    assert to_sorted_rows(
        table.append(create_key_value_df(spark, range(2), "again"), number=5)
    ) == [(0, "first")]
    assert to_sorted_rows(table.read()) == [(0, "first")]


def test_out_of_order_commit_is_rejected(spark, table):
    table.append(create_key_value_df(spark, range(1), "first"), number=5)
    with pytest.raises(FolderError):
        table.append(create_key_value_df(spark, range(1), "late"), number=4)


def test_failed_write_preserves_existing_rows(spark, table):
    table.append(create_key_value_df(spark, range(1), "kept"))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            inject_failure(create_key_value_df(spark, range(5), "broken"), "key")
        )
    assert to_sorted_rows(table.read()) == [(0, "kept")]
    table.replace(table.read().withColumn("key", col("key") + 1))
    assert to_sorted_rows(table.read()) == [(1, "kept")]


def test_compaction_reduces_files_read_and_preserves_rows(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MIN_CHANGES_TO_COMPACT", 3)
    for number in range(4):
        table.append(
            create_key_value_df(spark, range(number, number + 2), str(number)), number
        )
    assert to_sorted_rows(table.read()) == [
        (0, "0"),
        (1, "1"),
        (2, "2"),
        (3, "3"),
        (4, "3"),
    ]
    assert len(table.read().inputFiles()) == 2
    assert to_sorted_rows(
        table.append(create_key_value_df(spark, range(9), "again"), 2)
    ) == [(2, "2"), (3, "2")]


def test_only_commit_markers_since_snapshot_are_listed(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_CHANGES_TO_COMPACT", 3)
    for number in range(9):
        table.append(create_key_value_df(spark, range(1), str(number)), number)
        assert len(table.commits()) <= 4
    assert to_sorted_rows(table.read(before=8)) == [(0, "7")]
    assert [table.has_commit(number) for number in (0, 8, 9)] == [True, True, False]
    assert to_sorted_rows(
        table.append(create_key_value_df(spark, range(1), "again"), 1)
    ) == [(0, "1")]
    with pytest.raises(FolderError):
        table.read(before=1)


def read_csv_lines(folder):
    return sorted(sorted(file.read_text().split()) for file in folder.glob("*.csv"))


def test_manually_maintained_registry_is_cleaned_once_then_append_only(spark, tmp_path):
    folder = tmp_path / "registry"
    text = 'push_id\n1\n1\n\n""\n-9007199254740993\n'
    folder.mkdir()
    (folder / "enrolled.csv").write_text(text)
    registry = Registry(spark, folder)
    registry.enroll(ids(spark, 1, 3))
    registry.enroll(ids(spark, 2, 4))
    assert read_csv_lines(folder) == [
        ["-9007199254740993", "1", "2", "push_id"],
        ["3", "push_id"],
    ]
    assert to_sorted_rows(registry.read()) == [(-9007199254740993,), (1,), (2,), (3,)]
    assert [file.read_text() for file in tmp_path.glob("registry.history/*/*")] == [
        text
    ]


def test_registry_picks_up_manual_edits_after_write(spark, tmp_path):
    folder = tmp_path / "registry"
    registry = Registry(spark, folder)
    registry.enroll(ids(spark, 1, 3))
    (saved_file,) = folder.iterdir()
    saved_file.write_text("push_id\n2\n99\n99\n")
    (folder / "more.csv").write_text("push_id\n2\n7\n")
    assert to_sorted_rows(registry.read().distinct()) == [(2,), (7,), (99,)]
    registry.enroll(ids(spark, 3, 4))
    assert read_csv_lines(folder) == [["2", "3", "7", "99", "push_id"]]


@pytest.mark.parametrize("name", ["_more.csv", "old/ids.csv"])
def test_registry_read_rejects_hidden_or_nested_files(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("push_id\n1\n")
    with pytest.raises(FolderError, match="import"):
        Registry(spark, tmp_path).read()


def test_registry_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("firstcart.sources.registry.MAX_SMALL_FILES", 2)
    registry = Registry(spark, tmp_path / "registry")
    for number in range(4):
        registry.enroll(ids(spark, 0, number + 1))
    assert read_csv_lines(tmp_path / "registry") == [
        ["0", "1", "2", "push_id"],
        ["3", "push_id"],
    ]


def test_failed_write_leaves_registry_readable(spark, tmp_path):
    registry = Registry.starting_from(ids(spark, 0, 2), tmp_path / "registry")
    with pytest.raises(Exception, match="lost"):
        registry.enroll(inject_failure(ids(spark, 2, 5), "push_id"))
    assert to_sorted_rows(registry.read()) == [(0,), (1,)]


@pytest.mark.parametrize("text", ["id\n1\n", "push_id\n1\nremoved\n"])
def test_enroll_fails_on_malformed_registry(spark, tmp_path, text):
    (tmp_path / "enrolled.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Registry(spark, tmp_path).enroll(ids(spark, 5, 6))


def test_scratch_space_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    file, *_ = folders.materialize(spark.range(3), "test").inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_space_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(FolderError):
        folders.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_quality_check_fails_on_missing_column_or_type_mismatch(spark, empty):
    tables = {name: getattr(Tables(spark, empty), name) for name in SCHEMAS}
    tables["receipts"] = (
        tables["receipts"].drop("amount").withColumn("id_check", lit("text"))
    )
    with pytest.raises(
        SchemaError, match="id_check .* bigint but is string; amount .* absent"
    ):
        source_quality(spark, tables)
