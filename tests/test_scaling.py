"""Tests for query plan properties that matter on large or skewed data."""

import pytest
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from firstcart.operators.frames import build_dimension_grid, replicate_rows
from firstcart.operators.joins import (
    frequent_keys_from_counts,
    find_frequent_keys,
    lookup_join,
    salted_join,
    tiled_join,
)
from firstcart.operators.keys import KeySet, append_with_keys, materialized_with_keys
from firstcart.operators.purchases import find_buyers
from firstcart.operators.recipients import get_due_signups
from firstcart.plans.monitoring.inputs import source_quality
from firstcart.plans.purchases.tracing import join_client_receipts
from firstcart.settings import AS_OF, ROUND_TWO
from firstcart.sources.exports import write_upload_lists
from firstcart.sources.tables import Tables
from firstcart.storage.stored_table import StoredTable
from tests.compare import get_physical_plan, to_sorted_rows

NUM_ROWS = 90_000

# Thresholds lowered so that small tables behave like large ones.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(NUM_ROWS, numPartitions=16)
    return df.select(key.alias("key"), xxhash64("id").alias("value"))


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_handles_skew_between_aggregations_on_join_key(
    spark, configure, skewed, how
):
    configure(LARGE_SCALE_CONFIG)
    key_counts_df = spark.range(2000).groupBy((col("id") % 1000).alias("key")).count()

    def checksum_by_key(joined_df):
        return joined_df.groupBy("key").agg(bit_xor(xxhash64("*")))

    result_df = checksum_by_key(lookup_join(skewed, key_counts_df, "key", how))
    assert sorted(result_df.collect()) == sorted(
        checksum_by_key(skewed.join(key_counts_df, "key", how)).collect()
    )
    assert "skew=true" in get_physical_plan(result_df)


def test_salted_join_is_balanced_without_aqe(spark, configure, skewed):
    configure(LARGE_SCALE_CONFIG | {"spark.sql.adaptive.enabled": "false"})
    right_df = spark.range(2 * NUM_ROWS).select(
        nullif(col("id") % NUM_ROWS, lit(5)).alias("key"), "id"
    )
    baseline_df = skewed.join(right_df, "key")
    salted_df = salted_join(skewed, right_df, "key", find_frequent_keys(skewed, "key"))
    assert to_sorted_rows(salted_df) == to_sorted_rows(baseline_df)
    assert largest_task_share(salted_df) < 0.1 < 0.3 < largest_task_share(baseline_df)


def test_tiled_join_distributes_fan_out_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    left_df = spark.range(200).selectExpr(
        "nullif(if(id < 100, 0, id), 150) AS key", "id AS a"
    )
    right_df = spark.range(-100_000, 300).selectExpr(
        "nullif(greatest(id, 0), 151) AS key", "id AS b"
    )
    tiled_df = tiled_join(left_df, right_df, "key")
    baseline_df = left_df.join(right_df, "key")
    checksum = count("*"), bit_xor(xxhash64("key", "a", "b"))
    assert tiled_df.agg(*checksum).first() == baseline_df.agg(*checksum).first()
    assert largest_task_share(tiled_df) < 0.1 < 0.8 < largest_task_share(baseline_df)


@pytest.mark.parametrize("limit", [100, 1])
def test_small_key_set_filters_without_shuffle(
    spark, configure, monkeypatch, skewed, limit
):
    configure(LARGE_SCALE_CONFIG)
    monkeypatch.setattr("firstcart.operators.keys.MAX_BROADCAST_KEYS", limit)
    keys = KeySet(spark.sql("SELECT explode(array(1L, 1, 3, NULL)) AS key"), "key")
    assert to_sorted_rows(keys.seek(skewed).select("key")) == [(1,)]
    assert to_sorted_rows(keys.missing_from(skewed)) == [(3,)]
    assert ("Exchange hashpartitioning" in get_physical_plan(keys.screen(skewed))) == (
        limit == 1
    )


@pytest.mark.parametrize("limit", [3, 2])
def test_keys_counted_on_write_respect_broadcast_limit(
    spark, configure, monkeypatch, tmp_path, limit
):
    def assert_rows_and_keys(stored_df, keys):
        filtered_df = keys.screen(spark.range(5).toDF("key"))
        assert (to_sorted_rows(stored_df), to_sorted_rows(filtered_df)) == (
            to_sorted_rows(df),
            [(1,), (3,)],
        )
        assert ("BroadcastExchange" in get_physical_plan(filtered_df)) == (limit == 3)

    configure(LARGE_SCALE_CONFIG)
    monkeypatch.setattr("firstcart.operators.keys.MAX_BROADCAST_KEYS", limit)
    df = spark.sql("SELECT explode(array(1L, 1, 3, NULL)) AS key")
    with materialized_with_keys(df, "test", "key") as write_result:
        assert_rows_and_keys(*write_result)
    table = StoredTable(spark, str(tmp_path), "key bigint", cluster_by="key")
    assert_rows_and_keys(*append_with_keys(table, df, 0, "key"))
    assert_rows_and_keys(*append_with_keys(table, df.limit(1), 0, "key"))


def test_small_key_set_prunes_clustered_table_scan(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = StoredTable(spark, str(tmp_path), "key bigint", cluster_by="key")
    table.append(
        spark.range(2_000_000, numPartitions=1).selectExpr("id * 7 % 2000000 AS key")
    )
    lookup_keys = [5, *range(1_999_900, 2_000_000)]
    matched_df = table.read(
        keep=KeySet(build_dimension_grid(spark, key=lookup_keys), "key").seek
    )
    assert sorted(row.key for row in matched_df.collect()) == lookup_keys
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_frequent_keys_include_key_just_above_threshold(spark):
    row_id = col("id")
    key = when(row_id % 990 == 0, -1).when(row_id % 2 == 1, lit(None)).otherwise(row_id)
    df = spark.range(400_000, numPartitions=3).select(key.alias("key"))
    frequent_keys = find_frequent_keys(df, "key", share=0.002)
    assert frequent_keys.total == 200_000
    assert list(frequent_keys.rows) == [-1]


def test_frequent_keys_from_counts_are_exact(skewed):
    frequent_keys = frequent_keys_from_counts(skewed.groupBy("key").count(), "key")
    assert (frequent_keys.total, frequent_keys.rows) == (NUM_ROWS, {0: NUM_ROWS // 3})


@pytest.mark.parametrize(
    ("report", "scans"), [(join_client_receipts, 1), (source_quality, 3)]
)
def test_final_plan_has_expected_number_of_receipt_scans(
    spark, small_sample, configure, report, scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert (
        get_physical_plan(report(spark, small_sample)).count("receipts.parquet")
        == scans
    )


def test_replicate_rows_distributes_copies_across_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    counts = [(0, 1), (1, 50_000), (2, 50_001), (3, 9_999_999)]
    replicated_df = replicate_rows(
        spark.createDataFrame(counts, "key int, times bigint"), "times"
    )
    assert to_sorted_rows(replicated_df.groupBy("key").count()) == counts
    assert largest_task_share(replicated_df) < 0.1


def test_large_upload_list_is_written_by_multiple_tasks(spark, tmp_path):
    ids_df = spark.range(6400, numPartitions=64)
    recipients_df = ids_df.selectExpr("id AS push_id", "1 AS step", "1 AS audience")
    write_upload_lists(recipients_df, tmp_path / "lists")
    row_counts = [
        len(file.read_text().splitlines()) - 1 for file in tmp_path.rglob("*.csv")
    ]
    assert sum(row_counts) == 6400
    assert len(row_counts) > 2


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_sample, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    tables = Tables(spark, small_sample)
    signups_plan = get_physical_plan(
        get_due_signups(tables.client_cards, AS_OF, [ROUND_TWO])
    )
    assert "GreaterThan(createdate,2024-02-02T00:00)" in signups_plan
    assert "LessThan(createdate,2024-04-02T00:00)" in signups_plan
    buyers_plan = get_physical_plan(
        find_buyers(tables.client_cards, tables.receipts, tables.online_sales)
    )
    assert buyers_plan.count("FileScan") == 3
    assert "ReadSchema: struct<id_check:bigint,card_number:bigint>" in buyers_plan
