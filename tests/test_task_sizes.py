"""Tests that row-expanding jobs keep task and shuffle sizes bounded. All test data is synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract, spark_partition_id

from firstcart.operators.offers import get_validated_offers
from firstcart.plans.data import CampaignData
from firstcart.plans.learning.response import offer_uplift
from firstcart.plans.learning.snapshots import build_customer_snapshots
from firstcart.plans.messaging.sends import send_reconciliation
from firstcart.plans.timeline.history import (
    campaign_replay,
    reconstruct_contact_history,
)
from firstcart.settings import AS_OF, FIRST_RUN
from firstcart.statements import get_report_sql
from tests.builders import days_ago, write_tables
from tests.compare import assert_same_table, get_physical_plan, to_sorted_rows, run_sql

TASK_ROWS = 500


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("firstcart.operators.frames.ROWS_PER_TASK", TASK_ROWS)


def customers(count, age):
    return [
        (push_id, push_id, days_ago(age, "12:00"), days_ago(age, "12:00"))
        for push_id in range(count)
    ]


def max_partition_size(df, partition_col):
    return max(size for _, size in df.groupBy(partition_col).count().collect())


def test_reconstruct_contact_history_bounds_partition_size(
    spark, tmp_path, small_tasks
):
    data = CampaignData(
        spark, write_tables(tmp_path, client_cards=customers(300, age=130))
    )
    contacts_df = reconstruct_contact_history(
        data, get_validated_offers(data.offer_sheet), FIRST_RUN, AS_OF
    )
    assert max_partition_size(contacts_df, spark_partition_id()) < 2 * TASK_ROWS


def test_campaign_replay_bounds_rows_per_write_task(spark, tmp_path, small_tasks):
    skewed_rows = [
        (7, 7, days_ago(130) + timedelta(minutes=n), days_ago(130)) for n in range(100)
    ]
    rows_with_nulls = [
        (None, 1, days_ago(9), days_ago(9)),
        (1, 1, None, days_ago(9)),
        (-1, None, days_ago(9), days_ago(9)),
    ]
    client_cards = customers(300, age=130) + skewed_rows + rows_with_nulls
    source = write_tables(tmp_path, client_cards=client_cards + client_cards)
    history_df = campaign_replay(spark, source)
    assert_same_table(history_df, run_sql(get_report_sql(campaign_replay), source))
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)-", 1)
    assert max_partition_size(history_df, task_id) < 2 * TASK_ROWS


def test_send_reconciliation_bounds_rows_per_output_file(spark, tmp_path, small_tasks):
    statuses = ("sent", "sent", "failed")
    log_rows = [
        (n, n % 2000, 1, 1, days_ago(129, "09:00"), statuses[n % 3])
        for n in range(4000)
    ]
    source = write_tables(
        tmp_path, client_cards=customers(200, age=130), message_log=log_rows + log_rows
    )
    differences_df = send_reconciliation(spark, source)
    assert_same_table(
        differences_df, run_sql(get_report_sql(send_reconciliation), source)
    )
    assert max_partition_size(differences_df, input_file_name()) < 2 * TASK_ROWS


def test_snapshots_and_uplift_do_not_shuffle_exploded_rows(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = write_tables(tmp_path, client_cards=customers(3, age=100), registry=[(1,)])
    for df in (
        build_customer_snapshots(CampaignData(spark, source), AS_OF),
        offer_uplift(spark, source),
    ):
        plan = get_physical_plan(df)
        assert plan.index("Generate") < plan.index("Exchange hashpartitioning")


def test_snapshots_aggregate_records_loaded_by_each_cutoff(spark, tmp_path):
    client_cards = [
        (1, None, days_ago(95), days_ago(95)),
        (1, 10, days_ago(95), days_ago(90)),
        (1, 11, days_ago(200), days_ago(5)),
        (1, 12, days_ago(300), days_ago(0)),
    ]
    receipts = [
        (1, 10, days_ago(150), 100, days_ago(150)),
        (1, 10, days_ago(150), 999, days_ago(40)),
        (2, 10, days_ago(61), None, days_ago(61, "23:59")),
        (3, 10, days_ago(30), 20, days_ago(30)),
        (4, 11, days_ago(99), 3, days_ago(99)),
        (5, 12, days_ago(99), 4000, days_ago(99)),
    ]
    data = CampaignData(
        spark, write_tables(tmp_path, client_cards=client_cards, receipts=receipts)
    )
    snapshots_df = build_customer_snapshots(data, AS_OF).select(
        "cut", "age_days", "has_card", "visits", "spend"
    )
    assert to_sorted_rows(snapshots_df) == [
        (AS_OF - timedelta(90), 5, False, 0, 0),
        (AS_OF - timedelta(60), 35, True, 2, 100),
        (AS_OF - timedelta(30), 65, True, 2, 100),
        (AS_OF, 200, True, 4, 123),
    ]


def test_snapshots_sort_receipts_and_customers_in_bounded_partitions(
    spark, tmp_path, small_tasks
):
    receipts = [
        (n, n % 100, days_ago(50), 10, days_ago(50)) for n in range(23 * TASK_ROWS)
    ]
    source = write_tables(
        tmp_path, client_cards=customers(2000, age=100), receipts=receipts
    )
    snapshots_df = build_customer_snapshots(CampaignData(spark, source), AS_OF)
    receipt_exchanges = [
        line
        for line in get_physical_plan(snapshots_df).splitlines()
        if "partitioning(id_check" in line
    ]
    assert any("card_number" in line and ", 23)" in line for line in receipt_exchanges)
    assert max_partition_size(snapshots_df, spark_partition_id()) < 2 * TASK_ROWS
