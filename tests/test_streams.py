"""Check that streaming jobs match batch results for any delivery pattern and across restarts."""

from contextlib import closing
from datetime import timedelta
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from firstcart.operators.frames import split_by_time
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF
from firstcart.sources.registry import Registry
from firstcart.statements import get_report_sql
from firstcart.storage import folders
from firstcart.streaming import matching, offers, purchases, reachability, signups
from firstcart.streaming.feeds import Inbox
from tests.builders import (
    days_ago,
    build_offer_version_rows,
    build_worksheet,
    write_tables,
)
from tests.compare import assert_same_table, to_sorted_rows, run_sql


def enrollment(spark, tables, folder):
    registry = Registry.starting_from(tables.registry, folder / "registry")
    return signups.Enrollment(folder, registry, lambda: tables.buyers, AS_OF)


def first_round(spark, tables, folder):
    id_loaders = (lambda: tables.registry), (lambda: tables.buyers)
    return signups.FirstRoundOffers(folder, *id_loaders, tables.offer_sheet, AS_OF)


def live_buyers(spark, tables, folder):
    return purchases.BuyerTableUpdater(folder, tables.client_cards, tables.receipts)


def make_job_factory(job_class):
    return lambda spark, tables, folder: job_class(spark, folder)


# Each job's factory, its input feeds, and the report whose SQL gives the expected result.
JOBS = {
    "enrollment": (enrollment, ["client_cards"], signups.enroll_stream),
    "first_round": (first_round, ["client_cards"], signups.round_one_stream),
    "signup_counts": (
        make_job_factory(signups.SignupCounts),
        ["client_cards"],
        signups.signup_counts_stream,
    ),
    "buyers": (live_buyers, ["online_sales"], purchases.buyers_stream),
    "receipts": (
        make_job_factory(purchases.ReceiptIngest),
        ["receipts"],
        purchases.receipts_ingest_stream,
    ),
    "offers": (
        make_job_factory(offers.OfferPublisher),
        ["offer_versions"],
        offers.offers_stream,
    ),
    "matches": (
        make_job_factory(matching.PurchaseMatches),
        ["receipts", "online_sales"],
        matching.purchase_match_stream,
    ),
    "unreachable": (
        make_job_factory(reachability.UnreachableIds),
        ["message_log"],
        reachability.unreachable_ids_stream,
    ),
}


def select_random_third(df, bucket):
    """Return one of three hash buckets of ``df``, keeping each worksheet version together."""
    hash_cols = ["path", "saved_at"] if "saved_at" in df.columns else df.columns
    return df.filter(pmod(F.hash(*hash_cols), 3) == bucket)


@pytest.mark.parametrize(("build", "feeds", "report"), JOBS.values(), ids=JOBS)
def test_stream_matches_batch_with_out_of_order_delivery_and_restarts(
    spark, tangled, tmp_path, monkeypatch, build, feeds, report
):
    commit_fn_name = "move_file" if build is enrollment else "create_marker"
    commit = getattr(folders, commit_fn_name)

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        commit(*args)
        raise InterruptedError

    tables = CampaignData(spark, tangled)
    landing_zone = Inbox(spark, tmp_path / "inbox")
    job = build(spark, tables, tmp_path / "job")
    deliveries = [([0], fail_before_commit), ([1], fail_after_commit), ([2, 0], None)]
    for buckets, failing_commit in deliveries:
        for feed, bucket in product(feeds, buckets):
            landing_zone.deliver(
                feed, select_random_third(getattr(tables, feed), bucket)
            )
        if failing_commit:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(folders, commit_fn_name, failing_commit)
                job.start(landing_zone).awaitTermination()
        job.start(landing_zone).awaitTermination()

    expected = run_sql(get_report_sql(report), tangled)
    assert_same_table(job.result(), expected.select(job.result().columns))


def test_null_key_duplicate_and_empty_sales_batches_are_read_once(
    spark, tangled, tmp_path
):
    tables = CampaignData(spark, tangled)
    landing_zone = Inbox(spark, tmp_path / "inbox")
    job = live_buyers(spark, tables, tmp_path / "job")
    sales_df = tables.online_sales
    null_key_df = sales_df.withColumn("id_check", lit(None).cast("bigint"))
    for batch_df in (null_key_df, sales_df.union(sales_df), sales_df.limit(0)):
        landing_zone.deliver("online_sales", batch_df)
        query = job.start(landing_zone)
        query.awaitTermination()
        assert [progress.numInputRows for progress in query.recentProgress] == [
            batch_df.count()
        ]
    assert_same_table(
        job.result(), run_sql(get_report_sql(purchases.buyers_stream), tangled)
    )


@pytest.mark.parametrize(
    ("every", "max_batch_bytes", "copies"),
    [(None, None, 0), ("1 second", None, 1), (None, 1, 1)],
)
def test_receipts_are_sorted_only_for_multi_batch_runs(
    spark, tangled, tmp_path, monkeypatch, every, max_batch_bytes, copies
):
    def materialize_spy(df, purpose):
        purposes.append(purpose)
        return folders.materialize(df, purpose)

    purposes = []
    monkeypatch.setattr(purchases, "materialize", materialize_spy)
    tables = CampaignData(spark, tangled)
    landing_zone = Inbox(spark, tmp_path / "inbox", max_batch_bytes)
    job = live_buyers(spark, tables, tmp_path / "job")
    landing_zone.deliver("online_sales", tables.online_sales)
    for _ in range(2):
        query = job.start(landing_zone, every)
        query.processAllAvailable()
        query.stop()
    assert purposes.count("receipts") == copies
    assert_same_table(
        job.result(), run_sql(get_report_sql(purchases.buyers_stream), tangled)
    )


@pytest.mark.parametrize("leader", ["receipts", "online_sales"])
def test_matches_are_complete_when_either_feed_lags(spark, tangled, tmp_path, leader):
    tables = CampaignData(spark, tangled)
    landing_zone = Inbox(spark, tmp_path / "inbox")
    job = matching.PurchaseMatches(spark, tmp_path / "job")
    cutoff_days = {
        "receipts": (200, 120, 61),
        "online_sales": (200, 120, 61),
        leader: (60, 2, 1),
    }
    batches_by_feed = {
        name: split_by_time(
            getattr(tables, name), "loaded_at", [days_ago(n).date() for n in days]
        )
        for name, days in cutoff_days.items()
    }
    for delivery in zip(*batches_by_feed.values()):
        for name, batch_df in zip(batches_by_feed, delivery):
            landing_zone.deliver(name, batch_df)
        job.start(landing_zone).awaitTermination()

    assert_same_table(
        job.result(), run_sql(get_report_sql(matching.purchase_match_stream), tangled)
    )


def test_match_time_bound_is_exact_across_dst_transition(spark, tmp_path):
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    gaps = [week, -week, week + microsecond, -week - microsecond]
    cases = list(
        enumerate((days_ago(days), gap) for days in (80, 86, 206, 212) for gap in gaps)
    )
    source = write_tables(
        tmp_path,
        receipts=[
            (receipt_id, None, None, None, time) for receipt_id, (time, _) in cases
        ],
        online_sales=[(receipt_id, 1, time + gap) for receipt_id, (time, gap) in cases],
    )
    expected = [
        (receipt_id, None, time)
        for receipt_id, (time, gap) in cases
        if abs(gap) == week
    ]
    assert to_sorted_rows(matching.purchase_match_stream(spark, source)) == expected


def test_pending_signup_is_emitted_when_its_id_is_enrolled(spark, tmp_path):
    client_cards = [
        (1, 1, days_ago(6), days_ago(6)),
        (1, 2, days_ago(1), days_ago(0)),
        (2, 3, days_ago(6), days_ago(6)),
    ]
    tables = CampaignData(
        spark, write_tables(tmp_path / "data", client_cards=client_cards)
    )
    job = first_round(spark, tables, tmp_path / "job")
    landing_zone = Inbox(spark, tmp_path / "inbox")
    results = []
    for batch_df in split_by_time(tables.client_cards, "loaded_at", [AS_OF]):
        landing_zone.deliver("client_cards", batch_df)
        job.start(landing_zone).awaitTermination()
        results.append(to_sorted_rows(job.result().select("push_id", "step")))
    assert results == [[], [(1, 1), (1, 6)]]
    assert list((tmp_path / "job" / "recipients").glob("*/step=6/audience=2/*.parquet"))


def test_buyer_cache_picks_up_new_buyers_after_ttl(spark, tmp_path):
    now = days_ago(0)
    tables = {"client_cards": [(1, 1, now, now)], "receipts": [(10, 1, now, None, now)]}
    source = write_tables(tmp_path, **tables)
    long_ttl_cache, zero_ttl_cache = (
        signups.BuyerCache(spark, source, timedelta(hours=n)) for n in (1, 0)
    )
    with closing(long_ttl_cache), closing(zero_ttl_cache):
        assert (
            to_sorted_rows(long_ttl_cache()) == to_sorted_rows(zero_ttl_cache()) == []
        )
        write_tables(tmp_path, online_sales=[(10, 1, now)], **tables)
        assert (to_sorted_rows(long_ttl_cache()), to_sorted_rows(zero_ttl_cache())) == (
            [],
            [(1,)],
        )


def test_late_success_clears_only_failures_up_to_its_event_time(spark, tmp_path):
    job = reachability.UnreachableIds(spark, tmp_path / "job", min_days=2)
    landing_zone = Inbox(spark, tmp_path / "inbox")
    failures = [
        (time, "failed")
        for time in (days_ago(9), days_ago(7), days_ago(7, "09:00"), days_ago(5))
    ]
    results = []
    for batch_id, batch in enumerate(
        [failures, [(days_ago(7), "sent")], [(days_ago(6), "sent")]]
    ):
        log_rows = [
            (10 * batch_id + n, 1, None, None, *attempt)
            for n, attempt in enumerate(batch)
        ]
        source = write_tables(tmp_path / str(batch_id), message_log=log_rows)
        landing_zone.deliver("message_log", CampaignData(spark, source).message_log)
        job.start(landing_zone).awaitTermination()
        results.append(to_sorted_rows(job.result()))
    assert results == [
        [(1, None, days_ago(9), 3)],
        [(1, days_ago(7), days_ago(7, "09:00"), 2)],
        [],
    ]


def test_null_key_receipts_are_quarantined_per_batch(spark, tangled, tmp_path):
    receipts_df = CampaignData(spark, tangled).receipts
    landing_zone = Inbox(spark, tmp_path / "inbox", max_batch_bytes=1)
    landing_zone.deliver("receipts", receipts_df.repartition(3))
    job = purchases.ReceiptIngest(spark, tmp_path / "job")
    job.start(landing_zone).awaitTermination()
    assert len(job.quarantine.commits()) == 3
    assert to_sorted_rows(job.quarantine.read()) == to_sorted_rows(
        receipts_df.filter("id_check IS NULL")
    )


def test_invalid_sheet_version_is_quarantined_and_latest_valid_is_kept(spark, tmp_path):
    duplicate_step_sheet = build_worksheet()
    duplicate_step_sheet[3].append("6 день")
    versions = build_offer_version_rows(
        "a", days_ago(3), build_worksheet()
    ) + build_offer_version_rows("a", days_ago(2), duplicate_step_sheet)
    versions += build_offer_version_rows("a", days_ago(1), {1: []})
    landing_zone = Inbox(spark, tmp_path / "inbox")
    source = write_tables(tmp_path / "data", offer_versions=versions)
    landing_zone.deliver("offer_versions", CampaignData(spark, source).offer_versions)
    job = offers.OfferPublisher(spark, tmp_path / "job")
    job.start(landing_zone).awaitTermination()
    assert to_sorted_rows(job.result().groupBy("saved_at").count()) == [
        (days_ago(3), 155)
    ]
    assert to_sorted_rows(job.quarantine.read()) == [
        ("a", days_ago(2), "repeated_step"),
        ("a", days_ago(1), "missing_step"),
    ]


def test_starting_job_preserves_session_config(spark, empty):
    original_conf = spark.conf.getAll
    signups.signup_counts_stream(spark, empty)
    assert spark.conf.getAll == original_conf
