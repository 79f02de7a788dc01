"""Tests that approximate reports match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from firstcart.plans.analytics.experiment import holdout_split
from firstcart.plans.analytics.spending import active_customers_estimate
from firstcart.plans.analytics.timing import purchase_delay_quantiles
from firstcart.plans.monitoring.inputs import load_lag_quantiles
from firstcart.plans.purchases.screening import (
    buyer_screen,
    write_buyer_bloom_filter,
    screen,
)
from firstcart.plans.timeline.history import reach_estimate
from firstcart.statements import get_report_sql
from tests.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["tangled", "empty", "large_sample"])
def source(request):
    return request.getfixturevalue(request.param)


def compute_exact_rows(report, query_name, source):
    return to_sorted_rows(run_sql(get_report_sql(report, query_name), source))


def assert_near(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def assert_percentiles(report_df, exact_rows, percentiles, tolerance):
    groups = defaultdict(list)
    for *group, value in exact_rows:
        groups[tuple(group)].append(value)
    rows = to_sorted_rows(report_df)
    assert [row[:-2] for row in rows] == [
        (*group, pct) for group in groups for pct in percentiles
    ]
    for *group, pct, count, value in rows:
        sorted_values = groups[tuple(group)]
        num_below = bisect_left(sorted_values, value)
        num_at_or_below = bisect_right(sorted_values, value)
        assert count == len(sorted_values)
        assert num_below < num_at_or_below
        assert num_below <= count * (pct + tolerance) / 100
        assert num_at_or_below >= count * (pct - tolerance) / 100


def test_reach_estimate_is_within_tolerance(spark, source):
    exact_rows = compute_exact_rows(reach_estimate, "exact_reach", source)
    estimated_rows = to_sorted_rows(reach_estimate(spark, source))
    assert [row[:3] for row in estimated_rows] == [row[:3] for row in exact_rows]
    for estimated, exact in zip(estimated_rows, exact_rows):
        assert_near(estimated[3], exact[3])


def test_active_customers_estimate_is_within_tolerance(spark, source):
    exact_rows = compute_exact_rows(
        active_customers_estimate, "exact_active_customers", source
    )
    estimated_rows = to_sorted_rows(active_customers_estimate(spark, source))
    for estimated, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimated[0] == exact[0]
        assert_near(estimated[1], exact[1])
        assert_near(estimated[2], exact[2])


def test_purchase_delay_quantiles_are_within_tolerance(spark, source):
    delays = compute_exact_rows(purchase_delay_quantiles, "purchase_delays", source)
    assert_percentiles(
        purchase_delay_quantiles(spark, source), delays, (10, 25, 50, 75, 90), 1
    )


def test_load_lag_quantiles_are_within_tolerance(spark, source):
    lags = compute_exact_rows(load_lag_quantiles, "load_lags", source)
    assert_percentiles(load_lag_quantiles(spark, source), lags, (50, 90, 95, 99), 0.2)


def test_buyer_screen_has_no_false_negatives_and_few_false_positives(spark, source):
    is_buyer_by_id = dict(compute_exact_rows(buyer_screen, "exact_buyer_flags", source))
    flags = to_sorted_rows(buyer_screen(spark, source))
    assert [push_id for push_id, _ in flags] == list(is_buyer_by_id)
    assert all(flag for push_id, flag in flags if is_buyer_by_id[push_id])
    non_buyer_flags = [flag for push_id, flag in flags if not is_buyer_by_id[push_id]]
    assert sum(non_buyer_flags) <= 0.02 * len(non_buyer_flags) + 10


@pytest.mark.parametrize("buyers", [0, 1, 300, 200_000])
def test_buyer_bloom_filter_meets_size_and_error_bounds(spark, tmp_path, buyers):
    folder = tmp_path / "summary"
    write_buyer_bloom_filter(spark.range(buyers).toDF("push_id"), folder)
    assert sum(file.stat().st_size for file in folder.iterdir()) <= 2 * buyers + 4096
    flagged_df = screen(spark.range(buyers + 50_000).toDF("push_id"), folder).filter(
        "maybe_buyer"
    )
    assert flagged_df.filter(col("push_id") < buyers).count() == buyers
    assert flagged_df.count() < buyers + 500


def test_holdout_is_about_ten_percent_of_each_segment(spark, source):
    rows = to_sorted_rows(holdout_split(spark, source))
    assert [row[:2] for row in rows] == compute_exact_rows(
        holdout_split, "enrolled_audiences", source
    )
    segments = defaultdict(list)
    for index, (push_id, audience, is_holdout) in enumerate(rows):
        half = 2 * index // len(rows)
        for segment in (
            ("audience", audience),
            ("digit", abs(push_id) % 10),
            ("half", half),
        ):
            segments[segment].append(is_holdout)
    for flags in segments.values():
        assert abs(sum(flags) - len(flags) / 10) <= 1.5 * math.sqrt(len(flags)) + 1


def test_holdout_depends_only_on_id_and_salt(spark):
    def get_holdout_rows(size, **options):
        split_df = holdout_split(
            spark, {"registry": spark.range(size).toDF("push_id")}, **options
        )
        return to_sorted_rows(split_df.filter("holdout AND push_id < 500"))

    assert (
        get_holdout_rows(500)
        == get_holdout_rows(2000)
        != get_holdout_rows(500, salt="another")
    )
