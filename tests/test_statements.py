"""Check that every report with a reference SQL query matches that query's result exactly."""

import re

import pytest

from firstcart.catalog import REPORTS
from firstcart.statements import get_report_sql
from tests.compare import assert_same_table, get_physical_plan, run_sql

REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if get_report_sql(report)]

# Reports that a null buyer ID empties or changes, plus related reports that must be unaffected.
NULL_BUYER_CASES = [
    "round_one",
    "round_two",
    "enroll_cohort",
    "anti_join_buyers",
    "distinct_buyers",
    "join_purchases",
    "eligibility_funnel",
    "exclusion_reasons",
    "list_manifest",
    "source_quality",
    "enrollment_gaps",
    "send_forecast",
    "offer_plan_impact",
    "campaign_replay",
    "round_one_stream",
    "buyers_incremental",
]

# Reports that must return fixed rows on empty input, or have steps that could fail on it.
EMPTY_CASES = [
    "round_one_first_run",
    "round_one_restart",
    "join_client_receipts",
    "heavy_cards",
    "import_registry_files",
    "sync_trial_directory",
    "eligibility_funnel",
    "list_manifest",
    "enrollment_gaps",
    "source_quality",
    "campaign_replay",
    "audience_lift",
    "conversion_survival",
    "audience_revenue",
    "store_only_profile",
    "identity_clusters",
    "buyer_distance",
    "offers_stream",
    "offer_response",
    "unreachable_ids_stream",
]


def assert_report_matches_sql(spark, name, folder):
    report = REPORTS[name]
    expected = run_sql(get_report_sql(report), folder)
    actual_df = report(spark, folder)
    assert_same_table(actual_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(actual_df)
    )
    return expected.num_rows


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_case_tables(spark, tangled, name):
    assert assert_report_matches_sql(spark, name, tangled) > 0


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_sample_tables(spark, small_sample, name):
    assert_report_matches_sql(spark, name, small_sample)


@pytest.mark.parametrize("name", NULL_BUYER_CASES)
def test_report_matches_sql_with_null_buyer(spark, null_buyer, name):
    assert_report_matches_sql(spark, name, null_buyer)


@pytest.mark.parametrize("name", EMPTY_CASES)
def test_report_matches_sql_on_empty_tables(spark, empty, name):
    assert_report_matches_sql(spark, name, empty)
