"""Evaluate the models on held-out outcomes."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from firstcart.functions.dates import start_of_day
from firstcart.plans.analytics.spending import store_only_profile
from firstcart.plans.learning.forecast import signup_forecast
from firstcart.plans.learning.response import offer_uplift, purchase_propensity
from firstcart.plans.learning.segments import non_buyer_segments
from firstcart.sources.tables import Tables
from firstcart.statements import get_report_sql
from tests.builders import days_ago, write_tables
from tests.compare import assert_same_table, to_sorted_rows, run_sql

POPULATION_SQL = get_report_sql(purchase_propensity, "recent_non_buyers")


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Build a synthetic campaign where chain 2 has uplift for store visitors, chain 4 for the rest.

    Returns the data folder and the enrolled non-buyer IDs. Store visitors have odd IDs.
    """
    rng = random.Random(0)
    client_cards, receipts, sales, registry = [], [], [], []
    for push_id in range(30_000):
        age = rng.randrange(1, 200)
        visits = push_id % 2
        enrolled = rng.random() < 0.7
        client_cards.append(
            (push_id, push_id, days_ago(age, "12:00"), days_ago(age, "12:00"))
        )
        registry += [(push_id,)] * enrolled
        receipts += [
            (-push_id - 1, push_id, days_ago(age, "13:00"), 100, days_ago(age, "13:00"))
        ] * visits
        has_uplift = enrolled and push_id % 5 + 1 == (2 if visits else 4)
        delay = 1 + int(rng.expovariate(0.012 if has_uplift else 0.003))
        if delay < min(age, 120):
            receipts.append(
                (push_id, push_id, days_ago(age - delay), 100, days_ago(age - delay))
            )
            sales.append((push_id, 1, days_ago(age - delay)))
    tables = {"client_cards": client_cards, "receipts": receipts, "online_sales": sales}
    folder = write_tables(
        tmp_path_factory.mktemp("planted"), registry=registry, **tables
    )
    return folder, {row[0] for row in registry} - {row[0] for row in sales}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("name", ["tangled", "empty"])
def test_propensity_scores_exactly_the_recent_non_buyers(spark, request, name):
    source = request.getfixturevalue(name)
    scored_df = purchase_propensity(spark, source)
    population = run_sql(POPULATION_SQL, source)
    assert_same_table(scored_df.drop("score"), population.drop_columns("age"))
    assert all(
        0 <= score <= 1 for (score,) in to_sorted_rows(scored_df.select("score"))
    )


def test_propensity_auc_beats_signup_recency_baseline(spark, large_sample):
    scored_pdf = purchase_propensity(spark, large_sample).toArrow().to_pandas()
    population_pdf = run_sql(POPULATION_SQL, large_sample).to_pandas()
    baseline_auc = area_under_roc(-population_pdf["age"], population_pdf["bought"])
    assert area_under_roc(scored_pdf["score"], scored_pdf["bought"]) > max(
        0.62, baseline_auc
    )


def test_propensity_is_independent_of_later_loads_and_partitioning(
    spark, sample, configure
):
    scores = to_sorted_rows(purchase_propensity(spark, sample).drop("bought"))
    configure({"spark.sql.shuffle.partitions": "3"})
    tables = Tables(spark, sample)
    is_before_cutoff = col("loaded_at") < start_of_day(date(2024, 5, 1))
    tables_at_cutoff = {
        name: getattr(tables, name).where(is_before_cutoff).repartition(5)
        for name in ("client_cards", "receipts", "online_sales")
    }
    assert set(scores) <= set(
        to_sorted_rows(purchase_propensity(spark, tables_at_cutoff).drop("bought"))
    )


def test_propensity_identifies_high_conversion_audiences(spark, planted):
    scored_pdf = purchase_propensity(spark, planted[0]).toArrow().to_pandas()
    means = scored_pdf.groupby(scored_pdf["push_id"] % 5 + 1)[
        ["score", "bought"]
    ].mean()
    assert set(means["score"].nlargest(2).index) == {2, 4}
    assert list(means["score"]) == pytest.approx(list(means["bought"]), abs=0.02)


def test_uplift_recommends_effective_chain_per_customer_type(spark, planted):
    source, non_buyer_ids = planted
    uplift_pdf = offer_uplift(spark, source).toArrow().to_pandas()
    assert uplift_pdf["push_id"].value_counts().to_dict() == dict.fromkeys(
        non_buyer_ids, 5
    )
    assert (uplift_pdf.query("offers_left == 0")["uplift"] == 0).all()
    assert uplift_pdf.groupby("push_id")["recommended"].sum().max() == 1
    early_stage_pdf = uplift_pdf.query("offers_left >= 12")
    is_effective = early_stage_pdf["chain"] == np.where(
        early_stage_pdf["push_id"] % 2, 2, 4
    )
    assert (early_stage_pdf["recommended"] == is_effective).all()
    assert early_stage_pdf["uplift"][is_effective].mean() == pytest.approx(
        np.exp(-0.09) - np.exp(-0.36), abs=0.05
    )
    assert early_stage_pdf["uplift"][~is_effective].abs().mean() < 0.03


def test_uplift_remaining_offer_counts_match_sql(spark, tangled):
    assigned_chain_df = offer_uplift(spark, tangled).where(
        "chain = audience AND offers_left > 0"
    )
    expected = run_sql(get_report_sql(offer_uplift, "own_offers_left"), tangled)
    assert_same_table(assigned_chain_df.select("push_id", "offers_left"), expected)


@pytest.mark.parametrize("name", ["tangled", "sample"])
def test_segments_are_compact_and_deterministic(spark, request, configure, name):
    source = request.getfixturevalue(name)
    segments_df = non_buyer_segments(spark, source)
    profile_sql = (
        f"SELECT * EXCLUDE spend_fifth FROM ({get_report_sql(store_only_profile)})"
    )
    expected = run_sql(f"{profile_sql} WHERE recency_days IS NOT NULL", source)
    assert_same_table(segments_df.drop("segment"), expected)

    segments_pdf = segments_df.toArrow().to_pandas()
    features = np.log1p(
        segments_pdf[["spend", "visits", "recency_days"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf["segment"]).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        segments_pdf.index, segments_pdf["segment"] - 1
    ]
    assert list(centroids.sort_values("spend").index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * (features**2).to_numpy().sum()

    configure({"spark.sql.shuffle.partitions": "7"})
    assert to_sorted_rows(non_buyer_segments(spark, source)) == to_sorted_rows(
        segments_df
    )


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_share_a_segment(spark, tmp_path, customers):
    client_cards = [
        (push_id, 1, days_ago(9), days_ago(9)) for push_id in range(customers)
    ]
    source = write_tables(
        tmp_path,
        client_cards=client_cards,
        receipts=[(1, 1, days_ago(-2), -5, days_ago(0))],
    )
    assert (
        to_sorted_rows(non_buyer_segments(spark, source).select("segment"))
        == [(1,)] * customers
    )


@pytest.mark.parametrize(("name", "limit"), [("sample", 1.25), ("large_sample", 0.8)])
def test_forecast_error_is_bounded_relative_to_recent_mean_baseline(
    spark, request, name, limit
):
    source = request.getfixturevalue(name)
    counts = run_sql(get_report_sql(signup_forecast, "new_customers_per_day"), source)
    actuals = {
        (day, audience): count for day, audience, count in to_sorted_rows(counts)
    }
    baseline_dates = [date(2024, 4, 20) + timedelta(days=n) for n in range(28)]

    rows = to_sorted_rows(signup_forecast(spark, source))
    forecast_keys = [
        (date(2024, 5, day), audience)
        for day in range(18, 32)
        for audience in range(1, 6)
    ]
    assert [row[:3] for row in rows] == [
        (*key, actuals.get(key, 0)) for key in forecast_keys
    ]
    baseline = {
        a: np.mean([actuals.get((day, a), 0) for day in baseline_dates])
        for a in range(1, 6)
    }
    error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert error <= limit * sum(
        abs(actual - baseline[audience]) for _, audience, actual, _ in rows
    )


@pytest.mark.parametrize("name", ["tangled", "empty"])
def test_forecast_ignores_later_loads_and_duplicates(spark, request, name):
    client_cards_df = Tables(spark, request.getfixturevalue(name)).client_cards
    before_cutoff_df = client_cards_df.where(
        col("loaded_at") < start_of_day(date(2024, 5, 18))
    )
    full_forecast, cutoff_forecast = (
        to_sorted_rows(signup_forecast(spark, {"client_cards": df}).drop("actual"))
        for df in (client_cards_df, before_cutoff_df.unionAll(before_cutoff_df))
    )
    assert full_forecast == cutoff_forecast
    assert all(0 <= forecast < np.inf for *_, forecast in full_forecast)


def test_forecast_fits_trend_and_weekly_seasonality_but_ignores_promotion(
    spark, tmp_path
):
    # Synthetic sign-ups: weekly growth, double volume on Saturdays, and a one-week promotion.
    signup_times = [
        days_ago(age)
        for age in range(1, 71)
        for _ in range(5 * (20 - (age - 1) // 7) * (2 if age % 7 == 0 else 1))
        for _ in range(3 if 22 <= age <= 28 else 1)
    ]
    client_cards = [
        (push_id, None, day, day) for push_id, day in enumerate(signup_times)
    ]
    rows = to_sorted_rows(
        signup_forecast(spark, write_tables(tmp_path, client_cards=client_cards))
    )
    assert [row[3] for row in rows] == pytest.approx([row[2] for row in rows], rel=0.01)
