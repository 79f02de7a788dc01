"""Forecast new customers per day and audience to estimate day-one offer volume."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, floor, greatest, lit, pmod

from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import to_calendar_date, start_of_day
from firstcart.operators.customers import get_first_signups
from firstcart.operators.frames import (
    build_date_spine,
    explode_literals,
    fill_missing_counts,
)
from firstcart.settings import AS_OF, AUDIENCES
from firstcart.sources.tables import Source, Tables

FORECAST_DAYS = 14
HALF_LIFE_WEEKS = 8


def signup_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    days: int = FORECAST_DAYS,
    days_back: int = FORECAST_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts for ``days`` days from ``as_of`` - ``days_back``.

    The model is a linear trend of weekly totals, allocated by weekday and audience. It is fitted to
    all history loaded before the first forecast day, with weights that decay exponentially with a
    half-life of ``half_life_weeks``. Spark aggregates the history to a count per day and audience.
    """
    directory = Tables(spark, source).client_cards
    first_day = as_of - timedelta(days=days_back)
    day_offset = datediff("signup_date", lit(first_day))
    week = floor(day_offset / 7)
    weekday = pmod(day_offset, 7)
    audience_index = col("audience") - 1

    known_signups = _get_new_customers(
        directory.filter(col("loaded_at") < start_of_day(first_day))
    )
    history = (
        known_signups.filter(day_offset < 0)
        .groupBy(week, weekday, audience_index)
        .count()
        .toArrow()
    )
    weeks, weekdays, audience_indices, signup_counts = (
        column.to_numpy() for column in history.columns
    )
    counts = np.zeros((-weeks.min(initial=-1), 7, len(AUDIENCES)))
    counts[weeks, weekdays, audience_indices] = signup_counts
    weights = 2 ** (np.arange(-len(counts), 0) / half_life_weeks)

    level, slope = _fit_robust_trend(counts.sum(axis=(1, 2)), weights)
    weekday_shares, audience_shares = (
        _smoothed_shares(weights @ counts.sum(axis=axis)) for axis in (2, 1)
    )
    weekly_total = greatest(level + slope * (week + 1), lit(0.0))
    forecast = weekly_total * weekday_shares[weekday] * audience_shares[audience_index]

    grid = build_date_spine(
        spark, "signup_date", first_day, first_day + timedelta(days=days - 1)
    )
    grid = grid.withColumn("audience", explode_literals(AUDIENCES))
    actuals = (
        _get_new_customers(directory)
        .groupBy(grid.columns)
        .agg(count("*").alias("actual"))
    )
    return fill_missing_counts(grid, actuals).withColumn("forecast", forecast)


def _get_new_customers(directory: DataFrame) -> DataFrame:
    return get_first_signups(directory).select(
        to_calendar_date("createdate").alias("signup_date"), assign_audience()
    )


def _smoothed_shares(counts: np.ndarray) -> Column:
    """Return each count's share, with Laplace smoothing to avoid zeros on a short history."""
    return lit(((counts + 1) / (counts + 1).sum()).tolist())


def _fit_robust_trend(totals: np.ndarray, weights: np.ndarray) -> list[float]:
    """Return the last week's level and slope of an L1 regression, robust to promotion spikes."""
    design_matrix = np.stack(
        [np.ones(len(totals)), np.arange(1 - len(totals), 1)], axis=1
    )
    abs_residuals = np.ones(len(totals))
    for _ in range(100):
        scale = np.sqrt(weights / abs_residuals)
        coefficients, *_ = np.linalg.lstsq(
            design_matrix * scale[:, None], totals * scale, rcond=None
        )
        abs_residuals = np.maximum(np.abs(totals - design_matrix @ coefficients), 1e-3)
    return coefficients.tolist()
