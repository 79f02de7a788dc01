"""Stages that filter sign-ups and assign them to schedule steps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firstcart.functions.audiences import assign_audience
from firstcart.functions.cells import format_step_label
from firstcart.functions.dates import to_calendar_date, next_run_date, start_of_day
from firstcart.functions.schedule import (
    signup_age_days,
    is_in_round_window,
    step_for_age,
)
from firstcart.operators.customers import (
    filter_by_enrollment_date,
    distinct_ids,
    get_distinct_signups,
)
from firstcart.settings import AS_OF, ROUND_ONE, ROUND_ONE_BY_PERIOD, ROUND_TWO, Round
from firstcart.sources.tables import Source, Tables


def _read_directory(spark: SparkSession, source: Source) -> DataFrame:
    return Tables(spark, source).client_cards.select(
        "push_id", "card_number", "createdate"
    )


def filter_recent_signups(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Filter the directory to the first round's window, which has no upper bound."""
    return _read_directory(spark, source).filter(is_in_round_window(ROUND_ONE, as_of))


def filter_signup_band(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Filter the directory to the second round's window."""
    return _read_directory(spark, source).filter(is_in_round_window(ROUND_TWO, as_of))


def filter_not_today(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Drop directory rows with a null sign-up date, and today's, which are not yet eligible."""
    return _read_directory(spark, source).filter(signup_age_days(ROUND_ONE, as_of) != 0)


def select_day_one(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the IDs that signed up yesterday, which today's run may enroll."""
    return distinct_ids(
        filter_by_enrollment_date(_read_directory(spark, source), as_of)
    )


def dedup_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the directory to one row per ID and sign-up time, regardless of card."""
    return get_distinct_signups(_read_directory(spark, source))


def window_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each directory row with its first run after loading and that run's window start."""
    run_date = next_run_date("loaded_at")
    return Tables(spark, source).client_cards.select(
        "push_id",
        "createdate",
        run_date.alias("run_date"),
        start_of_day(run_date, ROUND_ONE.oldest_days).alias("cutoff"),
    )


def signup_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sign-up with its calendar date."""
    return dedup_candidates(spark, source).withColumn(
        "signup_date", to_calendar_date("createdate")
    )


def audience_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Assign an audience to each distinct ID in the directory."""
    return distinct_ids(_read_directory(spark, source)).select(
        "push_id", assign_audience()
    )


def age_calendar_days(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each sign-up with its first-round age, in calendar days."""
    return _get_candidates_with_age(spark, source, ROUND_ONE, as_of)


def age_elapsed_days(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each sign-up with its second-round age, in elapsed days.

    This is one less than the age in calendar days, unless the sign-up was at midnight.
    """
    return _get_candidates_with_age(spark, source, ROUND_TWO, as_of)


def step_exact(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return each sign-up with its age and first-round step, which is null between steps."""
    return _get_candidates_with_step(spark, source, ROUND_ONE, as_of)


def step_half_rate(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each sign-up with its age and second-round step.

    The step is null unless half the age is 3, 6, ... or 60.
    """
    return _get_candidates_with_step(spark, source, ROUND_TWO, as_of)


def step_period(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return each sign-up with its age and the first-round step ending its current 3-day period."""
    return _get_candidates_with_step(spark, source, ROUND_ONE_BY_PERIOD, as_of)


def step_label(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return each sign-up with its first-round step and that step's worksheet column label."""
    return step_exact(spark, source, as_of).withColumn(
        "step_label", format_step_label(col("step"))
    )


def _get_candidates_with_age(
    spark: SparkSession, source: Source, round_: Round, as_of: date
) -> DataFrame:
    return dedup_candidates(spark, source).withColumn(
        "age_days", signup_age_days(round_, as_of)
    )


def _get_candidates_with_step(
    spark: SparkSession, source: Source, round_: Round, as_of: date
) -> DataFrame:
    step = step_for_age(round_, col("age_days"))
    return _get_candidates_with_age(spark, source, round_, as_of).withColumn(
        "step", step
    )
