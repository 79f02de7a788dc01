"""Compute when a sign-up is due for each step of a round, based on its ``createdate`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, when

from firstcart.functions.dates import (
    Day,
    calendar_days,
    to_calendar_date,
    elapsed_days,
    ceil_to_date,
    start_of_day,
)
from firstcart.settings import Round


def is_in_round_window(round_: Round, run_date: Day) -> Column:
    """Return whether the sign-up is in the round's window on ``run_date`` (bounds exclusive)."""
    after_window_start = col("createdate") > start_of_day(run_date, round_.oldest_days)
    if round_.newest_days is None:
        return after_window_start
    return after_window_start & (
        col("createdate") < start_of_day(run_date, round_.newest_days)
    )


def signup_age_days(round_: Round, run_date: Day) -> Column:
    """Return the sign-up's age in elapsed or calendar days, as configured for the round."""
    count_days = elapsed_days if round_.elapsed_age else calendar_days
    return count_days("createdate", run_date)


def step_for_age(round_: Round, age: Column) -> Column:
    """Return the step due at ``age``, or null if there is none."""
    if round_.by_period:
        step_age_pairs = zip(round_.schedule, round_.step_ages)
        next_steps = [when(age <= due_age, step) for step, due_age in step_age_pairs]
        return when(age >= round_.step_ages[0], coalesce(*next_steps))
    return when(age.isin(round_.step_ages), (age / round_.days_per_step).cast("int"))


def due_date(round_: Round, step: Column) -> Column:
    """Return the due date of ``step``, or null if the sign-up is outside the window that day."""
    base_date = (
        ceil_to_date("createdate")
        if round_.elapsed_age
        else to_calendar_date("createdate")
    )
    due_date = date_add(base_date, step * round_.days_per_step)
    return when(is_in_round_window(round_, due_date), due_date)
