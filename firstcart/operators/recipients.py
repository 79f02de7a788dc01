"""Who is due which offer: on one day, or over the whole life of a sign-up."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
)

from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import to_calendar_date, is_midnight
from firstcart.functions.schedule import (
    signup_age_days,
    due_date,
    is_in_round_window,
    step_for_age,
)
from firstcart.operators.customers import get_distinct_signups, get_customer_status
from firstcart.operators.frames import explode_literals
from firstcart.operators.joins import lookup_join
from firstcart.operators.offers import SLOT_KEYS
from firstcart.settings import ROUNDS, Round


def get_signups_in_window(
    directory: DataFrame, as_of: date, rounds: Sequence[Round]
) -> DataFrame:
    """One row per sign-up and round whose window holds it on ``as_of``.

    The columns are ``push_id``, ``createdate``, ``audience``, ``round_no``, ``age_days`` and
    ``step``, which is null between steps.
    """
    return _assign_rounds_and_steps(directory, as_of, rounds, only_on_step=False)


def get_due_signups(
    directory: DataFrame, as_of: date, rounds: Sequence[Round]
) -> DataFrame:
    """The ``window_signups`` that are on a step. The others are dropped before any shuffle."""
    return _assign_rounds_and_steps(directory, as_of, rounds, only_on_step=True)


def _assign_rounds_and_steps(
    directory: DataFrame, as_of: date, rounds: Sequence[Round], only_on_step: bool
) -> DataFrame:
    conditions, places = [], []
    for round_ in rounds:
        age = signup_age_days(round_, as_of)
        step = step_for_age(round_, age)
        inside = is_in_round_window(round_, as_of)
        conditions.append(inside & step.isNotNull() if only_on_step else inside)
        place = [
            lit(round_.number).alias("round_no"),
            age.alias("age_days"),
            step.alias("step"),
        ]
        places.append(struct(*place, conditions[-1].alias("applies")))
    chosen = get_distinct_signups(directory.filter(reduce(or_, conditions)))
    placed = chosen.select("*", assign_audience(), inline(array(*places)))
    return placed.filter("applies").drop("applies")


def filter_enrolled_non_buyers(
    rows: DataFrame,
    directory: DataFrame,
    buyers: DataFrame,
    registry: DataFrame,
    as_of: date,
) -> DataFrame:
    """The ``rows`` of non-buyers who are enrolled once the run of ``as_of`` has added its IDs."""
    eligible = get_customer_status(directory, buyers, registry, as_of).filter(
        "is_enrolled AND NOT is_buyer"
    )
    return lookup_join(rows, eligible, "push_id", "left_semi")


def left_join_offers(rows: DataFrame, offers: DataFrame) -> DataFrame:
    """``rows`` with their ``offer`` from ``live_offers``: null between steps or for a blank."""
    return rows.join(broadcast(offers), list(SLOT_KEYS), "left")


def inner_join_offers(rows: DataFrame, offers: DataFrame) -> DataFrame:
    """The ``rows`` that have an offer, with it."""
    return left_join_offers(rows, offers).filter("offer IS NOT NULL")


def build_step_schedule(
    offers: DataFrame, rounds: Sequence[Round] = ROUNDS
) -> DataFrame:
    """Each slot that has an offer, with the ``days_after`` a sign-up's date on which it is due.

    That depends only on whether the sign-up ``is_at_midnight``, so the rounds' rules are applied to
    one sign-up of each kind.
    """
    round_no, step = col("round_no"), col("step")
    example = expr("make_timestamp_ntz(2000, 1, 1, if(is_at_midnight, 0, 12), 0, 0)")
    due = coalesce(*[when(round_no == r.number, due_date(r, step)) for r in rounds])
    return (
        offers.filter("offer IS NOT NULL")
        .withColumn("is_at_midnight", explode_literals([True, False]))
        .withColumn("createdate", example)
        .select(
            *SLOT_KEYS,
            "is_at_midnight",
            datediff(due, to_calendar_date("createdate")).alias("days_after")
        )
        .filter("days_after IS NOT NULL")
    )


def explode_scheduled_steps(rows: DataFrame, offers: DataFrame) -> DataFrame:
    """Each sign-up in ``rows`` once per step with an offer that it reaches, with the ``due_date``.

    The offers' texts are left out, so that they needn't travel through later shuffles;
    ``attach_offers`` adds them.
    """
    return (
        rows.withColumn("audience", assign_audience())
        .withColumn("is_at_midnight", is_midnight("createdate"))
        .withColumn("signup", to_calendar_date("createdate"))
        .join(broadcast(build_step_schedule(offers)), ["audience", "is_at_midnight"])
        .withColumn("due_date", date_add("signup", "days_after"))
    )
