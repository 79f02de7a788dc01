"""Per-customer outcomes, the base table for the conversion reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit

from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import to_calendar_date
from firstcart.operators.customers import distinct_ids, get_first_signups


def build_customer_outcomes(
    directory: DataFrame, first_purchases: DataFrame
) -> DataFrame:
    """Return one row per customer with a sign-up time.

    The columns are ``push_id``, ``audience``, the earliest ``createdate`` and its date ``signup``,
    ``first_purchase_at``, and ``delay``, the number of days from sign-up to first purchase.
    """
    customers = get_first_signups(directory).join(first_purchases, "push_id", "left")
    return customers.select(
        "push_id",
        assign_audience(),
        "createdate",
        to_calendar_date("createdate").alias("signup"),
        "first_purchase_at",
        datediff(
            to_calendar_date("first_purchase_at"), to_calendar_date("createdate")
        ).alias("delay"),
    )


def with_enrollment(customers: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``is_enrolled`` flag to ``customers``, which should have few rows per ID."""
    enrolled_df = distinct_ids(registry).withColumn("is_enrolled", lit(True))
    return customers.join(enrolled_df, "push_id", "left").fillna({"is_enrolled": False})


def is_non_buyer_on_enrollment_date() -> Column:
    """Return whether the customer had no online purchase before day one, when offers start."""
    return col("delay").isNull() | (col("delay") >= 1)


def converted_within(days: Column | int) -> Column:
    """Return whether the first online purchase was within ``days`` of sign-up. Never null."""
    return coalesce(col("delay") <= days, lit(False))
