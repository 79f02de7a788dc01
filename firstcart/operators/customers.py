"""Views of the customer directory, and each customer's buyer and enrollment status."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from firstcart.functions.dates import is_in_date_range
from firstcart.operators.frames import union_by_name


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``push_id``."""
    return df.filter(col("push_id").isNotNull())


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``push_id`` values."""
    return drop_null_ids(df).select("push_id").distinct()


def filter_valid_signups(directory: DataFrame) -> DataFrame:
    """Keep rows with an ID and a sign-up time. Dates are cast to timestamps at midnight."""
    valid_df = directory.filter("push_id IS NOT NULL AND createdate IS NOT NULL")
    return valid_df.withColumn("createdate", col("createdate").cast("timestamp_ntz"))


def get_distinct_signups(directory: DataFrame) -> DataFrame:
    """Return the distinct ``push_id`` and ``createdate`` pairs.

    Different times on the same day count as separate sign-ups.
    """
    return filter_valid_signups(directory).select("push_id", "createdate").distinct()


def get_first_signups(directory: DataFrame) -> DataFrame:
    """Return the earliest ``createdate`` for each customer that has one."""
    return (
        filter_valid_signups(directory)
        .groupBy("push_id")
        .agg(F.min("createdate").alias("createdate"))
    )


def filter_linked_cards(directory: DataFrame) -> DataFrame:
    """Keep rows that have both a ``push_id`` and a ``card_number``."""
    return directory.filter("push_id IS NOT NULL AND card_number IS NOT NULL")


def get_customer_cards(directory: DataFrame) -> DataFrame:
    """Return the distinct non-null ``push_id`` and ``card_number`` pairs."""
    return filter_linked_cards(directory).select("push_id", "card_number").distinct()


def get_customer_cards_with_first_seen(directory: DataFrame) -> DataFrame:
    """Return each customer-card pair with its earliest load time as ``card_seen_at``."""
    grouped = filter_linked_cards(directory).groupBy("push_id", "card_number")
    return grouped.agg(F.min("loaded_at").alias("card_seen_at"))


def filter_by_enrollment_date(
    directory: DataFrame, first_run: date, last_run: date | None = None
) -> DataFrame:
    """Keep sign-ups from the day before ``first_run``, or the day before any run up to ``last_run``."""
    one_day = timedelta(days=1)
    in_signup_range = is_in_date_range(
        "createdate", first_run - one_day, (last_run or first_run) - one_day
    )
    return filter_valid_signups(directory).filter(in_signup_range)


def build_membership_flags(**id_dfs: DataFrame) -> DataFrame:
    """Return one row per non-null ``push_id`` in any input, with a flag named after each keyword."""
    tagged_dfs = [
        df.select("push_id", lit(i).alias("list"))
        for i, df in enumerate(id_dfs.values())
    ]
    flags = [bool_or(col("list") == i).alias(name) for i, name in enumerate(id_dfs)]
    return drop_null_ids(union_by_name(*tagged_dfs)).groupBy("push_id").agg(*flags)


def get_customer_status(
    directory: DataFrame, buyers: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Return the ``is_buyer`` and ``is_enrolled`` flags for each ID.

    ``is_enrolled`` includes the enrollment run of ``as_of`` and is only meaningful for non-buyers.
    IDs for which both flags are false are omitted.
    """
    enrolled_df = union_by_name(
        registry.select("push_id"),
        filter_by_enrollment_date(directory, as_of).select("push_id"),
    )
    return build_membership_flags(is_buyer=buyers, is_enrolled=enrolled_df)
