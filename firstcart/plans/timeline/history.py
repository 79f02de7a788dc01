"""Contact history of past daily runs, reconstructed from row load timestamps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, greatest, least, lit

from firstcart.functions.aggregates import distinct_estimate, distinct_sketch
from firstcart.functions.dates import (
    arrived_before_enrollment_run,
    is_in_date_range,
    enrollment_date,
    next_run_date,
    month_start,
    week_start,
)
from firstcart.operators.customers import (
    filter_valid_signups,
    filter_by_enrollment_date,
)
from firstcart.operators.frames import repartition_by_size
from firstcart.operators.joins import lookup_join
from firstcart.operators.offers import SLOT_KEYS, get_validated_offers
from firstcart.operators.recipients import left_join_offers, explode_scheduled_steps
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, CAMPAIGN_DAYS, FIRST_RUN, ROUNDS
from firstcart.sources.tables import Source
from firstcart.storage.folders import create_scratch_folder
from firstcart.storage.stored_table import StoredTable

HISTORY_SCHEMA = (
    "run_date date, round_no int, push_id bigint, createdate timestamp_ntz, audience int, "
    "step int, offer string, run_month date"
)


def reconstruct_contact_history(
    data: CampaignData, offers: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Reconstruct the messages sent from ``first_run`` to ``last_run``, given an empty registry.

    The inputs are append-only, so three dates determine the result: when a sign-up is first
    seen, when its ID is enrolled, and when the ID is first known as a buyer. A scheduled step is
    sent if it falls between them, so any number of runs takes a single pass over the tables.
    """
    customers = (
        filter_by_enrollment_date(data.client_cards, first_run, last_run)
        .filter(arrived_before_enrollment_run())
        .groupBy("push_id")
        .agg(F.min(enrollment_date()).alias("enrolled_on"))
        .join(data.first_purchases, "push_id", "left")
    )
    signups = (
        filter_valid_signups(data.client_cards)
        .filter(
            is_in_date_range(
                "createdate", first_run - timedelta(days=CAMPAIGN_DAYS), last_run
            )
        )
        .groupBy("push_id", "createdate")
        .agg(next_run_date(F.min("loaded_at")).alias("seen_on"))
    )
    eligibility_windows = lookup_join(signups, customers, "push_id").select(
        "*",
        greatest("seen_on", "enrolled_on").alias("first_day"),
        least(date_sub(next_run_date("known_at"), 1), lit(last_run)).alias("last_day"),
    )
    return (
        explode_scheduled_steps(
            repartition_by_size(
                eligibility_windows,
                estimate_max_contacts(data),
                "push_id",
                "createdate",
            ),
            offers,
        )
        .filter("due_date BETWEEN first_day AND last_day")
        .withColumnRenamed("due_date", "run_date")
    )


def estimate_max_contacts(data: CampaignData) -> int:
    """Return an upper bound on the contact history's row count: directory rows times steps."""
    return data.directory_size * sum(len(round_.steps) for round_ in ROUNDS)


def campaign_replay(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_run: date = FIRST_RUN,
    folder: str | None = None,
) -> DataFrame:
    """Write and return the contact history, using only the rows loaded by the time of each run.

    The table is written to ``folder``, or a scratch folder by default. No registry or export is
    read or modified.
    """
    data = CampaignData(spark, source)
    offers = get_validated_offers(data.offer_sheet)
    contacts = reconstruct_contact_history(data, offers, first_run, as_of).select(
        month_start("run_date").alias("run_month"),
        "run_date",
        "push_id",
        "createdate",
        *SLOT_KEYS
    )
    folder = folder or create_scratch_folder(spark, "contacts")
    history = StoredTable(spark, folder, HISTORY_SCHEMA, partition_by=("run_month",))
    # The writer sorts each task's rows by month, including the offer text. Keep the existing
    # partitions, which have bounded row counts; a shuffle would size them by compressed bytes.
    history.replace(left_join_offers(contacts, offers))
    return history.read().drop("run_month")


def late_buyer_contacts(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Return customers sent first-order offers after buying online, due to late-arriving data."""
    data = CampaignData(spark, source)
    contacts = reconstruct_contact_history(
        data, get_validated_offers(data.offer_sheet), first_run, as_of
    )
    first_run_after_purchase = next_run_date("first_purchase_at")
    # The first predicate is implied by the second, but can be pushed down below the step explode.
    wasted_contacts = contacts.filter(
        (first_run_after_purchase <= col("last_day"))
        & (first_run_after_purchase <= col("run_date"))
    )
    return wasted_contacts.groupBy("push_id", "first_purchase_at", "known_at").agg(
        count("*").alias("wasted_contacts"), F.max("run_date").alias("last_run_date")
    )


def reach_estimate(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Return exact message counts and approximate distinct customers per week and audience.

    Subtotal and grand total rows have null grouping keys.
    """
    data = CampaignData(spark, source)
    contacts = reconstruct_contact_history(
        data, get_validated_offers(data.offer_sheet), first_run, as_of
    )
    weekly_stats = contacts.groupBy(
        week_start("run_date").alias("week_start"), "audience"
    ).agg(count("*").alias("messages"), distinct_sketch("push_id").alias("customers"))
    return weekly_stats.cube("week_start", "audience").agg(
        F.sum("messages").alias("messages"),
        distinct_estimate("customers").alias("reach"),
    )
