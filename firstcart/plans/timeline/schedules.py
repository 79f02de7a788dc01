"""Reports on each customer's offer schedule."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    lag,
    least,
    min_by,
    struct,
    unix_date,
)

from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import to_calendar_date, start_of_day
from firstcart.operators.customers import (
    filter_valid_signups,
    build_membership_flags,
    get_distinct_signups,
)
from firstcart.operators.joins import lookup_join
from firstcart.operators.offers import SLOT_KEYS, get_validated_offers
from firstcart.operators.recipients import (
    left_join_offers,
    filter_enrolled_non_buyers,
    explode_scheduled_steps,
    build_step_schedule,
)
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, CAMPAIGN_DAYS
from firstcart.sources.tables import Source

FORECAST_DAYS = 30
MAX_MESSAGES_PER_WEEK = 3


def _get_active_signups(directory: DataFrame, as_of: date) -> DataFrame:
    """Return the sign-ups recent enough to have steps due on or after ``as_of``."""
    return get_distinct_signups(
        directory.filter(col("createdate") > start_of_day(as_of, CAMPAIGN_DAYS))
    )


def send_forecast(
    spark: SparkSession, source: Source, as_of: date = AS_OF, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast message counts per day and offer for ``days`` days starting at ``as_of``.

    Assumes no further sign-ups or purchases.
    """
    data = CampaignData(spark, source)
    offers = get_validated_offers(data.offer_sheet)
    signups = _get_active_signups(data.client_cards, as_of)
    signups = filter_enrolled_non_buyers(
        signups, data.client_cards, data.buyers, data.registry, as_of
    )
    counts = (
        explode_scheduled_steps(signups, offers)
        .filter(col("due_date").between(as_of, as_of + timedelta(days=days - 1)))
        .groupBy(col("due_date").alias("run_date"), *SLOT_KEYS)
        .agg(count("*").alias("messages"), count_distinct("push_id").alias("customers"))
    )
    return left_join_offers(counts, offers).select(
        "run_date", "round_no", "step", "audience", "offer", "messages", "customers"
    )


def next_offer(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return each enrolled non-buyer's first offer after ``as_of`` and remaining offer count."""
    data = CampaignData(spark, source)
    offers = get_validated_offers(data.offer_sheet)
    enrolled_non_buyers = build_membership_flags(
        is_buyer=data.buyers, is_enrolled=data.registry
    ).filter("NOT is_buyer")
    signups = lookup_join(
        _get_active_signups(data.client_cards, as_of),
        enrolled_non_buyers,
        "push_id",
        "left_semi",
    )
    earliest_step = F.min(struct("due_date", "round_no", "step"))
    customers = (
        explode_scheduled_steps(signups, offers)
        .filter(col("due_date") > as_of)
        .groupBy("push_id")
        .agg(earliest_step.alias("next"), count("*").alias("remaining"))
        .select("push_id", assign_audience(), "next.*", "remaining")
    )
    return left_join_offers(customers, offers).select(
        "push_id", "audience", "due_date", "round_no", "step", "offer", "remaining"
    )


def message_pressure(
    spark: SparkSession, source: Source, max_messages: int = MAX_MESSAGES_PER_WEEK
) -> DataFrame:
    """Return enrolled non-buyers scheduled for more than ``max_messages`` in any seven-day window.

    Each of a customer's due dates starts one window. ``crowded_windows`` counts the windows over
    the limit, ``peak_messages`` is the highest message count, and ``peak_start`` is the start of
    the earliest window with that count.
    """
    data = CampaignData(spark, source)
    offers = get_validated_offers(data.offer_sheet)
    single_signup_counts = _count_weekly_messages(
        build_step_schedule(offers), "days_after", "audience", "is_at_midnight"
    )
    (max_per_signup,) = single_signup_counts.agg(F.max("messages")).first()

    # Most customers have too few sign-ups to exceed the limit, so drop them before exploding steps.
    signups = get_distinct_signups(data.client_cards)
    candidates = (
        signups.groupBy("push_id")
        .count()
        .filter(col("count") * max_per_signup > max_messages)
    )
    candidates = build_membership_flags(
        is_busy=candidates, is_buyer=data.buyers, is_enrolled=data.registry
    )
    candidates = candidates.filter("is_busy AND is_enrolled AND NOT is_buyer")
    signups = lookup_join(signups, candidates, "push_id", "left_semi")
    steps = explode_scheduled_steps(signups, offers).withColumn(
        "day", unix_date("due_date")
    )
    peak_day = min_by("day", struct(-col("messages"), "day"))
    return (
        _count_weekly_messages(steps, "day", "push_id")
        .filter(col("messages") > max_messages)
        .groupBy("push_id", assign_audience())
        .agg(
            count("*").alias("crowded_windows"),
            F.max("messages").alias("peak_messages"),
            date_from_unix_date(peak_day).alias("peak_start"),
        )
    )


def _count_weekly_messages(steps: DataFrame, day_col: str, *keys: str) -> DataFrame:
    """Count ``messages`` per key in the seven-day window starting at each ``day_col`` value.

    Pre-aggregating by day limits each window partition's sort to one row per date.
    """
    week_window = Window.partitionBy(*keys).orderBy(day_col).rangeBetween(0, 6)
    return (
        steps.groupBy(*keys, day_col)
        .count()
        .withColumn("messages", F.sum("count").over(week_window))
    )


def offer_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each enrolled customer's first online order to the last offer due by that day."""
    data = CampaignData(spark, source)
    offers = get_validated_offers(data.offer_sheet)
    buyers = data.only_enrolled(
        data.first_purchases.filter("first_purchase_at IS NOT NULL")
    )
    days_to_purchase = datediff(to_calendar_date("first_purchase_at"), "due_date")
    attributed_steps = (
        explode_scheduled_steps(
            lookup_join(get_distinct_signups(data.client_cards), buyers, "push_id"),
            offers,
        )
        .filter(days_to_purchase >= 0)
        .groupBy("push_id")
        .agg(
            F.min(struct(days_to_purchase, "round_no", "step", "due_date")).alias(
                "last"
            )
        )
    )
    orders = buyers.join(attributed_steps, "push_id", "left").select(
        "*", assign_audience(), "last.*"
    )
    return left_join_offers(orders, offers).select(
        "push_id",
        "audience",
        "first_purchase_at",
        "due_date",
        "round_no",
        "step",
        "offer",
    )


def audience_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dates on which each enrolled customer enters and leaves their audience.

    Each sign-up spans from its enrollment date to the end of its campaign. Overlapping or adjacent
    spans are merged, and all spans are truncated at the first online purchase.
    """
    data = CampaignData(spark, source)
    # Deduplicate by date so the window sorts at most one row per day for each ID.
    signup_dates = (
        filter_valid_signups(data.client_cards)
        .select("push_id", to_calendar_date("createdate").alias("day"))
        .distinct()
    )
    customer_window = Window.partitionBy("push_id").orderBy("day")
    spans = (
        data.only_enrolled(signup_dates)
        .withColumn(
            "after_gap",
            datediff("day", lag("day").over(customer_window)) > CAMPAIGN_DAYS,
        )
        .withColumn("span", count_if("after_gap").over(customer_window))
        .groupBy("push_id", "span")
        .agg(
            date_add(F.min("day"), 1).alias("entered_on"),
            date_add(F.max("day"), CAMPAIGN_DAYS).alias("ends_on"),
        )
    )
    return (
        spans.join(data.first_purchases, "push_id", "left")
        .withColumn("left_on", least("ends_on", to_calendar_date("first_purchase_at")))
        .filter("entered_on <= left_on")
        .select("push_id", assign_audience(), "entered_on", "left_on")
    )
