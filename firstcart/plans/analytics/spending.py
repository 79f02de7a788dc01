"""Reports on in-store and online customer spending.

Receipts are pre-aggregated by card, or by card and day, before the join to cardholders to avoid
skew. Even a card with a third of all receipts contributes at most a few hundred rows to the join.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    stddev_samp,
    when,
)

from firstcart.functions.aggregates import distinct_estimate, distinct_sketch, sum_where
from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import calendar_days, is_in_date_range, to_calendar_date
from firstcart.operators.customers import get_first_signups, get_customer_cards
from firstcart.operators.frames import (
    build_dimension_grid,
    build_date_spine,
    explode_literals,
    fill_missing_counts,
)
from firstcart.operators.joins import lookup_join
from firstcart.operators.ordering import exact_quantiles
from firstcart.operators.purchases import (
    drop_null_cards,
    latest_receipts,
    drop_null_receipt_ids,
    with_online_flag,
)
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, AUDIENCES, ROUND_ONE
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize

CHANNELS = ("online", "store")

# The first date whose activity window is fully covered by the loaded history.
FIRST_ACTIVITY_REPORT = date(2023, 7, 1)


def _get_current_receipts(tables: Tables) -> DataFrame:
    return with_online_flag(
        latest_receipts(drop_null_cards(drop_null_receipt_ids(tables.receipts))),
        tables.online_sales,
    )


def _to_money(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast("decimal(38,2)")


def audience_revenue(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute first-round revenue and spend per enrolled customer, by audience and channel.

    Covers only customers whose first round has ended, including those with no purchases.
    """
    data = CampaignData(spark, source)
    round_days = ROUND_ONE.step_ages[-1]
    customers = (
        data.only_enrolled(get_first_signups(data.client_cards))
        .select("push_id", to_calendar_date("createdate").alias("signup"))
        .filter(col("signup") < as_of - timedelta(days=round_days))
    )
    spend_stats = (
        _sum_spend_by_channel(data, customers, round_days)
        .groupBy(assign_audience(), "channel")
        .agg(
            count("*").alias("customers"),
            F.sum("spend").alias("revenue"),
            (F.sum("spend").cast("double") / count("*")).alias("mean_spend"),
            stddev_samp("spend").alias("stddev_spend"),
        )
    )
    return (
        build_dimension_grid(spark, audience=AUDIENCES, channel=CHANNELS)
        .join(spend_stats, ["audience", "channel"], "left")
        .fillna({"customers": 0})
        .withColumn("revenue", _to_money("revenue"))
    )


def _sum_spend_by_channel(tables: Tables, customers: DataFrame, days: int) -> DataFrame:
    """Sum ``spend`` per customer and ``channel`` over days 1 to ``days`` after ``signup``."""
    is_online = col("is_online")
    daily_card_spend = (
        _get_current_receipts(tables)
        .groupBy("card_number", to_calendar_date("check_time").alias("day"))
        .agg(
            sum_where("amount", is_online).alias("online"),
            sum_where("amount", ~is_online).alias("store"),
        )
    )
    cards = tables.client_cards.select("push_id", "card_number").distinct()
    in_period = datediff("day", "signup").between(1, days)
    return (
        lookup_join(
            lookup_join(cards, customers, "push_id"),
            daily_card_spend,
            "card_number",
            "left",
            in_period,
        )
        .groupBy("push_id")
        .agg(*[_to_money(F.sum(channel)).alias(channel) for channel in CHANNELS])
        .unpivot("push_id", list(CHANNELS), "channel", "spend")
    )


def store_only_customers(tables: Tables, as_of: date) -> DataFrame:
    """Return ``visits``, ``spend`` and ``recency_days`` for customers with only store receipts."""
    card_stats = (
        _get_current_receipts(tables)
        .groupBy("card_number")
        .agg(
            count("*").alias("visits"),
            F.sum("amount").alias("spend"),
            F.max("check_time").alias("last_visit"),
            bool_or("is_online").alias("is_online"),
        )
    )
    return (
        lookup_join(get_customer_cards(tables.client_cards), card_stats, "card_number")
        .groupBy("push_id")
        .agg(
            F.sum("visits").alias("visits"),
            _to_money(F.sum("spend")).alias("spend"),
            calendar_days(F.max("last_visit"), as_of).alias("recency_days"),
            bool_or("is_online").alias("is_buyer"),
        )
        .filter("NOT is_buyer")
        .drop("is_buyer")
    )


def store_only_profile(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics for store-only customers.

    ``spend_fifth`` is the spend quintile, from 1 (lowest) to 5 (highest); ties share a quintile.
    """
    customers = materialize(
        store_only_customers(Tables(spark, source), as_of), "store-only"
    )
    above_cutoff_flags = [
        (col("spend") > cutoff).cast("int")
        for cutoff in exact_quantiles(customers, "spend", 5)
    ]
    return customers.withColumn("spend_fifth", sum(above_cutoff_flags, lit(1)))


def active_customers_estimate(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_day: date = FIRST_ACTIVITY_REPORT,
    window_days: int = 30,
) -> DataFrame:
    """Estimate distinct active and online customers over a trailing ``window_days`` per past day.

    Customers are aggregated into daily sketches, so only the sketches are replicated per window.
    """
    tables = Tables(spark, source)
    last_day = as_of - timedelta(days=1)
    in_period = is_in_date_range(
        "check_time", first_day - timedelta(days=window_days - 1), last_day
    )
    daily_card_activity = (
        with_online_flag(
            drop_null_cards(tables.receipts).filter(in_period), tables.online_sales
        )
        .groupBy("card_number", to_calendar_date("check_time").alias("day"))
        .agg(bool_or("is_online").alias("is_online"))
    )
    online_id = when(col("is_online"), col("push_id"))
    rolling_counts = (
        get_customer_cards(tables.client_cards)
        .join(daily_card_activity, "card_number")
        .groupBy("day")
        .agg(
            distinct_sketch("push_id").alias("active"),
            distinct_sketch(online_id).alias("online"),
        )
        .withColumn("days_later", explode_literals(range(window_days)))
        .groupBy(date_add("day", "days_later").alias("report_date"))
        .agg(
            distinct_estimate("active").alias("active_ids"),
            distinct_estimate("online").alias("online_ids"),
        )
    )
    return fill_missing_counts(
        build_date_spine(spark, "report_date", first_day, last_day), rolling_counts
    )
