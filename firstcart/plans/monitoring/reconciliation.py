"""Reports that reconcile the registry with customer records and purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import (
    arrived_before_enrollment_run,
    calendar_days,
    enrollment_date,
)
from firstcart.operators.customers import (
    filter_by_enrollment_date,
    drop_null_ids,
    build_membership_flags,
)
from firstcart.operators.frames import build_date_spine, fill_missing_counts
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, CAMPAIGN_DAYS, FIRST_RUN, ROUND_ONE
from firstcart.sources.tables import Source


def registry_status(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each enrolled ID's campaign status, based on its latest sign-up."""
    data = CampaignData(spark, source)
    known_customers = (
        drop_null_ids(data.client_cards)
        .groupBy("push_id")
        .agg(calendar_days(F.max("createdate"), as_of).alias("age_days"))
        .withColumn("is_known", lit(True))
    )
    age = col("age_days")
    status = (
        when(col("is_known").isNull(), "unknown")
        .when(col("is_buyer"), "buyer")
        .when(age.isNull(), "undated")
        .when(age < ROUND_ONE.step_ages[0], "waiting")
        .when(age <= ROUND_ONE.step_ages[-1], "round_one")
        .when(age <= CAMPAIGN_DAYS, "round_two")
        .otherwise("finished")
    )
    return (
        drop_null_ids(data.registry)
        .groupBy("push_id")
        .agg(count("*").alias("entries"))
        .join(known_customers, "push_id", "left")
        .join(data.buyers.withColumn("is_buyer", lit(True)), "push_id", "left")
        .select("push_id", "entries", assign_audience(), age, status.alias("status"))
    )


def enrollment_gaps(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Count non-buyers due for enrollment per past run date: enrolled, late-arriving or unexplained.

    A date with more unexplained than enrolled customers is flagged as a missed run.
    """
    data = CampaignData(spark, source)
    last_run = as_of - timedelta(days=1)
    due_customers = (
        filter_by_enrollment_date(data.client_cards, first_run, last_run)
        .groupBy("push_id", enrollment_date().alias("run_date"))
        .agg(bool_or(arrived_before_enrollment_run()).alias("in_time"))
        .join(
            build_membership_flags(is_buyer=data.buyers, is_enrolled=data.registry),
            "push_id",
            "left",
        )
        .fillna(False)
        .filter("NOT is_buyer")
    )
    is_enrolled = col("is_enrolled")
    is_on_time = col("in_time")
    daily_counts = due_customers.groupBy("run_date").agg(
        count("*").alias("due"),
        count_if(is_enrolled).alias("enrolled"),
        count_if(~is_enrolled & ~is_on_time).alias("late"),
        count_if(~is_enrolled & is_on_time).alias("unexplained"),
    )
    daily_counts = fill_missing_counts(
        build_date_spine(spark, "run_date", first_run, last_run), daily_counts
    )
    return daily_counts.withColumn("missed_run", col("unexplained") > col("enrolled"))
