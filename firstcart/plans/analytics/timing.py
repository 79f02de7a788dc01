"""Reports on the time from sign-up to first online order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    floor,
    least,
    lit,
    posexplode,
    product,
    try_divide,
    when,
)

from firstcart.functions.dates import elapsed_seconds, start_of_day, week_start
from firstcart.operators.frames import build_dimension_grid, fill_missing_counts
from firstcart.operators.ordering import approx_percentiles
from firstcart.operators.outcomes import is_non_buyer_on_enrollment_date
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, AUDIENCES, CAMPAIGN_DAYS
from firstcart.sources.tables import Source

CAMPAIGN_WEEKS = CAMPAIGN_DAYS // 7

DELAY_PERCENTILES = (10, 25, 50, 75, 90)


def cohort_conversion(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Build the cohort triangle of first online orders by sign-up week and weeks since sign-up.

    A week is included only once it is complete for the whole cohort, including Sunday sign-ups.
    """
    customers = CampaignData(spark, source).outcomes
    delay = col("delay")
    weekly_buyers = array(
        *[count_if(col("week") == week) for week in range(CAMPAIGN_WEEKS)]
    )
    cohort_end = date_add("cohort_week", 6)
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_no")
    return (
        customers.withColumn("week", when(delay < 0, 0).otherwise(floor(delay / 7)))
        .groupBy(week_start("signup").alias("cohort_week"))
        .agg(count("*").alias("customers"), weekly_buyers.alias("buyers"))
        .select("*", posexplode("buyers").alias("week_no", "new_buyers"))
        .filter(date_add(cohort_end, col("week_no") * 7 + 6) < as_of)
        .select("cohort_week", "week_no", "customers", "new_buyers")
        .withColumn("total_buyers", F.sum("new_buyers").over(cumulative_window))
        .withColumn("rate", col("total_buyers") / col("customers"))
    )


def conversion_survival(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute the daily Kaplan-Meier estimate of each audience's share with no online order yet.

    Customers who have not converted are right-censored at the day before ``as_of``.
    """
    data = CampaignData(spark, source)
    is_converted = col("first_purchase_at") < start_of_day(as_of)
    duration = when(is_converted, col("delay")).otherwise(
        datediff(lit(as_of), "signup") - 1
    )
    # Group all durations longer than the campaign into a single overflow bucket.
    overflow_day = CAMPAIGN_DAYS + 1
    exits = (
        data.only_enrolled(data.outcomes.filter(is_non_buyer_on_enrollment_date()))
        .groupBy("audience", least(duration, lit(overflow_day)).alias("day_no"))
        .agg(count("*").alias("exits"), count_if(is_converted).alias("buyers"))
    )
    grid = build_dimension_grid(
        spark, audience=AUDIENCES, day_no=range(1, overflow_day + 1)
    )
    audience_window = Window.partitionBy("audience")
    hazard = coalesce(try_divide("buyers", "at_risk"), lit(0.0))
    return (
        fill_missing_counts(grid, exits)
        .withColumn(
            "at_risk", F.sum("exits").over(audience_window.orderBy(desc("day_no")))
        )
        .withColumn(
            "survival", product(1 - hazard).over(audience_window.orderBy("day_no"))
        )
        .filter(col("day_no") < overflow_day)
        .select("audience", "day_no", "at_risk", "buyers", "survival")
    )


def purchase_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of the seconds from sign-up to first online order, per audience."""
    data = CampaignData(spark, source)
    delays = (
        data.only_enrolled(data.outcomes)
        .withColumn("delay_seconds", elapsed_seconds("createdate", "first_purchase_at"))
        .filter("delay_seconds >= 0")
    )
    return approx_percentiles(
        delays, ["audience"], "delay_seconds", DELAY_PERCENTILES, "buyers"
    )
