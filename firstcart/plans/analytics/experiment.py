"""Experiment analysis for the five audiences: split balance and conversion by offer sequence."""

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    inline,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from firstcart.functions.audiences import assign_audience, held_out
from firstcart.functions.dates import month_start, week_start
from firstcart.operators.customers import distinct_ids, get_first_signups
from firstcart.operators.frames import (
    build_dimension_grid,
    explode_literals,
    fill_missing_counts,
)
from firstcart.operators.outcomes import (
    converted_within,
    is_non_buyer_on_enrollment_date,
    with_enrollment,
)
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, AUDIENCES, FIRST_RUN
from firstcart.sources.tables import Source, Tables

HORIZONS = (7, 30, 60, 120)

# The 1% critical value of chi-square with four degrees of freedom.
CHI_SQUARE_CRITICAL_VALUE = 13.277

# The two-sided 5% critical value of z, with Bonferroni correction for ten comparisons.
Z_CRITICAL_VALUE = 2.807


def audience_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return audience sizes per sign-up week, with a chi-square test for sample ratio mismatch."""
    data = CampaignData(spark, source)
    sizes = array(*[count_if(assign_audience() == audience) for audience in AUDIENCES])
    expected = col("total") / len(AUDIENCES)
    chi_square = aggregate(
        "sizes", lit(0.0), lambda acc, n: acc + (n - expected) ** 2 / expected
    )
    return (
        data.only_enrolled(get_first_signups(data.client_cards))
        .groupBy(week_start("createdate").alias("cohort_week"))
        .agg(count("*").alias("total"), sizes.alias("sizes"))
        .withColumn("chi_square", chi_square)
        .select("*", posexplode("sizes").alias("position", "customers"))
        .select(
            "cohort_week",
            (col("position") + 1).alias("audience"),
            "customers",
            (col("customers") / col("total")).alias("share"),
            "chi_square",
            (col("chi_square") > CHI_SQUARE_CRITICAL_VALUE).alias("unbalanced"),
        )
    )


def audience_conversion(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    horizons: tuple[int, ...] = HORIZONS,
) -> DataFrame:
    """Compute the first-online-order conversion rate of enrolled customers by audience and horizon.

    Only customers observed for the full horizon are included.
    """
    data = CampaignData(spark, source)
    is_converted = converted_within(col("horizon_days"))
    counts = (
        data.only_enrolled(data.outcomes.filter(is_non_buyer_on_enrollment_date()))
        .withColumn("horizon_days", explode_literals(horizons))
        .filter(date_add("signup", "horizon_days") < as_of)
        .groupBy("audience", "horizon_days")
        .agg(count("*").alias("customers"), count_if(is_converted).alias("converted"))
    )
    counts = fill_missing_counts(
        build_dimension_grid(spark, audience=AUDIENCES, horizon_days=horizons), counts
    )
    rate = try_divide("converted", "customers")
    std_error = sqrt(try_divide(rate * (1 - rate), "customers"))
    return counts.withColumns({"rate": rate, "std_error": std_error})


def audience_lift(
    spark: SparkSession, source: Source, as_of: date = AS_OF, horizon_days: int = 60
) -> DataFrame:
    """Run a two-proportion z-test on the conversion rates of each pair of audiences."""
    conversion = audience_conversion(spark, source, as_of, (horizon_days,))
    arm = struct("audience", "customers", "converted", "rate")
    arms = conversion.agg(sort_array(collect_list(arm)).alias("arms"))
    comparisons = [
        struct(col("arms")[i].alias("a"), col("arms")[j].alias("b"))
        for i, j in combinations(range(len(AUDIENCES)), 2)
    ]
    a, b = col("a"), col("b")
    difference = b.rate - a.rate
    pooled_rate = (a.converted + b.converted) / (a.customers + b.customers)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / a.customers + 1 / b.customers)
    )
    z_score = when(difference.isNotNull(), try_divide(difference, std_error))
    return arms.select(inline(array(*comparisons))).select(
        a.audience.alias("audience_a"),
        b.audience.alias("audience_b"),
        a.rate.alias("rate_a"),
        b.rate.alias("rate_b"),
        difference.alias("difference"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > Z_CRITICAL_VALUE, lit(False)).alias("significant"),
    )


def campaign_effect(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_run: date = FIRST_RUN,
    horizon_days: int = 30,
) -> DataFrame:
    """Compare the conversion rates of enrolled and missed customers by sign-up month.

    A month is included only once sign-ups on its last day have been observed for the full horizon.
    """
    data = CampaignData(spark, source)
    first_incomplete_month = (as_of - timedelta(days=horizon_days)).replace(day=1)
    is_enrolled = col("is_enrolled")
    converted = converted_within(horizon_days).cast("int")
    return (
        with_enrollment(
            data.outcomes.filter(is_non_buyer_on_enrollment_date()), data.registry
        )
        .filter((col("signup") >= first_run) & (col("signup") < first_incomplete_month))
        .groupBy(month_start("signup").alias("signup_month"))
        .agg(
            count_if(is_enrolled).alias("enrolled"),
            count_if(~is_enrolled).alias("missed"),
            avg(when(is_enrolled, converted)).alias("enrolled_rate"),
            avg(when(~is_enrolled, converted)).alias("missed_rate"),
        )
        .withColumn("difference", col("enrolled_rate") - col("missed_rate"))
    )


def holdout_split(
    spark: SparkSession, source: Source, salt: str = "control-group", share: float = 0.1
) -> DataFrame:
    """Return enrolled IDs, flagging a deterministic ``share`` of each audience as the holdout."""
    ids = distinct_ids(Tables(spark, source).registry)
    return ids.select(
        "push_id", assign_audience(), held_out("push_id", salt, share).alias("holdout")
    )
