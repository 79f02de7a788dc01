"""Propensity and uplift models for first online orders, with offer chain recommendations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from firstcart.functions.dates import is_midnight
from firstcart.operators.frames import explode_literals, repartition_by_size
from firstcart.operators.offers import get_validated_offers
from firstcart.operators.outcomes import with_enrollment
from firstcart.operators.recipients import build_step_schedule
from firstcart.plans.learning.logistic import Factor, fit_logistic
from firstcart.plans.learning.snapshots import (
    HORIZON_DAYS,
    build_customer_factors,
    build_customer_snapshots,
)
from firstcart.settings import AS_OF, AUDIENCES, CAMPAIGN_DAYS, ROUND_ONE
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize

NO_OFFERS = 0


def purchase_propensity(
    spark: SparkSession, source: Source, as_of: date = AS_OF, cut: date | None = None
) -> DataFrame:
    """Score each recent non-buyer's probability of a first online order within 30 days of ``cut``.

    The cutoff defaults to the latest month start whose outcomes are complete on ``as_of``. The
    model is trained only on earlier cutoffs, so ``bought`` is a holdout label for ``score``.
    """
    cut = cut or (as_of - timedelta(days=HORIZON_DAYS)).replace(day=1)
    snapshots = build_customer_snapshots(Tables(spark, source), cut)
    snapshots = materialize(
        snapshots.filter(col("age_days") <= CAMPAIGN_DAYS), "snapshots"
    )
    factors = build_customer_factors() | {
        "audience": Factor(col("audience") - 1, len(AUDIENCES))
    }
    model = fit_logistic(snapshots.filter(col("cut") < cut), factors, "bought")
    holdout_df = snapshots.filter(col("cut") == cut)
    return holdout_df.select("push_id", "bought", model.chance(factors).alias("score"))


def offer_uplift(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Estimate each audience's offer ``chain`` uplift per enrolled non-buyer with a sign-up date.

    ``chance`` is the probability of a first online order within 30 days under the chain,
    ``base_chance`` is the probability without offers, and ``uplift`` is their difference. Uplift is
    zero where the live worksheet has no ``offers_left`` for the customer. The chain with the
    highest positive uplift is ``recommended``.

    Audiences are derived from the customer ID, so chain assignment is effectively random. Customers
    the campaign missed serve as the control group, which assumes they were also missed at random.
    """
    tables = Tables(spark, source)
    snapshots = materialize(
        build_customer_snapshots(tables, as_of, tables.registry), "snapshots"
    )
    train_df = snapshots.filter(col("cut") < as_of)
    current_df = snapshots.filter(col("cut") == as_of)

    customer_factors = build_customer_factors()
    in_campaign = col("is_enrolled") & (col("age_days") <= CAMPAIGN_DAYS)
    received_chain = when(in_campaign, col("audience")).otherwise(NO_OFFERS)
    model = fit_logistic(
        train_df, customer_factors | _build_chain_factors(received_chain), "bought"
    )

    offered_chain = when(col("offers_left") > 0, col("chain")).otherwise(NO_OFFERS)
    rank = row_number().over(
        Window.partitionBy("push_id").orderBy(desc("uplift"), "chain")
    )
    non_buyers = current_df.filter("is_enrolled AND NOT is_buyer")
    # Repartition before expanding to one row per chain, so ranking needs no further shuffle.
    return (
        repartition_by_size(non_buyers, non_buyers.count() * len(AUDIENCES), "push_id")
        .withColumn(
            "base_chance",
            model.chance(customer_factors | _build_chain_factors(lit(NO_OFFERS))),
        )
        .transform(_expand_by_chain, get_validated_offers(tables.offer_sheet))
        .withColumn(
            "chance",
            model.chance(customer_factors | _build_chain_factors(offered_chain)),
        )
        .select("push_id", "audience", "chain", "offers_left", "base_chance", "chance")
        .withColumn("uplift", col("chance") - col("base_chance"))
        .withColumn("recommended", (rank == 1) & (col("uplift") > 0))
    )


def _build_chain_factors(level: Column) -> dict[str, Factor]:
    """Build factors for the chain's main effect and its interactions with round and store visits."""
    chain = Factor(level, len(AUDIENCES) + 1)
    second_round = Factor.banded(col("age_days"), (ROUND_ONE.step_ages[-1],))
    return {
        "chain": chain,
        "chain_by_round": chain.crossed(second_round),
        "chain_by_visits": chain.crossed(Factor.banded(col("visits"), (1,))),
    }


def _expand_by_chain(customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per customer and ``chain``, counting offers due at or after ``age_days``."""
    offers_left = (
        build_step_schedule(offers)
        .withColumn("age_days", explode(sequence(lit(1), "days_after")))
        .groupBy(col("audience").alias("chain"), "is_at_midnight", "age_days")
        .agg(count("*").cast("int").alias("offers_left"))
    )
    return (
        customers.withColumn("is_at_midnight", is_midnight("createdate"))
        .withColumn("chain", explode_literals(AUDIENCES))
        .join(broadcast(offers_left), ["chain", "is_at_midnight", "age_days"], "left")
        .fillna({"offers_left": 0})
    )
