"""Read-only reports that explain a daily run, treating that day's enrollment as complete."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    size,
    struct,
    when,
)

from firstcart.functions.audiences import assign_audience
from firstcart.functions.schedule import signup_age_days, step_for_age
from firstcart.operators.customers import (
    drop_null_ids,
    get_distinct_signups,
    get_customer_status,
)
from firstcart.operators.exclusion import BuyerExclusion
from firstcart.operators.frames import (
    build_dimension_grid,
    explode_literals,
    union_by_name,
    fill_missing_counts,
)
from firstcart.operators.joins import lookup_join
from firstcart.operators.offers import SLOT_KEYS, get_validated_offers
from firstcart.operators.recipients import (
    left_join_offers,
    get_due_signups,
    get_signups_in_window,
)
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, ROUND_ONE, ROUNDS, Round
from firstcart.sources.tables import Source

FUNNEL_STAGES = (
    "signed_up",
    "in_window",
    "non_buyer",
    "enrolled",
    "on_step",
    "has_offer",
)


class RunPreview:
    """Dry run of ``rounds`` on ``as_of`` that evaluates each sign-up's eligibility and offer."""

    def __init__(
        self, spark: SparkSession, source: Source, as_of: date, rounds: Sequence[Round]
    ):
        data = CampaignData(spark, source)
        self.as_of, self.rounds = as_of, rounds
        self.directory = data.client_cards
        self.offers = get_validated_offers(data.offer_sheet, rounds)
        exclusion = BuyerExclusion(data.buyers)
        self._is_blocked = lit(exclusion.blocks_everyone)
        self._standing = get_customer_status(
            self.directory, exclusion.buyers, data.registry, as_of
        )

    def assess(self, signups: DataFrame) -> DataFrame:
        """Add ``is_buyer``, ``is_enrolled``, ``is_blocked`` (by a null buyer ID) and ``offer``."""
        signups = lookup_join(signups, self._standing, "push_id", "left").fillna(False)
        return left_join_offers(
            signups.withColumn("is_blocked", self._is_blocked), self.offers
        )

    def candidates(self) -> DataFrame:
        """Return enrolled non-buyers' sign-ups in the rounds' windows, with their offer or null."""
        return self._eligible(
            get_signups_in_window(self.directory, self.as_of, self.rounds)
        )

    def due(self) -> DataFrame:
        """Return the ``candidates`` that are due for a step on ``as_of``."""
        return self._eligible(get_due_signups(self.directory, self.as_of, self.rounds))

    def _eligible(self, signups: DataFrame) -> DataFrame:
        eligible = self.assess(signups).filter(
            "is_enrolled AND NOT is_buyer AND NOT is_blocked"
        )
        return eligible.select(*signups.columns, "offer")


def distinct_offers(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count first-round candidates per assigned offer, including the null offer."""
    candidates = (
        RunPreview(spark, source, as_of, [ROUND_ONE])
        .candidates()
        .filter("age_days != 0")
    )
    return candidates.groupBy("offer").agg(count("*").alias("candidates"))


def list_manifest(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return each recipient list's size, including empty lists and drop-off from blank offers."""
    preview = RunPreview(spark, source, as_of, ROUNDS)
    has_offer = col("offer").isNotNull()
    list_sizes = (
        preview.due()
        .groupBy(*SLOT_KEYS)
        .agg(
            count("*").alias("due"),
            count_if(has_offer).alias("messages"),
            count_distinct(when(has_offer, col("push_id"))).alias("customers"),
        )
    )
    return preview.offers.join(
        list_sizes, ["round_no", "step", "audience"], "left"
    ).fillna(0)


def repeated_recipients(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return customers who would get multiple messages, via multiple sign-ups or both rounds."""
    messages = (
        RunPreview(spark, source, as_of, ROUNDS).due().filter("offer IS NOT NULL")
    )
    # These sets hold at most one entry per reachable step, however many sign-ups an ID has.
    counts_by_customer = messages.groupBy("push_id").agg(
        count("*").alias("messages"),
        size(collect_set(struct("round_no", "step"))).cast("bigint").alias("lists"),
        size(collect_set("offer")).cast("bigint").alias("offers"),
        (F.min("round_no") != F.max("round_no")).alias("both_rounds"),
    )
    return counts_by_customer.filter("messages > 1")


def exclusion_reasons(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Label each sign-up with the first rule that excludes it from round one, or 'recipient'."""
    preview = RunPreview(spark, source, as_of, [ROUND_ONE])
    age = signup_age_days(ROUND_ONE, as_of)
    signups = (
        drop_null_ids(preview.directory)
        .select("push_id", "createdate")
        .distinct()
        .withColumn("round_no", lit(ROUND_ONE.number))
        .withColumn("audience", assign_audience())
        .withColumn("step", step_for_age(ROUND_ONE, age))
    )
    reason = (
        when(age.isNull(), "no_date")
        .when(age > ROUND_ONE.step_ages[-1], "too_old")
        .when(age < ROUND_ONE.step_ages[0], "too_new")
        .when(col("is_buyer"), "buyer")
        .when(col("is_blocked"), "blocked")
        .when(~col("is_enrolled"), "not_enrolled")
        .when(col("step").isNull(), "between_steps")
        .when(col("offer").isNull(), "no_offer")
        .otherwise("recipient")
    )
    return preview.assess(signups).select(
        "push_id", "createdate", age.alias("age_days"), reason.alias("reason")
    )


def eligibility_funnel(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count the sign-ups and customers that pass each funnel stage of each round."""
    preview = RunPreview(spark, source, as_of, ROUNDS)
    round_numbers = [round_.number for round_ in ROUNDS]
    counts = count("*").alias("signups"), count_distinct("push_id").alias("customers")

    first_stage = (
        get_distinct_signups(preview.directory)
        .agg(*counts)
        .select(
            explode_literals(round_numbers).alias("round_no"),
            lit(1).alias("stage_no"),
            "*",
        )
    )
    later_stages = (
        preview.assess(get_signups_in_window(preview.directory, as_of, ROUNDS))
        .withColumn("stage_no", explode(sequence(lit(2), _last_stage_passed())))
        .groupBy("round_no", "stage_no")
        .agg(*counts)
    )
    stage_grid = build_dimension_grid(
        spark, round_no=round_numbers, stage_no=range(1, len(FUNNEL_STAGES) + 1)
    )
    return (
        fill_missing_counts(stage_grid, union_by_name(first_stage, later_stages))
        .withColumn("stage", element_at(lit(list(FUNNEL_STAGES)), col("stage_no")))
        .select("round_no", "stage_no", "stage", "signups", "customers")
    )


def _last_stage_passed() -> Column:
    return (
        when(col("is_buyer") | col("is_blocked"), 2)
        .when(~col("is_enrolled"), 3)
        .when(col("step").isNull(), 4)
        .when(col("offer").isNull(), 5)
        .otherwise(6)
    )
