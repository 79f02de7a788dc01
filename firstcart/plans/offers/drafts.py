"""Reports on the saved versions of draft worksheets."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from firstcart.functions.aggregates import sum_where
from firstcart.operators.offers import (
    VERSION_KEYS,
    SLOT_KEYS,
    get_validated_offers,
    unpivot_offer_cells,
    unpivot_reachable_offers,
    parse_worksheets,
)
from firstcart.operators.ordering import with_next_time
from firstcart.operators.recipients import (
    left_join_offers,
    get_due_signups,
    filter_enrolled_non_buyers,
)
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, AUDIENCES, ROUND_ONE
from firstcart.sources.tables import Source, Tables


def unpivot_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each version to one offer (or null) per round, labelled step and audience."""
    cells = unpivot_offer_cells(
        parse_worksheets(Tables(spark, source).offer_versions, VERSION_KEYS)
    )
    return cells.filter("label_count > 0").select(*VERSION_KEYS, *SLOT_KEYS, "offer")


def validate_offer_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version's validation issues, with the affected step or audience as ``subject``.

    A 'missing_step' or 'repeated_step' would fail the round. An 'unreachable_offer' can never be
    sent, and an 'empty_audience' would receive no offers.
    """
    cells = unpivot_offer_cells(
        parse_worksheets(Tables(spark, source).offer_versions, VERSION_KEYS)
    )
    is_reachable = col("is_reachable")
    label_count = col("label_count")
    has_offer = col("offer").isNotNull()

    def collect_set_where(col_name: str, condition: Column) -> Column:
        return collect_set(when(condition, col(col_name)))

    audiences_with_offers = collect_set_where("audience", is_reachable & has_offer)
    issues = {
        "missing_step": collect_set_where("step", is_reachable & (label_count == 0)),
        "repeated_step": collect_set_where("step", is_reachable & (label_count > 1)),
        "unreachable_offer": collect_set_where("step", ~is_reachable & has_offer),
        "empty_audience": array_except(lit(list(AUDIENCES)), audiences_with_offers),
    }
    return (
        cells.groupBy(*VERSION_KEYS, "round_no")
        .agg(*[subjects.alias(issue) for issue, subjects in issues.items()])
        .unpivot([*VERSION_KEYS, "round_no"], list(issues), "issue", "subject")
        .withColumn("subject", explode("subject"))
    )


def offer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 offer history per plan and slot, with ``valid_from`` and ``valid_to``.

    Each version opens an interval (+1) for each of its offers and the next version closes it (-1).
    Adjacent intervals with the same offer cancel at their shared boundary, leaving only the bounds
    of the merged intervals. The aggregation thus removes unchanged offers before they are sorted.
    """
    versions = Tables(spark, source).offer_versions
    version_intervals = with_next_time(
        versions.select(*VERSION_KEYS).distinct(), ["path"], "saved_at", "replaced_at"
    )
    offers = unpivot_offer_cells(
        parse_worksheets(versions, VERSION_KEYS).join(
            version_intervals, list(VERSION_KEYS)
        )
    ).filter("offer IS NOT NULL")

    offer_keys = ("path", *SLOT_KEYS, "offer")
    boundaries = (
        offers.selectExpr(
            *offer_keys, "stack(2, saved_at, 1, replaced_at, -1) AS (valid_from, opens)"
        )
        .filter("valid_from IS NOT NULL")
        .groupBy(*offer_keys, "valid_from")
        .agg(F.sum("opens").alias("opens"))
        .filter("opens != 0")
    )
    offer_intervals = with_next_time(boundaries, offer_keys, "valid_from", "valid_to")
    return offer_intervals.filter("opens > 0").select(
        "path", *SLOT_KEYS, "valid_from", "valid_to", "offer"
    )


def offer_plan_impact(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count the day's first-round messages each draft's latest version would add, drop or change.

    Customers are pre-aggregated by slot, so cost scales with customers plus drafts rather than
    their product.
    """
    data = CampaignData(spark, source)
    rounds = [ROUND_ONE]
    due_signups = get_due_signups(data.client_cards, as_of, rounds)
    due_signups = filter_enrolled_non_buyers(
        due_signups, data.client_cards, data.buyers, data.registry, as_of
    )
    slot_counts = left_join_offers(
        due_signups.groupBy(*SLOT_KEYS).count(),
        get_validated_offers(data.offer_sheet, rounds),
    )

    latest_versions = data.offer_versions.groupBy("path").agg(
        F.max("saved_at").alias("saved_at")
    )
    drafts = parse_worksheets(
        data.offer_versions.join(latest_versions, list(VERSION_KEYS), "left_semi"),
        VERSION_KEYS,
        rounds,
    )

    live_offer = col("live")
    draft_offer = col("offer")
    return (
        unpivot_reachable_offers(drafts)
        .join(
            broadcast(slot_counts.withColumnRenamed("offer", "live")),
            list(SLOT_KEYS),
            "left",
        )
        .groupBy(*VERSION_KEYS)
        .agg(
            sum_where("count", live_offer.isNull() & draft_offer.isNotNull()).alias(
                "gained"
            ),
            sum_where("count", live_offer.isNotNull() & draft_offer.isNull()).alias(
                "lost"
            ),
            sum_where("count", live_offer != draft_offer).alias("changed"),
            sum_where("count", live_offer == draft_offer).alias("unchanged"),
        )
    )
