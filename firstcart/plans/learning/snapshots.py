"""Point-in-time features and purchase labels for non-buyers at historical midnight cutoffs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import (
    calendar_days,
    to_calendar_date,
    is_midnight,
    start_of_day,
)
from firstcart.operators.customers import (
    get_customer_cards_with_first_seen,
    drop_null_ids,
)
from firstcart.operators.frames import repartition_by_size, union_by_name
from firstcart.operators.joins import lookup_join
from firstcart.operators.outcomes import with_enrollment
from firstcart.operators.purchases import (
    drop_null_cards,
    first_purchases,
    drop_null_receipt_ids,
)
from firstcart.plans.learning.logistic import Factor
from firstcart.sources.tables import Tables

HORIZON_DAYS = 30

# Aggregate function applied to each column when combining a customer's fact rows.
_SNAPSHOT_AGGREGATES = {
    "createdate": F.min,
    "has_card": bool_or,
    "is_enrolled": bool_or,
    "visits": F.sum,
    "spend": F.sum,
    "first_purchase_at": F.min,
    "seen_purchase_at": F.min,
    "known_at": F.min,
}


def build_customer_snapshots(
    tables: Tables, last_cutoff: date, registry: DataFrame | None = None
) -> DataFrame:
    """Return one row per cutoff (``cut``) and customer who had signed up but not yet bought online.

    ``createdate``, ``age_days``, ``has_card``, ``visits`` and ``spend`` use only rows loaded before
    the cutoff. ``bought`` indicates a first online purchase within the horizon, and ``is_buyer`` an
    online purchase at any time. Passing a ``registry`` adds ``is_enrolled``.

    Cutoffs before ``last_cutoff`` are for training and are spaced one horizon apart, back to the
    first load. Their labels use only purchases known at the last cutoff, so that data loaded later
    cannot leak into a model.
    """
    client_cards = tables.client_cards
    history_days, row_count = client_cards.agg(
        calendar_days(F.min("loaded_at"), last_cutoff), count("*")
    ).first()
    cutoffs = sorted(
        last_cutoff - timedelta(n)
        for n in range(0, max(history_days or 0, 0) + 1, HORIZON_DAYS)
    )
    accounts = _assign_cutoff_index(
        drop_null_ids(client_cards), "loaded_at", cutoffs
    ).select(
        "push_id",
        "cut_no",
        "createdate",
        col("card_number").isNotNull().alias("has_card"),
    )
    if registry is not None:
        accounts = with_enrollment(accounts, registry)
    buyers = first_purchases(
        client_cards, tables.receipts, tables.online_sales, last_cutoff
    )
    facts = repartition_by_size(
        union_by_name(accounts, _aggregate_card_activity(tables, cutoffs), buyers),
        row_count * len(cutoffs),
        "push_id",
    )

    cutoff = col("cut")
    first_purchase_at = col("first_purchase_at")
    purchase_at = when(cutoff < last_cutoff, col("seen_purchase_at")).otherwise(
        first_purchase_at
    )
    bought = coalesce(
        datediff(to_calendar_date(purchase_at), cutoff) < HORIZON_DAYS, lit(False)
    )
    return (
        _accumulate_by_cutoff(facts, cutoffs)
        .withColumn("age_days", calendar_days("createdate", cutoff))
        .filter("age_days >= 1")
        .filter(purchase_at.isNull() | (purchase_at >= start_of_day(cutoff)))
        .withColumn("bought", bought)
        .withColumn("is_buyer", col("known_at").isNotNull())
        .withColumn("audience", assign_audience())
        .drop("first_purchase_at", "seen_purchase_at", "known_at")
        .withColumn("spend", col("spend").cast("decimal(32,2)"))
        .fillna(0)
    )


def build_customer_factors() -> dict[str, Factor]:
    """Build the categorical model features for the output of ``build_customer_snapshots``."""
    # A sign-up at exactly midnight was entered with a date only, so it gets its own category.
    hour = when(is_midnight("createdate"), -1).otherwise(F.hour("createdate"))
    avg_basket = coalesce(try_divide("spend", "visits"), lit(0))
    return {
        "age": Factor.banded(
            col("age_days"), (7, 14, 21, 30, 40, 50, 60, 75, 90, 105, 121, 180)
        ),
        "card": Factor(col("has_card").cast("int"), 2),
        "time_of_day": Factor.banded(hour, (0, 6, 12, 18, 21)),
        "visits": Factor.banded(col("visits"), (1, 2, 4, 8)),
        "basket": Factor.banded(avg_basket, (250, 500, 1000, 2000, 4000)),
    }


def _aggregate_card_activity(tables: Tables, cutoffs: Sequence[date]) -> DataFrame:
    """Return the incremental ``visits`` and ``spend`` per card, holder and ``cut_no``.

    Only the first version of each receipt is used, so later corrections cannot leak into earlier
    snapshots.
    """
    receipt_versions = drop_null_cards(drop_null_receipt_ids(tables.receipts))
    receipts = (
        repartition_by_size(
            receipt_versions, tables.receipts.count(), "id_check", "card_number"
        )
        .groupBy("id_check", "card_number")
        .agg(F.min(struct("loaded_at", "amount")).alias("first"))
        .select("card_number", "first.*")
    )
    card_activity = (
        _assign_cutoff_index(receipts, "loaded_at", cutoffs)
        .groupBy("card_number", col("cut_no").alias("visits_cut_no"))
        .agg(count("*").alias("visits"), F.sum("amount").alias("spend"))
    )
    holders = _assign_cutoff_index(
        get_customer_cards_with_first_seen(tables.client_cards), "card_seen_at", cutoffs
    )
    return lookup_join(holders, card_activity, "card_number").select(
        "push_id",
        greatest("cut_no", "visits_cut_no").alias("cut_no"),
        "visits",
        "spend",
    )


def _assign_cutoff_index(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Add ``cut_no``, the index of the first of the ascending ``cutoffs`` after ``time_col``.

    Rows that do not precede any cutoff are dropped.
    """
    cutoffs_passed = (
        floor(-calendar_days(time_col, cutoffs[0]) / HORIZON_DAYS).cast("int") + 1
    )
    filtered_df = df.filter(col(time_col) < start_of_day(cutoffs[-1]))
    return filtered_df.withColumn("cut_no", greatest(cutoffs_passed, lit(0)))


def _accumulate_by_cutoff(facts: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute running aggregates of ``facts`` per ID and ``cut``.

    Facts with a null ``cut_no`` apply to every cutoff. Aggregates are computed only at cutoffs with
    new facts and forward-filled as the last step, so the expanded rows are never shuffled.
    """
    aggregates = {
        name: agg_func
        for name, agg_func in _SNAPSHOT_AGGREGATES.items()
        if name in facts.columns
    }
    cutoff_window = Window.partitionBy("push_id").orderBy(asc_nulls_first("cut_no"))
    running_window = cutoff_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        facts.groupBy("push_id", "cut_no")
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregates.items()
            }
        )
        .withColumn(
            "next_change", lead("cut_no", default=len(cutoffs)).over(cutoff_window)
        )
        .withColumn("cut_no", explode(sequence("cut_no", col("next_change") - 1)))
        .withColumn("cut", date_add(lit(cutoffs[0]), col("cut_no") * HORIZON_DAYS))
        .select("push_id", "cut", *aggregates)
    )
