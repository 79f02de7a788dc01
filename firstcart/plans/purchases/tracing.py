"""Queries that link receipts and online orders to customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, get, lit, when

from firstcart.operators.exclusion import BuyerExclusion
from firstcart.operators.frames import replicate_rows, union_by_name
from firstcart.operators.joins import (
    frequent_keys_from_counts,
    lookup_join,
    semi_join,
    salted_join,
    tiled_join,
)
from firstcart.operators.purchases import (
    drop_null_cards,
    count_online_purchase_lines,
    drop_null_receipt_ids,
)
from firstcart.plans.data import CampaignData
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize

DIRECTORY_COLUMNS = ("push_id", "card_number", "createdate")

# Reasons an order can fail to match a customer, in join order.
UNMATCHED_REASONS = ("no_receipt", "no_card", "unknown_card", "no_id")


def join_client_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Left join the directory to receipts on card number.

    An outer join can't split a skewed key on its nullable side, which here is the house card's
    receipts. Matched rows therefore come from a salted inner join and unmatched rows from an
    anti-join. Both reuse the same receipt counts per card.
    """
    tables = Tables(spark, source)
    directory = tables.client_cards.select(*DIRECTORY_COLUMNS)
    receipts = drop_null_cards(tables.receipts).select("card_number", "id_check")
    card_counts = materialize(
        receipts.groupBy("card_number").count(), "receipts-per-card"
    )
    matched = salted_join(
        receipts,
        directory,
        "card_number",
        frequent_keys_from_counts(card_counts, "card_number"),
    )
    unmatched = lookup_join(directory, card_counts, "card_number", "left_anti")
    return union_by_name(
        matched.select(*DIRECTORY_COLUMNS, "id_check", lit(True).alias("has_receipt")),
        unmatched.withColumn("has_receipt", lit(False)),
    )


def join_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Join each online sale line to the directory rows matching the card on its receipt."""
    return replicate_rows(_purchases(Tables(spark, source)), "lines")


def _purchases(tables: Tables) -> DataFrame:
    purchases = count_online_purchase_lines(
        tables.client_cards, tables.receipts, tables.online_sales
    )
    return purchases.select("push_id", "createdate", "id_check", "lines")


def distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct online buyer IDs, plus one null if a card with no account bought online."""
    return CampaignData(spark, source).buyers


def anti_join_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the directory rows of customers who never bought online.

    The result is empty if any buyer has a null ID.
    """
    directory = Tables(spark, source).client_cards.select(*DIRECTORY_COLUMNS)
    return BuyerExclusion(distinct_buyers(spark, source)).apply(directory)


def join_online_purchases(customers: DataFrame, tables: Tables) -> DataFrame:
    """Join a customer list to online sale lines by ID. A correct list has no matches."""
    customers = customers.selectExpr("push_id", "createdate AS listed_createdate")
    purchases = _purchases(tables).withColumnRenamed("createdate", "card_createdate")
    return replicate_rows(tiled_join(customers, purchases, "push_id"), "lines")


def audit_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Join each enrolled customer's sign-ups to their online purchases."""
    tables = Tables(spark, source)
    signups = tables.client_cards.select("push_id", "createdate").distinct()
    return join_online_purchases(semi_join(signups, tables.registry, "push_id"), tables)


def untraced_online_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return online orders that match no customer ID, with the reason their furthest match fails.

    These buyers can't be identified and may still receive first-order offers.
    """
    tables = Tables(spark, source)
    orders = (
        drop_null_receipt_ids(tables.online_sales)
        .groupBy("id_check")
        .agg(count("*").alias("sale_rows"), F.min("loaded_at").alias("first_loaded_at"))
    )
    cards = (
        drop_null_cards(tables.client_cards)
        .groupBy("card_number")
        .agg(bool_or(col("push_id").isNotNull()).alias("has_id"))
    )
    match_depth = (
        when(col("has_id"), len(UNMATCHED_REASONS))
        .when(~col("has_id"), UNMATCHED_REASONS.index("no_id"))
        .when(col("card_number").isNotNull(), UNMATCHED_REASONS.index("unknown_card"))
        .otherwise(UNMATCHED_REASONS.index("no_card"))
    )
    receipts = lookup_join(
        drop_null_receipt_ids(tables.receipts), orders, "id_check", "left_semi"
    )
    best_matches = (
        lookup_join(receipts, cards, "card_number", "left")
        .groupBy("id_check")
        .agg(F.max(match_depth).alias("links"))
    )
    return (
        orders.join(best_matches, "id_check", "left")
        .withColumn(
            "reason", get(lit(list(UNMATCHED_REASONS)), coalesce("links", lit(0)))
        )
        .filter("reason IS NOT NULL")
        .select("id_check", "reason", "sale_rows", "first_loaded_at")
    )
