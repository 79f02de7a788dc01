"""Reports on shared and high-volume cards, which don't map to a single customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from firstcart.functions.audiences import count_distinct_audiences
from firstcart.operators.customers import get_customer_cards
from firstcart.operators.joins import find_frequent_keys, lookup_join
from firstcart.operators.purchases import (
    drop_null_cards,
    drop_null_receipt_ids,
    with_online_flag,
)
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize

HEAVY_CARD_SHARE = 0.001


def shared_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return cards with multiple holders.

    These cards can span audiences, and a single online order excludes all of their holders.
    ``excluded_holders`` counts the holders classified as buyers solely because of this card.
    """
    tables = Tables(spark, source)
    customer_cards = get_customer_cards(tables.client_cards)
    receipts = (
        drop_null_cards(drop_null_receipt_ids(tables.receipts))
        .select("id_check", "card_number")
        .distinct()
    )
    card_usage = materialize(
        with_online_flag(receipts, tables.online_sales)
        .groupBy("card_number")
        .agg(
            count("*").alias("all_receipts"),
            count_if("is_online").alias("online_receipts"),
        ),
        "card-usage",
    )
    excluded_counts = (
        lookup_join(
            customer_cards,
            card_usage.filter("online_receipts > 0"),
            "card_number",
            "left_semi",
        )
        .groupBy("push_id")
        .agg(
            count("*").alias("online_cards"), F.min("card_number").alias("card_number")
        )
        .filter("online_cards = 1")
        .groupBy("card_number")
        .agg(count("*").alias("excluded_holders"))
    )
    return (
        customer_cards.groupBy("card_number")
        .agg(count("*").alias("holders"), count_distinct_audiences().alias("audiences"))
        .filter("holders > 1")
        .join(card_usage, "card_number", "left")
        .join(excluded_counts, "card_number", "left")
        .fillna(0)
    )


def heavy_cards(
    spark: SparkSession, source: Source, share: float = HEAVY_CARD_SHARE
) -> DataFrame:
    """Return cards on more than ``share`` of receipts (store or cashier cards), with holder counts.

    A frequent-items sketch finds the heavy-hitter candidates and a second scan counts only those,
    which gives exact counts without shuffling the other cards.
    """
    tables = Tables(spark, source)
    frequent_keys = find_frequent_keys(tables.receipts, "card_number", share)
    is_candidate = col("card_number").isin(list(frequent_keys.rows))
    holder_counts = (
        get_customer_cards(tables.client_cards.filter(is_candidate))
        .groupBy("card_number")
        .agg(count("*").alias("holders"))
    )
    return (
        tables.receipts.filter(is_candidate)
        .groupBy("card_number")
        .agg(count("*").alias("receipt_rows"))
        .filter(col("receipt_rows") > frequent_keys.total * share)
        .join(holder_counts, "card_number", "left")
        .fillna(0)
    )
