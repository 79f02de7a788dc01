"""Joins from customers to online orders: directory to receipts by card, then to sales by receipt ID.

Both joins are many-to-many, and one card may hold a third of all receipts. Rows are therefore
aggregated after each join, before the next one.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from firstcart.functions.dates import start_of_day
from firstcart.operators.customers import filter_linked_cards
from firstcart.operators.frames import union_by_name
from firstcart.operators.joins import (
    find_frequent_keys,
    lookup_join,
    semi_join,
    salted_join,
)
from firstcart.operators.keys import KeySet
from firstcart.storage.folders import materialize


def drop_null_receipt_ids(df: DataFrame) -> DataFrame:
    """Drop receipts or sale lines with a null ``id_check``."""
    return df.filter("id_check IS NOT NULL")


def drop_null_cards(df: DataFrame) -> DataFrame:
    """Drop receipts or directory rows with a null ``card_number``."""
    return df.filter("card_number IS NOT NULL")


def get_online_orders(sales: DataFrame) -> DataFrame:
    """Return each online ``id_check`` with the load time of its first line as ``order_seen_at``."""
    return (
        drop_null_receipt_ids(sales)
        .groupBy("id_check")
        .agg(F.min("loaded_at").alias("order_seen_at"))
    )


def with_online_flag(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the ``is_online`` flag to ``receipts``."""
    orders = (
        drop_null_receipt_ids(sales)
        .select("id_check")
        .distinct()
        .withColumn("is_online", lit(True))
    )
    return lookup_join(receipts, orders, "id_check", "left").fillna(
        {"is_online": False}
    )


def get_online_cards(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the distinct ``card_number`` values that have an online receipt."""
    online_receipts = semi_join(
        drop_null_cards(drop_null_receipt_ids(receipts)), sales, "id_check"
    )
    return online_receipts.select("card_number").distinct()


def find_buyers(
    directory: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each distinct ``push_id``, including null, with an online receipt on any of its cards."""
    cardholders = lookup_join(
        drop_null_cards(directory),
        get_online_cards(receipts, sales),
        "card_number",
        "left_semi",
    )
    return cardholders.select("push_id").distinct()


def find_buyers_among(
    customers: DataFrame, directory: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Run ``find_buyers`` for only the IDs that can affect ``customers``: their own and the null ID.

    Receipts are filtered to the cards of these IDs before being shuffled for the join with sales.
    """
    cards = drop_null_cards(directory).select("push_id", "card_number")
    cards = union_by_name(
        semi_join(cards, customers, "push_id"), cards.filter("push_id IS NULL")
    )
    cards = materialize(cards, "relevant-cards")
    return find_buyers(cards, KeySet(cards, "card_number").screen(receipts), sales)


def first_purchases(
    directory: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
    cutoff_date: date | None = None,
) -> DataFrame:
    """Return, per non-null buyer ID, the first purchase time and when a purchase became known.

    ``first_purchase_at`` is the earliest non-null time on an online receipt, if any. ``known_at`` is
    the earliest time by which a matching directory row, receipt and sale line had all been loaded.
    If ``cutoff_date`` is given, the result also has ``seen_purchase_at``: the first purchase time
    based only on rows loaded before that date.
    """
    all_loaded_at = greatest("loaded_at", "known_at")
    agg_exprs = [
        F.min("first_purchase_at").alias("first_purchase_at"),
        F.min(all_loaded_at).alias("known_at"),
    ]
    if cutoff_date:
        seen_purchase_at = when(
            all_loaded_at < start_of_day(cutoff_date), col("seen_purchase_at")
        )
        agg_exprs.append(F.min(seen_purchase_at).alias("seen_purchase_at"))

    online_receipts = lookup_join(
        drop_null_cards(drop_null_receipt_ids(receipts)),
        get_online_orders(sales),
        "id_check",
    ).selectExpr(
        "card_number",
        "loaded_at",
        "order_seen_at AS known_at",
        "check_time AS first_purchase_at",
        "check_time AS seen_purchase_at",
    )
    card_purchases = online_receipts.groupBy("card_number").agg(*agg_exprs)
    return (
        lookup_join(filter_linked_cards(directory), card_purchases, "card_number")
        .groupBy("push_id")
        .agg(*agg_exprs)
    )


def latest_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts to the latest version per ``id_check`` and ``card_number``.

    Versions are ranked by ``loaded_at``, then ``amount``, then ``check_time``, descending with
    nulls last.
    """
    latest_version = F.max(struct("loaded_at", "amount", "check_time")).alias("version")
    latest_df = receipts.groupBy("id_check", "card_number").agg(latest_version)
    return latest_df.select(
        "id_check",
        "card_number",
        "version.check_time",
        "version.amount",
        "version.loaded_at",
    )


def count_online_purchase_lines(
    directory: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Join each ``directory`` row to every online ``id_check`` on its card.

    ``lines`` is the number of matching (receipt row, sale line) pairs for that card and receipt.
    """
    receipts = drop_null_cards(drop_null_receipt_ids(receipts)).select(
        "id_check", "card_number"
    )
    line_counts = (
        lookup_join(receipts, sales.groupBy("id_check").count(), "id_check")
        .groupBy("card_number", "id_check")
        .agg(F.sum("count").alias("lines"))
    )
    return salted_join(
        line_counts,
        directory,
        "card_number",
        find_frequent_keys(receipts, "card_number"),
    )
