"""An incrementally updated table of online buyers, so daily runs needn't rescan all purchases."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    xxhash64,
)

from firstcart.errors import FolderError
from firstcart.operators.customers import drop_null_ids
from firstcart.operators.frames import split_by_time, union_by_name
from firstcart.operators.joins import lookup_join
from firstcart.operators.keys import KeySet, append_with_keys, materialized_with_keys
from firstcart.operators.purchases import (
    drop_null_cards,
    drop_null_receipt_ids,
    get_online_orders,
)
from firstcart.settings import AS_OF
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialized, create_scratch_folder
from firstcart.storage.stored_table import StoredTable, keep_latest_by_key

_TIMESTAMP_FIELDS = (
    "first_purchase_at timestamp_ntz, last_purchase_at timestamp_ntz, "
    "first_seen_at timestamp_ntz, known_at timestamp_ntz"
)
BUYERS_SCHEMA = f"push_id bigint, online_receipts bigint, {_TIMESTAMP_FIELDS}"
CARDS_SCHEMA = f"card_number bigint, receipts bigint, {_TIMESTAMP_FIELDS}"
PURCHASES_SCHEMA = "id_check bigint, card_number bigint"
HOLDERS_SCHEMA = "card_number bigint, push_id bigint, card_seen_at timestamp_ntz"
RECEIPTS_SCHEMA = "id_check bigint, card_number bigint, check_time timestamp_ntz, loaded_at timestamp_ntz"
ORDERS_SCHEMA = "id_check bigint, order_seen_at timestamp_ntz"


class BuyerTable:
    """The buyer table stored in ``folder``, along with the per-card totals used to update it.

    An update looks up only the receipt IDs, cards and customer IDs it affects. A card's earlier
    receipts are not reread, except for the few shared with another card, which could be
    double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._purchases = _get_table_sorted_by_receipt(
            spark, f"{folder}/purchases", PURCHASES_SCHEMA
        )
        self._cards = StoredTable(
            spark, f"{folder}/cards", CARDS_SCHEMA, _aggregate_by_card
        )
        self._shared = StoredTable(spark, f"{folder}/shared", PURCHASES_SCHEMA)
        self._buyers = StoredTable(
            spark, f"{folder}/buyers", BUYERS_SCHEMA, keep_latest_by_key("push_id")
        )

    def read(self) -> DataFrame:
        """Return one row per buyer with a non-null ID, as of the last completed update."""
        return drop_null_ids(self._buyers.read())

    def ids(self) -> DataFrame:
        """Return each buyer's ``push_id``, plus a null if a card with no account bought online."""
        return self._buyers.read().select("push_id")

    def require(self) -> "BuyerTable":
        """Return this table, or raise ``FolderError`` if it has never been updated.

        An uninitialized table would otherwise be mistaken for one with no buyers.
        """
        if not self._buyers.commits():
            raise FolderError(f"no buyer table in {self._buyers.folder}")
        return self

    def has_update(self, number: int) -> bool:
        """Return whether update ``number`` has been committed."""
        return self._buyers.has_commit(number)

    def update(
        self,
        number: int,
        matches: DataFrame,
        holders: DataFrame,
        new_holders: DataFrame | None = None,
    ) -> None:
        """Upsert only the buyers affected by new online receipts or new cards.

        Args:
            matches: Newly matched receipt rows, with their order's ``order_seen_at``.
            holders: All ``get_card_holders`` rows so far; may contain duplicates across loads.
            new_holders: The new or changed rows of ``holders``.
        """
        changed_cards = self._add_purchases(number, matches)
        affected_holders = changed_cards.screen(holders)
        if not self._buyers.commits():
            # Initial load: no card has earlier purchases, so the holders' other cards add nothing.
            self._add_buyers(number, affected_holders)
            return
        if new_holders is not None:
            affected_holders = union_by_name(affected_holders, new_holders)
        with materialized_with_keys(affected_holders, "affected", "push_id") as (
            affected_holders,
            affected_ids,
        ):
            self._add_buyers(
                number,
                union_by_name(
                    affected_ids.screen(holders),
                    affected_holders.filter("push_id IS NULL"),
                ),
            )

    def _add_buyers(self, number: int, holders: DataFrame) -> None:
        """Upsert the totals for ``holders``, which must include all their cards with purchases."""
        unique_holders = _deduplicate_holders(holders)
        with materialized_with_keys(unique_holders, "holders", "card_number") as (
            unique_holders,
            card_keys,
        ):
            card_totals = self._cards.read(keep=card_keys.before_join)
            has_shared_receipts = not self._shared.read().isEmpty()
            shared_receipts = (
                self._shared.read(keep=card_keys.before_join)
                if has_shared_receipts
                else None
            )
            self._buyers.append(
                _buyer_totals(unique_holders, card_totals, shared_receipts), number
            )

    def _add_purchases(self, number: int, matches: DataFrame) -> KeySet:
        """Append new (receipt ID, card) pairs and return the card numbers in ``matches``."""
        incoming = _matches_to_purchases(matches)
        with materialized_with_keys(incoming, "matches", "id_check") as (
            incoming,
            receipt_keys,
        ):
            existing = self._purchases.read(before=number, keep=receipt_keys.seek)
            # Only incoming rows have timestamps, so a null marks a pair that is already stored.
            is_new = bool_and(col("known_at").isNotNull()).alias("is_new")
            purchases = union_by_name(incoming, existing).groupBy(
                "id_check", "card_number"
            )
            with materialized(
                purchases.agg(is_new, *_time_bound_aggregates()), "purchases"
            ) as purchases:
                self._purchases.append(purchases.filter("is_new"), number)
                self._shared.append(_find_newly_shared_receipts(purchases), number)
                receipt_deltas = purchases.withColumn(
                    "receipts", col("is_new").cast("int")
                )
                card_deltas = _aggregate_by_card(
                    receipt_deltas.filter("known_at IS NOT NULL")
                )
                _, card_keys = append_with_keys(
                    self._cards, card_deltas, number, "card_number"
                )
                return card_keys


class IncrementalBuyerLoader:
    """Updates a ``BuyerTable`` from numbered loads of the directory, receipts and sales.

    The directory, receipt and sale rows of a purchase may arrive in different loads and in any
    order, so the join keys from earlier loads are stored alongside the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.buyers = BuyerTable(spark, folder)
        self._holders = StoredTable(spark, f"{folder}/holders", HOLDERS_SCHEMA)
        self._receipts = _get_table_sorted_by_receipt(
            spark, f"{folder}/receipts", RECEIPTS_SCHEMA
        )
        self._orders = _get_table_sorted_by_receipt(
            spark, f"{folder}/orders", ORDERS_SCHEMA
        )

    def apply(
        self, number: int, directory: DataFrame, receipts: DataFrame, sales: DataFrame
    ) -> None:
        """Merge load ``number``, skipping it if already completed and resuming it if interrupted.

        Raises:
            FolderError: Another load was interrupted, or one with a higher number has been merged.
        """
        if self.buyers.has_update(number):
            return
        for last_commit in self._holders.commits()[-1:]:
            if last_commit.number != number and not self.buyers.has_update(
                last_commit.number
            ):
                raise FolderError(
                    f"load {last_commit.number} was interrupted; merge it again first"
                )
        new_holders = self._holders.append(get_card_holders(directory), number)
        new_receipts, receipt_keys = append_with_keys(
            self._receipts,
            drop_null_cards(drop_null_receipt_ids(receipts)),
            number,
            "id_check",
        )
        new_orders, order_keys = append_with_keys(
            self._orders, get_online_orders(sales), number, "id_check"
        )
        orders = self._orders.read(keep=receipt_keys.seek_before_join)
        earlier_receipts = self._receipts.read(
            before=number, keep=order_keys.seek_before_join
        )
        matches = union_by_name(
            lookup_join(new_receipts, orders, "id_check"),
            lookup_join(earlier_receipts, new_orders, "id_check"),
        )
        self.buyers.update(number, matches, self._holders.read(), new_holders)


def buyers_incremental(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Build and return the buyer table using three incremental loads.

    The inputs are split by load time at the start of yesterday's month and at yesterday.
    """
    tables = Tables(spark, source)
    yesterday = as_of - timedelta(days=1)
    cutoffs = (yesterday.replace(day=1), yesterday)
    loader = IncrementalBuyerLoader(spark, create_scratch_folder(spark, "buyer-table"))
    inputs = (tables.client_cards, tables.receipts, tables.online_sales)
    splits = [split_by_time(df, "loaded_at", cutoffs) for df in inputs]
    for number, load in enumerate(zip(*splits)):
        loader.apply(number, *load)
    return loader.buyers.read().select(
        "push_id", "online_receipts", "first_purchase_at", "known_at"
    )


def get_card_holders(directory: DataFrame) -> DataFrame:
    """Return each distinct (ID, card) pair with its earliest load time.

    A card with no account has a null ID.
    """
    return _deduplicate_holders(
        drop_null_cards(directory).withColumnRenamed("loaded_at", "card_seen_at")
    )


def _get_table_sorted_by_receipt(
    spark: SparkSession, folder: str, schema: str
) -> StoredTable:
    """Return a table clustered by receipt ID. IDs increase, so each load touches few pages."""
    return StoredTable(spark, folder, schema, cluster_by="id_check")


def _deduplicate_holders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("push_id", "card_number").agg(
        F.min("card_seen_at").alias("card_seen_at")
    )


def _matches_to_purchases(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "card_number",
        "id_check",
        "check_time AS first_purchase_at",
        "check_time AS last_purchase_at",
        "order_seen_at AS first_seen_at",
        "greatest(loaded_at, order_seen_at) AS known_at",
    )


def _time_bound_aggregates() -> list[Column]:
    return [
        F.min("first_purchase_at").alias("first_purchase_at"),
        F.max("last_purchase_at").alias("last_purchase_at"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.min("known_at").alias("known_at"),
    ]


def _aggregate_by_card(rows: DataFrame) -> DataFrame:
    return rows.groupBy("card_number").agg(
        F.sum("receipts").alias("receipts"), *_time_bound_aggregates()
    )


def _find_newly_shared_receipts(purchases: DataFrame) -> DataFrame:
    """Return purchases whose receipt ID is on multiple cards, unless already recorded as shared."""
    card_counts = purchases.groupBy("id_check").agg(
        count("*").alias("cards"), count_if(~col("is_new")).alias("earlier_cards")
    )
    shared_receipts = lookup_join(
        purchases, card_counts.filter("cards > 1"), "id_check"
    )
    return shared_receipts.filter("is_new OR earlier_cards = 1")


def _buyer_totals(
    holders: DataFrame, cards: DataFrame, shared_receipts: DataFrame | None
) -> DataFrame:
    """Roll up per-card totals to each holder, avoiding a join of holders to all their receipts."""
    subtotals = lookup_join(holders, cards, "card_number")
    subtotals = subtotals.withColumn("known_at", greatest("known_at", "card_seen_at"))
    if shared_receipts is not None:
        subtotals = union_by_name(
            subtotals,
            _compute_double_count_adjustments(drop_null_ids(holders), shared_receipts),
        )
    return subtotals.groupBy("push_id").agg(
        F.sum("receipts").alias("online_receipts"), *_time_bound_aggregates()
    )


def _compute_double_count_adjustments(
    holders: DataFrame, shared_receipts: DataFrame
) -> DataFrame:
    """Return ``push_id`` and ``receipts`` rows that offset double counting across an ID's cards.

    Receipts on the same set of cards form one group, weighted by receipt count. Each holder's
    cards are expanded to their groups, except the card with the most groups. That one may be a
    house card (a skewed key), so it is only probed for matches.
    """
    # Spark reuses an exchange only if its consumers need the same rows and columns. Drop null cards
    # up front, since the joins would infer that filter for only some of the consumers.
    holders = drop_null_cards(holders)
    shared_receipts = drop_null_cards(shared_receipts)
    checksums = [bit_xor(xxhash64(lit(seed), "card_number")) for seed in range(2)]
    card_set_hashes = shared_receipts.groupBy("id_check").agg(
        array(*checksums).alias("cards")
    )
    groups = (
        lookup_join(shared_receipts, card_set_hashes, "id_check")
        .groupBy("card_number", "cards")
        .count()
    )

    holders = lookup_join(
        holders, groups.groupBy("card_number").agg(count("*").alias("n")), "card_number"
    )
    top_card = max_by("card_number", struct("n", "card_number")).alias("busiest")
    top_card_lookup = groups.selectExpr(
        "card_number AS busiest", "cards", "count AS also"
    )
    return (
        lookup_join(holders, holders.groupBy("push_id").agg(top_card), "push_id")
        .filter("card_number != busiest")
        .join(groups, "card_number")
        .groupBy("push_id", "busiest", "cards", "count")
        .agg(count("*").alias("times"))
        .join(top_card_lookup, ["busiest", "cards"], "left")
        .selectExpr("push_id", "count * (1 - times) - coalesce(also, 0) AS receipts")
    )
