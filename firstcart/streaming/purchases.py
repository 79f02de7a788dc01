"""Streaming jobs that consume receipts or online sale lines."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstcart.operators.joins import lookup_join
from firstcart.operators.keys import materialized_with_keys
from firstcart.operators.purchases import (
    drop_null_cards,
    latest_receipts,
    drop_null_receipt_ids,
    get_online_orders,
)
from firstcart.plans.upkeep.buyers import BuyerTable, get_card_holders
from firstcart.sources.tables import SCHEMAS, Source, Tables
from firstcart.storage.folders import materialize, create_scratch_folder
from firstcart.storage.stored_table import StoredTable
from firstcart.streaming.feeds import Inbox, StreamJob, replay


class BuyerTableUpdater(StreamJob):
    """Updates a ``BuyerTable`` from sale lines, which may be out of order or arbitrarily late."""

    def __init__(self, folder: str, directory: DataFrame, receipts: DataFrame):
        super().__init__(directory.sparkSession, folder)
        self._holders = materialize(get_card_holders(directory), "holders")
        self._receipts = drop_null_cards(drop_null_receipt_ids(receipts)).drop("amount")
        self._buyers = BuyerTable(self.spark, folder)

    def start(self, inbox: Inbox, every: str | None = None) -> StreamingQuery:
        # Sorting costs two scans and a shuffle, so skip it for single-batch runs.
        if every or inbox.max_batch_bytes:
            self._receipts = self._sorted_receipts
        return super().start(inbox, every)

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        return inbox.feed("online_sales").writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self._buyers.read().drop("known_at")

    @cached_property
    def _sorted_receipts(self) -> DataFrame:
        """Receipts materialized in ID order, so each batch reads only the pages with its orders."""
        return materialize(self._receipts.orderBy("id_check"), "receipts")

    def _update(self, sales: DataFrame, number: int) -> None:
        orders = get_online_orders(sales)
        with materialized_with_keys(orders, "orders", "id_check") as (
            orders,
            order_keys,
        ):
            matches = lookup_join(
                order_keys.seek_before_join(self._receipts), orders, "id_check"
            )
            self._buyers.update(number, matches, self._holders)


class ReceiptIngest(StreamJob):
    """Upserts the latest version of each receipt and quarantines rows with a null receipt ID.

    Versions are ranked by their column values, so the result does not depend on processing order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = SCHEMAS["receipts"]
        self._receipts = StoredTable(
            spark, f"{folder}/receipts", schema, merge=latest_receipts
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", schema)

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        return inbox.feed("receipts").writeStream.foreachBatch(self._ingest)

    def result(self) -> DataFrame:
        return self._receipts.read()

    def _ingest(self, batch_df: DataFrame, number: int) -> None:
        self._receipts.append(latest_receipts(drop_null_receipt_ids(batch_df)), number)
        self.quarantine.append(batch_df.filter("id_check IS NULL"), number)


def buyers_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all sale lines through ``BuyerTableUpdater`` and return the buyers."""
    tables = Tables(spark, source)
    job = BuyerTableUpdater(
        create_scratch_folder(spark, "live-buyers"),
        tables.client_cards,
        tables.receipts,
    )
    return replay(job, online_sales=tables.online_sales)


def receipts_ingest_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all receipt versions through ``ReceiptIngest`` and return the cleaned receipts."""
    job = ReceiptIngest(spark, create_scratch_folder(spark, "receipt-ingest"))
    return replay(job, receipts=Tables(spark, source).receipts)
