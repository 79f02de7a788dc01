"""Match the receipts stream to the online sales stream, regardless of which side arrives first."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from firstcart.functions.dates import is_in_date_range, to_calendar_date, month_start
from firstcart.operators.frames import union_by_name
from firstcart.operators.joins import lookup_join
from firstcart.operators.purchases import drop_null_receipt_ids
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import create_scratch_folder
from firstcart.storage.stored_table import StoredTable
from firstcart.streaming.feeds import Inbox, StreamJob, replay

# Maximum gap between the arrival times of a matching receipt and sale line, in 24-hour periods.
MATCH_WINDOW_DAYS = 7

RECEIPTS_SCHEMA = "id_check bigint, card_number bigint, loaded_at timestamp_ntz"
ORDER_DAYS_SCHEMA = (
    "id_check bigint, loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
)

# The minimum and maximum load dates in a micro-batch.
DateRange = tuple[date, date]


class PurchaseMatches(StreamJob):
    """Appends each receipt delivery that matches a sale line, exactly once.

    New rows from each stream are joined to the other stream's stored rows within the match
    window. Unlike a stream-stream join, this aggregates and splits skewed receipt IDs as a batch
    join would, and never drops late data. Input ordered by ``loaded_at`` is not required, but is
    cheaper because each micro-batch then reads only a few days of history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._receipts = _ArrivalLog(spark, f"{folder}/receipts", RECEIPTS_SCHEMA)
        self._orders = _ArrivalLog(spark, f"{folder}/orders", ORDER_DAYS_SCHEMA)
        self._matches = _ArrivalLog(spark, f"{folder}/matches", RECEIPTS_SCHEMA)

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        events = union_by_name(
            inbox.feed("receipts").withColumn("is_sale", lit(False)),
            inbox.feed("online_sales").withColumn("is_sale", lit(True)),
        )
        events = drop_null_receipt_ids(events).select(
            "is_sale", "id_check", "card_number", "loaded_at"
        )
        return events.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self._matches.read().withColumnRenamed("loaded_at", "receipt_loaded_at")

    def _match(self, batch_df: DataFrame, number: int) -> None:
        load_date = to_calendar_date("loaded_at")
        date_bounds = (
            batch_df.groupBy("is_sale")
            .agg(F.min(load_date), F.max(load_date))
            .collect()
        )
        receipt_ranges = [
            (start, end) for is_sale, start, end in date_bounds if not is_sale
        ]
        order_ranges = [(start, end) for is_sale, start, end in date_bounds if is_sale]

        new_receipts = self._receipts.append(
            batch_df.filter("NOT is_sale").distinct(), number
        )
        new_orders = self._orders.append(
            _aggregate_orders_by_day(batch_df.filter("is_sale")), number
        )
        matches = union_by_name(
            _match_receipts_to_orders(new_receipts, self._orders.near(receipt_ranges)),
            _match_receipts_to_orders(
                self._receipts.near(order_ranges, before=number), new_orders
            ),
        )
        new_matches = matches.subtract(
            self._matches.near(receipt_ranges + order_ranges)
        )
        self._matches.append(new_matches, number)


class _ArrivalLog:
    """Append-only table partitioned by ``loaded_at`` month, for efficient date range reads."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._table = StoredTable(
            spark, folder, f"{schema}, month date", partition_by=("month",)
        )

    def append(self, df: DataFrame, number: int) -> DataFrame:
        df = df.withColumn("month", month_start("loaded_at"))
        return self._table.append(df, number).drop("month")

    def read(self) -> DataFrame:
        return self._table.read().drop("month")

    def near(
        self, date_ranges: Iterable[DateRange], before: int | None = None
    ) -> DataFrame:
        """Return the rows loaded within the match window of any of the ``date_ranges``."""
        match_window = timedelta(days=MATCH_WINDOW_DAYS)
        in_window = lit(False)
        for start, end in date_ranges:
            start = start - match_window
            end = end + match_window
            partition_filter = col("month").between(start.replace(day=1), end)
            in_window |= partition_filter & is_in_date_range("loaded_at", start, end)
        return self._table.read(before).filter(in_window).drop("month")


def _aggregate_orders_by_day(sales: DataFrame) -> DataFrame:
    """Return each order's first and last load time per day. Lines in between cannot add a match."""
    return sales.groupBy("id_check", to_calendar_date("loaded_at").alias("day")).agg(
        F.min("loaded_at").alias("loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _match_receipts_to_orders(
    receipts: DataFrame, daily_orders: DataFrame
) -> DataFrame:
    match_windows = daily_orders.selectExpr(
        "id_check",
        f"loaded_at - INTERVAL {MATCH_WINDOW_DAYS} DAYS AS earliest",
        f"last_loaded_at + INTERVAL {MATCH_WINDOW_DAYS} DAYS AS latest",
    )
    in_window = expr("loaded_at BETWEEN earliest AND latest")
    return lookup_join(receipts, match_windows, "id_check", "left_semi", in_window)


def purchase_match_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all receipts and sale lines through ``PurchaseMatches`` and return the matches."""
    tables = Tables(spark, source)
    job = PurchaseMatches(spark, create_scratch_folder(spark, "purchase-matches"))
    return replay(job, receipts=tables.receipts, online_sales=tables.online_sales)
