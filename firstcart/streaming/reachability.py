"""Streaming job that tracks unreachable push IDs from the messaging service's log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, when
from pyspark.sql.streaming import DataStreamWriter

from firstcart.functions.dates import to_calendar_date
from firstcart.operators.frames import union_by_name
from firstcart.operators.joins import lookup_join
from firstcart.operators.keys import KeySet
from firstcart.sources.tables import STATUSES, Source, Tables
from firstcart.storage.folders import create_scratch_folder
from firstcart.storage.stored_table import StoredTable, keep_latest_by_key
from firstcart.streaming.feeds import Inbox, StreamJob, replay

MIN_FAILED_DAYS = 3

ATTEMPTS_SCHEMA = "push_id bigint, sent_at timestamp_ntz, status string"
UNREACHABLE_SCHEMA = "push_id bigint, last_sent_at timestamp_ntz, failing_since timestamp_ntz, failed_days bigint"


class UnreachableIds(StreamJob):
    """Tracks IDs with failed attempts on at least ``min_days`` dates since their last success.

    A late-arriving success clears only the failures up to its own event time. Storing each ID's
    last success and all later failures makes the result independent of arrival order and lateness.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_days: int = MIN_FAILED_DAYS
    ):
        super().__init__(spark, folder)
        self._min_days = min_days
        self._attempts = StoredTable(
            spark, f"{folder}/attempts", ATTEMPTS_SCHEMA, _prune_attempts
        )
        self._listed = StoredTable(
            spark, f"{folder}/listed", UNREACHABLE_SCHEMA, _get_current_unreachable
        )

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        attempts = (
            inbox.feed("message_log").select("push_id", "sent_at", "status").dropna()
        )
        return attempts.filter(col("status").isin(*STATUSES)).writeStream.foreachBatch(
            self._update
        )

    def result(self) -> DataFrame:
        return self._listed.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = KeySet(
            self._attempts.append(_prune_attempts(batch_df), batch_id), "push_id"
        )
        success_time = when(col("status") == "sent", col("sent_at"))
        failure_time = when(col("status") == "failed", col("sent_at"))
        delivery_stats = (
            self._attempts.read(keep=batch_keys.screen)
            .groupBy("push_id")
            .agg(
                F.max(success_time).alias("last_sent_at"),
                F.min(failure_time).alias("failing_since"),
                count_distinct(to_calendar_date(failure_time)).alias("failed_days"),
            )
        )
        unreachable = delivery_stats.filter(col("failed_days") >= self._min_days)
        recovered = self._listed.read(keep=batch_keys.screen).join(
            unreachable, "push_id", "left_anti"
        )
        self._listed.append(
            union_by_name(unreachable, recovered.select("push_id")), batch_id
        )


def _prune_attempts(attempts: DataFrame) -> DataFrame:
    """Keep each ID's last success and the distinct failures after it."""
    last_success = (
        attempts.filter("status = 'sent'")
        .groupBy("push_id")
        .agg(F.max("sent_at").alias("last"))
    )
    failures = (
        attempts.filter("status = 'failed'")
        .select("push_id", "sent_at", "status")
        .distinct()
    )
    return union_by_name(
        lookup_join(
            failures, last_success, "push_id", "left_anti", expr("sent_at <= last")
        ),
        last_success.selectExpr("push_id", "last AS sent_at", "'sent' AS status"),
    )


def _get_current_unreachable(changes: DataFrame) -> DataFrame:
    """Return the latest row per ID, unless it is a tombstone (a row with only the ID set)."""
    return keep_latest_by_key("push_id")(changes).filter("failed_days IS NOT NULL")


def unreachable_ids_stream(
    spark: SparkSession, source: Source, min_days: int = MIN_FAILED_DAYS
) -> DataFrame:
    """Replay the message log through ``UnreachableIds`` and return the unreachable IDs."""
    job = UnreachableIds(
        spark, create_scratch_folder(spark, "unreachable-ids"), min_days
    )
    return replay(job, arrival="sent_at", message_log=Tables(spark, source).message_log)
