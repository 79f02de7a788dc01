"""Streaming job that publishes offers from saved worksheet versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from firstcart.operators.offers import (
    VERSION_KEYS,
    SLOT_KEYS,
    label_validation_error,
    unpivot_reachable_offers,
    parse_worksheets,
)
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import create_scratch_folder
from firstcart.storage.stored_table import StoredTable
from firstcart.streaming.feeds import Inbox, StreamJob, replay

PLANS_SCHEMA = (
    "path string, saved_at timestamp_ntz, "
    "offers array<struct<round_no int, audience int, step int, offer string>>"
)
QUARANTINE_SCHEMA = "path string, saved_at timestamp_ntz, reason string"


class OfferPublisher(StreamJob):
    """Publishes each plan's latest valid version and quarantines versions with invalid labels.

    All rows of a version must arrive in the same micro-batch; versions may arrive out of order.
    Each plan is stored as a single row so that it is replaced atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._plans = StoredTable(
            spark, f"{folder}/plans", PLANS_SCHEMA, _get_latest_versions
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        return inbox.feed("offer_versions").writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self._plans.read().select(*VERSION_KEYS, inline("offers"))

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = parse_worksheets(batch_df, VERSION_KEYS).withColumn(
            "reason", label_validation_error()
        )
        offers = unpivot_reachable_offers(versions.filter("reason IS NULL"))
        plans = offers.groupBy(*VERSION_KEYS).agg(
            collect_list(struct(*SLOT_KEYS, "offer")).alias("offers")
        )
        self._plans.append(_get_latest_versions(plans), batch_id)
        self.quarantine.append(versions.filter("reason IS NOT NULL"), batch_id)


def _get_latest_versions(plans: DataFrame) -> DataFrame:
    return plans.groupBy("path").agg(
        F.max("saved_at").alias("saved_at"),
        max_by("offers", "saved_at").alias("offers"),
    )


def offers_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all worksheet versions through ``OfferPublisher`` and return the published offers."""
    job = OfferPublisher(spark, create_scratch_folder(spark, "offer-publisher"))
    return replay(
        job, arrival="saved_at", offer_versions=Tables(spark, source).offer_versions
    )
