"""Streaming jobs over client directory rows. Results do not depend on input order or batching."""

import math
import time
from collections.abc import Callable
from contextlib import ExitStack, closing
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import (
    arrived_before_enrollment_run,
    to_calendar_date,
    enrollment_date,
)
from firstcart.functions.schedule import is_in_round_window
from firstcart.operators.customers import (
    filter_valid_signups,
    filter_by_enrollment_date,
)
from firstcart.operators.frames import repartition_for_write, union_by_name
from firstcart.operators.joins import lookup_join, semi_join
from firstcart.operators.keys import KeySet
from firstcart.operators.offers import get_validated_offers
from firstcart.operators.outcomes import with_enrollment
from firstcart.operators.recipients import get_due_signups, inner_join_offers
from firstcart.plans.data import CampaignData
from firstcart.settings import AS_OF, ROUND_ONE
from firstcart.sources.exports import LIST_PARTITION_COLUMNS
from firstcart.sources.registry import Registry
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialized, create_scratch_folder
from firstcart.storage.stored_table import StoredTable, keep_latest_by_key
from firstcart.streaming.feeds import Inbox, StreamJob, first_sightings, replay

BUYERS_MAX_AGE = timedelta(minutes=15)

SIGNUP_KEY = ["push_id", "createdate"]

DUE_SCHEMA = (
    "push_id bigint, createdate timestamp_ntz, round_no int, audience int, step int"
)
RECIPIENTS_SCHEMA = (
    "push_id bigint, createdate timestamp_ntz, audience int, step int, offer string"
)
COUNTS_SCHEMA = (
    "signup_date date, audience int, signups bigint, on_time bigint, late bigint"
)

# Returns the current ``push_id`` values of a list. Jobs call it once per micro-batch.
IdProvider = Callable[[], DataFrame]


class Enrollment(StreamJob):
    """Enrolls each non-buyer whose sign-up arrives before the run on its enrollment date.

    The registry serves as the state, so membership never expires and no ID is stored twice.
    If ``last_run`` is set, sign-ups with a later enrollment date are skipped.
    """

    def __init__(
        self,
        folder: str,
        registry: Registry,
        buyers: IdProvider,
        last_run: date | None = None,
    ):
        super().__init__(registry.spark, folder)
        self._registry = registry
        self._buyers = buyers
        self._last_run = last_run

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        signups = filter_valid_signups(inbox.feed("client_cards")).filter(
            arrived_before_enrollment_run()
        )
        if self._last_run:
            signups = signups.filter(enrollment_date() <= self._last_run)
        return signups.select("push_id").writeStream.foreachBatch(self._enroll)

    def result(self) -> DataFrame:
        return self._registry.read()

    def _enroll(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._registry.enroll(batch_df, unless_in=self._buyers())


class FirstRoundOffers(StreamJob):
    """Emits each first-round recipient for ``as_of`` exactly once as directory rows arrive.

    A due sign-up whose ID is not in the registry stays pending, because a later row may enroll
    the ID. Only sign-ups due that day are stored, and each micro-batch reads only its own IDs.
    """

    def __init__(
        self,
        folder: str,
        registry: IdProvider,
        buyers: IdProvider,
        offer_sheet: DataFrame,
        as_of: date,
    ):
        super().__init__(offer_sheet.sparkSession, folder)
        self._registry = registry
        self._buyers = buyers
        self._as_of = as_of
        self._offers = get_validated_offers(offer_sheet, [ROUND_ONE])
        self._due = StoredTable(self.spark, f"{folder}/due", DUE_SCHEMA)
        self._recipients = StoredTable(
            self.spark,
            f"{folder}/recipients",
            RECIPIENTS_SCHEMA,
            partition_by=LIST_PARTITION_COLUMNS,
        )

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        signups = inbox.feed("client_cards").filter(
            is_in_round_window(ROUND_ONE, self._as_of)
        )
        return signups.select(SIGNUP_KEY).writeStream.foreachBatch(self._list)

    def result(self) -> DataFrame:
        return self._recipients.read()

    def _list(self, batch_df: DataFrame, batch_id: int) -> None:
        new_signups = self._due.append(
            get_due_signups(batch_df, self._as_of, [ROUND_ONE]), batch_id
        )
        batch_keys = KeySet(new_signups, "push_id")
        due_signups = self._due.read(keep=batch_keys.screen).distinct()
        pending = due_signups.join(
            self._recipients.read(keep=batch_keys.screen), SIGNUP_KEY, "left_anti"
        )
        pending = lookup_join(
            pending, batch_keys.screen(self._buyers()), "push_id", "left_anti"
        )
        enrolled = union_by_name(
            batch_keys.screen(self._registry()),
            filter_by_enrollment_date(due_signups, self._as_of),
        )
        new_recipients = inner_join_offers(
            semi_join(pending, enrolled, "push_id"), self._offers
        )
        self._recipients.append(
            repartition_for_write(new_recipients, LIST_PARTITION_COLUMNS), batch_id
        )


class SignupCounts(StreamJob):
    """Counts total, on-time (in time for enrollment) and late sign-ups per date and audience.

    A late sign-up is reclassified if an on-time row for it is processed later. Each row is
    therefore exploded into up to two facts, "exists" and "timely", whose distinct counts only
    increase. No watermark is used, because late rows are what this job measures.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = StoredTable(
            spark,
            f"{folder}/counts",
            COUNTS_SCHEMA,
            keep_latest_by_key("signup_date", "audience"),
        )

    def writer(self, inbox: Inbox) -> DataStreamWriter:
        facts = when(
            arrived_before_enrollment_run(), lit(["exists", "timely"])
        ).otherwise(lit(["exists"]))
        counts = (
            filter_valid_signups(inbox.feed("client_cards"))
            .withColumn("fact", explode(facts))
            .select(
                "push_id", to_calendar_date("createdate").alias("signup_date"), "fact"
            )
            .transform(first_sightings)
            .groupBy("signup_date", assign_audience())
            .agg(
                count_if(col("fact") == "exists").alias("signups"),
                count_if(col("fact") == "timely").alias("on_time"),
            )
            .withColumn("late", col("signups") - col("on_time"))
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _store(self, updated_counts: DataFrame, batch_id: int) -> None:
        if self._counts.has_commit(batch_id):
            # A retried batch must still be evaluated so that Spark commits its state.
            updated_counts.write.format("noop").mode("append").save()
        else:
            self._counts.append(updated_counts, batch_id)


class BuyerCache:
    """Caches the buyers from ``source`` and reloads them once the ``max_age`` TTL expires."""

    def __init__(
        self, spark: SparkSession, source: Source, max_age: timedelta = BUYERS_MAX_AGE
    ):
        self._spark = spark
        self._source = source
        self._max_age = max_age
        self._stored = ExitStack()
        self._buyers = None
        self._expires = -math.inf

    def __call__(self) -> DataFrame:
        if time.monotonic() >= self._expires:
            self._stored.close()
            buyers = CampaignData(self._spark, self._source).buyers
            self._buyers = self._stored.enter_context(materialized(buyers, "buyers"))
            self._expires = time.monotonic() + self._max_age.total_seconds()
        return self._buyers

    def close(self) -> None:
        """Release the materialized copy and invalidate the cache."""
        self._stored.close()
        self._expires = -math.inf


def enroll_stream(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Replay the directory through ``Enrollment`` and return the registry with new IDs flagged."""
    data = CampaignData(spark, source)
    folder = create_scratch_folder(spark, "enrollment")
    registry = Registry.starting_from(data.registry, f"{folder}/registry")
    with closing(BuyerCache(spark, source)) as buyers:
        job = Enrollment(folder, registry, buyers, last_run=as_of)
        updated_registry = with_enrollment(
            replay(job, client_cards=data.client_cards), data.registry
        )
    return updated_registry.selectExpr("push_id", "NOT is_enrolled AS is_new")


def round_one_stream(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Replay the directory through ``FirstRoundOffers`` and return the recipients."""
    data = CampaignData(spark, source)
    folder = create_scratch_folder(spark, "first-round")
    with closing(BuyerCache(spark, source)) as buyers:
        job = FirstRoundOffers(
            folder, lambda: data.registry, buyers, data.offer_sheet, as_of
        )
        return replay(job, client_cards=data.client_cards)


def signup_counts_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the directory through ``SignupCounts`` and return the counts."""
    job = SignupCounts(spark, create_scratch_folder(spark, "signup-counts"))
    return replay(job, client_cards=Tables(spark, source).client_cards)
