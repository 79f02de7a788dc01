"""Reports on the messaging service's log, which has one row per attempt to notify an ID."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    make_dt_interval,
    struct,
    try_divide,
    when,
)

from firstcart.functions.aggregates import sum_where
from firstcart.functions.audiences import assign_audience
from firstcart.functions.dates import to_calendar_date, start_of_day
from firstcart.operators.frames import (
    repartition_by_size,
    union_by_name,
    fill_missing_counts,
)
from firstcart.operators.joins import lookup_join
from firstcart.operators.offers import SLOT_KEYS, get_validated_offers
from firstcart.plans.data import CampaignData
from firstcart.plans.timeline.history import (
    estimate_max_contacts,
    reconstruct_contact_history,
)
from firstcart.settings import AS_OF, FIRST_RUN, ROUNDS, STEP_SPACING
from firstcart.sources.tables import SCHEMAS, STATUSES, Source
from firstcart.storage.folders import create_scratch_folder
from firstcart.storage.stored_table import StoredTable

SEND_KEY = ("send_date", "round_no", "step", "push_id")

DIFFERENCES_SCHEMA = (
    "send_date date, round_no int, step int, push_id bigint, "
    "due bigint, sent bigint, failed bigint, issue string"
)


def offer_response(spark: SparkSession, source: Source) -> DataFrame:
    """Return sent ``messages``, attributed first online ``orders`` and conversion rate per slot.

    Attribution is last-touch: an order is credited to the customer's latest message at or before
    it, and only if it was placed before the next step is due. Timestamp ties are broken by the
    highest message ID.
    """
    data = CampaignData(spark, source)
    round_no, step = col("round_no"), col("step")
    is_reachable = reduce(
        or_, [(round_no == r.number) & step.isin(*r.steps) for r in ROUNDS]
    )
    sent = data.message_log.filter(is_reachable & (col("status") == "sent")).dropna()

    messages = sent.select("message_id", round_no, step, assign_audience()).distinct()
    latest_message = F.max(struct("sent_at", "message_id", round_no, step)).alias(
        "latest"
    )
    attributed_orders = (
        lookup_join(
            sent,
            data.first_purchases,
            "push_id",
            also=expr("sent_at <= first_purchase_at"),
        )
        .groupBy("push_id", "first_purchase_at")
        .agg(latest_message)
        .select(assign_audience(), "first_purchase_at", "latest.*")
        .filter(col("first_purchase_at") < col("sent_at") + _time_to_next_step())
    )
    counts = (
        union_by_name(
            messages, attributed_orders.select(*SLOT_KEYS, "first_purchase_at")
        )
        .groupBy(*SLOT_KEYS)
        .agg(
            count("message_id").alias("messages"),
            count("first_purchase_at").alias("orders"),
        )
    )
    rate = try_divide("orders", "messages").alias("rate")
    return fill_missing_counts(
        get_validated_offers(data.offer_sheet), counts, SLOT_KEYS
    ).select(round_no, step, "audience", "offer", "messages", "orders", rate)


def send_reconciliation(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_run: date = FIRST_RUN,
    folder: str | None = None,
) -> DataFrame:
    """Return mismatches between the messages scheduled for and sent to each ID before ``as_of``.

    ``issue`` is 'unexpected' if none were due, 'surplus' if more were sent than due, 'failed' if
    fewer were sent and an attempt failed, and 'unsent' otherwise. The differences and rejected
    attempts (see ``get_rejected_attempts_table``) are written under ``folder``, which defaults to
    a scratch folder. No registry or export is read or modified.
    """
    data = CampaignData(spark, source)
    folder = folder or create_scratch_folder(spark, "reconciliation")
    message_log = data.message_log
    null_reasons = [when(isnull(name), f"null_{name}") for name in message_log.columns]
    status_reason = when(~col("status").isin(*STATUSES), "unknown_status")
    message_log = message_log.withColumn(
        "reason", coalesce(*null_reasons, status_reason)
    )
    get_rejected_attempts_table(spark, folder).replace(
        message_log.filter("reason IS NOT NULL").distinct()
    )

    attempts = message_log.filter("reason IS NULL").filter(
        col("sent_at") < start_of_day(as_of)
    )
    contacts = reconstruct_contact_history(
        data, get_validated_offers(data.offer_sheet), first_run, as_of - timedelta(1)
    )
    combined_df = union_by_name(
        attempts.withColumn("send_date", to_calendar_date("sent_at")),
        contacts.withColumns({"send_date": col("run_date"), "status": lit("due")}),
    )
    # Keys are nearly unique within each input, so skip partial aggregation by repartitioning first.
    combined_df = repartition_by_size(
        combined_df, message_log.count() + estimate_max_contacts(data), *SEND_KEY
    )
    deduplicated_df = combined_df.groupBy(
        *SEND_KEY, "status", "message_id", "sent_at"
    ).count()
    due_count = sum_where("count", col("status") == "due").alias("due")
    status_counts = [
        count_if(col("status") == status).alias(status) for status in STATUSES
    ]
    issue = (
        when(col("due") == 0, "unexpected")
        .when(col("sent") > col("due"), "surplus")
        .when(col("failed") > 0, "failed")
        .otherwise("unsent")
    )
    differences = StoredTable(spark, f"{folder}/differences", DIFFERENCES_SCHEMA)
    send_counts = deduplicated_df.groupBy(*SEND_KEY).agg(due_count, *status_counts)
    differences.replace(send_counts.filter("sent != due").withColumn("issue", issue))
    return differences.read()


def get_rejected_attempts_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the last reconciliation's quarantine table in ``folder``, with a ``reason`` per row."""
    return StoredTable(
        spark, f"{folder}/quarantine", f"{SCHEMAS['message_log']}, reason string"
    )


def _time_to_next_step() -> Column:
    steps_until_next = STEP_SPACING - col("step") % STEP_SPACING
    days_by_round = [
        when(col("round_no") == r.number, steps_until_next * r.days_per_step)
        for r in ROUNDS
    ]
    return make_dt_interval(coalesce(*days_by_round))
