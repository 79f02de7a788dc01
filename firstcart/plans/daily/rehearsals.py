"""Dry runs of the daily job.

Each runs the real job, including registry writes and exports, in a new scratch folder and returns
the result. Use them to preview a run without affecting a live deployment.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstcart.functions.cells import format_step_label
from firstcart.functions.dates import to_calendar_date
from firstcart.operators.customers import filter_by_enrollment_date, drop_null_ids
from firstcart.operators.exclusion import BuyerExclusion
from firstcart.operators.frames import union_by_name
from firstcart.operators.purchases import find_buyers_among, find_buyers
from firstcart.operators.recipients import get_due_signups
from firstcart.plans.daily.run import Site, enroll_days, run_day
from firstcart.plans.data import CampaignData
from firstcart.settings import (
    AS_OF,
    FIRST_RUN,
    ROUND_ONE,
    ROUND_ONE_BY_PERIOD,
    ROUND_TWO,
    ROUNDS,
    Round,
)
from firstcart.sources.exports import read_upload_lists
from firstcart.sources.files import unpack_files
from firstcart.sources.registry import Registry
from firstcart.sources.tables import Source, Tables
from firstcart.sources.workbooks import read_worksheet
from firstcart.storage.folders import create_scratch_folder

HEAD_OFFICE_PLAN = "plans/main.xlsx"


class DryRunEnvironment:
    """A scratch environment seeded with the source's registry and no exports."""

    def __init__(self, spark: SparkSession, source: Source):
        self.data = CampaignData(spark, source)
        self.folder = create_scratch_folder(spark, "rehearsal")
        self.site = Site.under(self.folder)
        self.registry = Registry.starting_from(self.data.registry, self.site.registry)

    def run(
        self,
        as_of: date,
        rounds: Sequence[Round],
        read_offer_sheet: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Run ``rounds`` in this environment, using the source's live worksheet by default."""
        read_offer_sheet = read_offer_sheet or (lambda: self.data.offer_sheet)
        directory = self.data.client_cards
        exclusion = self._exclusion_for(get_due_signups(directory, as_of, rounds))
        return run_day(directory, exclusion, read_offer_sheet, self.site, as_of, rounds)

    def enroll(self, first_run: date, last_run: date) -> DataFrame:
        """Run only the enrollment stage for the given run dates and return the added IDs."""
        directory = self.data.client_cards
        exclusion = self._exclusion_for(
            filter_by_enrollment_date(directory, first_run, last_run)
        )
        return enroll_days(directory, exclusion, self.registry, first_run, last_run)

    def _exclusion_for(self, customers: DataFrame) -> BuyerExclusion:
        data = self.data
        buyers = find_buyers_among(
            customers, data.client_cards, data.receipts, data.online_sales
        )
        return BuyerExclusion(buyers)


def round_one(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Dry-run the first round, which sends offers to enrolled non-buyers on days 1 to 60.

    Yesterday's sign-ups are enrolled first, so they get their day-one offer in the same run.
    """
    return _format_recipients(DryRunEnvironment(spark, source).run(as_of, [ROUND_ONE]))


def round_two(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Dry-run the second round, which sends offers half as often 60 to 120 days after sign-up."""
    return DryRunEnvironment(spark, source).run(as_of, [ROUND_TWO]).drop("round_no")


def round_one_by_period(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Dry-run the first round, sending the current three-day period's offer every day."""
    return (
        DryRunEnvironment(spark, source)
        .run(as_of, [ROUND_ONE_BY_PERIOD])
        .drop("round_no")
    )


def daily_run(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    plan: str = HEAD_OFFICE_PLAN,
) -> DataFrame:
    """Dry-run both rounds end to end, reading offers from the ``plan`` workbook file."""
    env = DryRunEnvironment(spark, source)
    workbook = env.data.offer_workbooks.filter(col("path") == plan)
    unpack_files(workbook.withColumn("path", lit("offers.xlsx")), env.folder)
    workbook_path = f"{env.folder}/offers.xlsx"
    return env.run(as_of, ROUNDS, lambda: read_worksheet(spark, workbook_path))


def round_one_first_run(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Dry-run the first round as a new deployment, using ``trial_cards`` and no prior registry."""
    tables = Tables(spark, source)
    site = Site.under(create_scratch_folder(spark, "first-run"))
    directory = tables.trial_cards
    exclusion = BuyerExclusion(
        find_buyers(directory, tables.receipts, tables.online_sales)
    )
    recipients = run_day(
        directory, exclusion, lambda: tables.offer_sheet, site, as_of, [ROUND_ONE]
    )
    return _format_recipients(recipients)


def round_one_restart(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Simulate failure recovery: run yesterday's job, interrupt today's after enrollment and retry.

    Returns the persisted state: the registry IDs and the upload list rows.
    """

    def simulate_failure() -> DataFrame:
        raise InterruptedError("recovery drill")

    env = DryRunEnvironment(spark, source)
    env.run(as_of - timedelta(days=1), [ROUND_ONE])
    with suppress(InterruptedError):
        env.run(as_of, [ROUND_ONE], read_offer_sheet=simulate_failure)
    env.run(as_of, [ROUND_ONE])

    enrolled = drop_null_ids(env.registry.read())
    upload_lists = read_upload_lists(spark, env.site.upload_lists)
    return union_by_name(
        enrolled.select(lit("registry").alias("store"), "*"),
        upload_lists.select(lit("list").alias("store"), "*"),
    )


def enroll_cohort(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the saved registry after the ``as_of`` enrollment, with ``is_new`` for added IDs."""
    env = DryRunEnvironment(spark, source)
    new_ids = env.enroll(as_of, as_of)
    registry_ids = env.registry.read().join(new_ids, "push_id", "left")
    return registry_ids.select("push_id", col("run_date").isNotNull().alias("is_new"))


def enroll_backfill(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    first_run: date = FIRST_RUN,
) -> DataFrame:
    """Backfill enrollments before ``as_of`` and return each added ID with its earliest run date."""
    return DryRunEnvironment(spark, source).enroll(first_run, as_of - timedelta(days=1))


def _format_recipients(recipients: DataFrame) -> DataFrame:
    return recipients.select(
        "push_id",
        to_calendar_date("createdate").alias("signup_date"),
        "age_days",
        "audience",
        "step",
        format_step_label(col("step")).alias("step_label"),
        "offer",
    )
