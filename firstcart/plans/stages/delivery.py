"""Stages that join offers to candidates and write the exports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firstcart.functions.cells import format_step_label
from firstcart.plans.monitoring.today import RunPreview
from firstcart.settings import AS_OF, AUDIENCES, ROUND_ONE, ROUND_TWO, ROUNDS, Round
from firstcart.sources import exports
from firstcart.sources.tables import Source
from firstcart.storage.folders import create_scratch_folder


def lookup_offer(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Return each round's enrolled candidates with their offer.

    The offer is null between steps or if its worksheet cell is blank. First-round rows that fall
    on a step also get a ``step_label``.
    """
    label = when(col("round_no") == ROUND_ONE.number, format_step_label(col("step")))
    return (
        RunPreview(spark, source, as_of, ROUNDS)
        .candidates()
        .withColumn("step_label", label)
    )


def filter_has_offer(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the day's messages: candidates from both rounds with a non-null offer."""
    return _get_due_messages(spark, source, as_of, *ROUNDS)


def filter_audience(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    audience: int = AUDIENCES[0],
) -> DataFrame:
    """Return the day's messages from both rounds for one ``audience``."""
    messages = _get_due_messages(spark, source, as_of, *ROUNDS)
    return messages.filter(col("audience") == audience).select(*exports.DETAIL_COLUMNS)


def project_upload_layout(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return first-round recipients and their list, with the ID column renamed for upload."""
    return exports.format_for_upload(_get_due_messages(spark, source, as_of, ROUND_ONE))


def sink_audience_lists(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Write the first-round ID lists and read them back."""
    return _get_upload_lists_after_runs(spark, source, [as_of])


def sink_full_refresh(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Write yesterday's lists, overwrite them with today's, and read back the export folder."""
    return _get_upload_lists_after_runs(
        spark, source, [as_of - timedelta(days=1), as_of]
    )


def sink_audience_detail(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Write the second-round dataset for each audience and read them back."""
    folder = f"{create_scratch_folder(spark, 'stage')}/audience_details"
    exports.write_audience_details(
        _get_due_messages(spark, source, as_of, ROUND_TWO), folder
    )
    return exports.read_audience_details(spark, folder)


def _get_due_messages(
    spark: SparkSession, source: Source, as_of: date, *rounds: Round
) -> DataFrame:
    return RunPreview(spark, source, as_of, rounds).due().filter("offer IS NOT NULL")


def _get_upload_lists_after_runs(
    spark: SparkSession, source: Source, run_dates: list[date]
) -> DataFrame:
    folder = f"{create_scratch_folder(spark, 'stage')}/upload_lists"
    for run_date in run_dates:
        exports.write_upload_lists(
            _get_due_messages(spark, source, run_date, ROUND_ONE), folder
        )
    return exports.read_upload_lists(spark, folder)
