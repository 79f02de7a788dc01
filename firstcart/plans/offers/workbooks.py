"""Ingest a folder of workbooks into a single validated offers table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from firstcart.operators.frames import union_by_name
from firstcart.operators.offers import (
    SLOT_KEYS,
    label_validation_error,
    unpivot_reachable_offers,
    parse_worksheets,
)
from firstcart.settings import OFFER_TAB
from firstcart.sources.files import percent_decode, unpack_files
from firstcart.sources.tables import Source, Tables
from firstcart.sources.workbooks import read_workbooks
from firstcart.storage.folders import materialize, create_scratch_folder
from firstcart.storage.stored_table import StoredTable

OFFERS_SCHEMA = "path string, round_no int, audience int, step int, offer string"
QUARANTINE_SCHEMA = "path string, status string"


def load_workbooks(
    spark: SparkSession, input_folder: str, output: str, tab: str = OFFER_TAB
) -> DataFrame:
    """Load ``input_folder`` into the ``offers`` and ``quarantine`` tables under ``output``.

    A valid workbook produces one row per audience and reachable step. Invalid ones are quarantined
    as 'unreadable', 'no_sheet', 'missing_step' or 'repeated_step'. Returns the union of both stored
    tables, with ``status`` set to 'ok' for the offers.
    """
    worksheets = parse_worksheets(
        read_workbooks(spark, input_folder, tab), ["path", "fault"]
    )
    status = coalesce("fault", label_validation_error(), lit("ok")).alias("status")
    worksheets = materialize(worksheets.select("path", status, "blocks"), "worksheets")

    offers = StoredTable(spark, f"{output}/offers", OFFERS_SCHEMA)
    quarantine = StoredTable(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    offers.replace(unpivot_reachable_offers(worksheets.filter("status = 'ok'")))
    quarantine.replace(worksheets.filter("status != 'ok'"))
    valid_offers = offers.read().select(
        "path", lit("ok").alias("status"), *SLOT_KEYS, "offer"
    )
    return union_by_name(valid_offers, quarantine.read())


def scan_workbooks(
    spark: SparkSession, source: Source, tab: str = OFFER_TAB
) -> DataFrame:
    """Read the rows of ``tab`` from all archived workbooks, preserving row and column positions."""
    sheet_rows = read_workbooks(spark, _unpack_workbooks(spark, source), tab).filter(
        "row_no IS NOT NULL"
    )
    return sheet_rows.select(percent_decode("path").alias("path"), "row_no", "cells")


def load_offer_workbooks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the offers from all archived workbooks, plus the reason for each quarantined file."""
    input_folder = _unpack_workbooks(spark, source)
    loaded_df = load_workbooks(
        spark, input_folder, output=create_scratch_folder(spark, "offers")
    )
    return loaded_df.withColumn("path", percent_decode("path"))


def _unpack_workbooks(spark: SparkSession, source: Source) -> str:
    folder = create_scratch_folder(spark, "workbooks")
    unpack_files(Tables(spark, source).offer_workbooks, folder)
    return folder
