"""Sync the trial directory with the live directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from firstcart.functions.dates import to_calendar_date
from firstcart.operators.customers import drop_null_ids
from firstcart.operators.frames import union_by_name
from firstcart.sources.tables import SCHEMAS, Source, Tables
from firstcart.storage.folders import materialize, create_scratch_folder
from firstcart.storage.stored_table import StoredTable

KEY_COLUMNS = ("push_id", "card_number")


def get_trial_directory_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the trial directory table stored in ``folder``."""
    return StoredTable(spark, str(folder), SCHEMAS["trial_cards"])


def sync(live_df: DataFrame, trial_table: StoredTable) -> DataFrame:
    """Sync ``trial_table`` to one row per ID and card in ``live_df``, using the latest row's date.

    Returns every key from either side with its ``action`` ('insert', 'update', 'delete' or 'keep'),
    ``old_date`` and ``new_date``. Changes are written in a single commit, which is skipped if
    nothing changed.
    """
    differences = materialize(
        _diff_directories(live_df, trial_table.read()), "differences"
    )
    is_in_sync = (col("action") == "keep") & (col("stored_rows") == 1)
    if not differences.filter(~is_in_sync).isEmpty():
        retained_df = differences.filter("action != 'delete'")
        trial_table.replace(retained_df.withColumnRenamed("new_date", "createdate"))
    return drop_null_ids(differences).drop("stored_rows")


def _diff_directories(live_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    live_df = drop_null_ids(live_df).select(
        *KEY_COLUMNS, struct("loaded_at", "createdate").alias("version")
    )
    action = (
        when(col("stored_rows") == 0, "insert")
        .when(col("version").isNull(), "delete")
        .when(col("new_date").eqNullSafe(col("old_date")), "keep")
        .otherwise("update")
    )
    return (
        union_by_name(live_df, stored_df)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("version").alias("version"),
            F.max("createdate").alias("old_date"),
            count_if(col("version").isNull()).alias("stored_rows"),
        )
        .withColumn("new_date", to_calendar_date("version.createdate"))
        .select(
            *KEY_COLUMNS, action.alias("action"), "old_date", "new_date", "stored_rows"
        )
    )


def sync_trial_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Sync a stored copy of the trial directory with the live one and return the differences."""
    tables = Tables(spark, source)
    trial_table = get_trial_directory_table(
        spark, create_scratch_folder(spark, "trial-directory")
    )
    trial_table.replace(tables.trial_cards)
    return sync(tables.client_cards, trial_table)
