"""Merge external CSV copies of the registry into the stored registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from firstcart.operators.customers import drop_null_ids
from firstcart.operators.frames import union_by_name
from firstcart.sources.files import unpack_files
from firstcart.sources.registry import Registry
from firstcart.sources.registry_copies import read_registry_copies
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize, create_scratch_folder
from firstcart.storage.stored_table import StoredTable


def get_rejected_lines_table(
    spark: SparkSession, quarantine_folder: str
) -> StoredTable:
    """Return the table in ``quarantine_folder`` of files and lines rejected by the last import."""
    return StoredTable(
        spark, str(quarantine_folder), "path string, line string, reason string"
    )


def import_registry_copies(
    copies_folder: str, registry: Registry, quarantine_folder: str
) -> DataFrame:
    """Enroll the valid IDs from the CSV files under ``copies_folder`` and quarantine the rest.

    Returns each ID in the merged registry with ``in_registry`` (whether it was already enrolled)
    and ``files`` (the number of copies that contain it).
    """
    spark = registry.spark
    lines = materialize(read_registry_copies(spark, copies_folder), "checked-lines")
    id_sources = drop_null_ids(
        union_by_name(lines.select("push_id", "path"), registry.read())
    ).distinct()
    merged = id_sources.groupBy("push_id").agg(
        bool_or(col("path").isNull()).alias("in_registry"), count("path").alias("files")
    )
    merged = materialize(merged, "merged-registry")
    get_rejected_lines_table(spark, quarantine_folder).replace(
        lines.filter("reason IS NOT NULL")
    )
    registry.enroll(merged.filter("NOT in_registry"))
    return merged


def import_registry_files(spark: SparkSession, source: Source) -> DataFrame:
    """Import the archived registry files into a copy of the registry and return the merged IDs."""
    tables = Tables(spark, source)
    folder = create_scratch_folder(spark, "import")
    copies_folder = create_scratch_folder(spark, "registry-copies")
    unpack_files(tables.registry_files, copies_folder)
    registry = Registry.starting_from(tables.registry, f"{folder}/registry")
    return import_registry_copies(copies_folder, registry, f"{folder}/quarantine")
