"""Recipient list exports for the messaging service and the marketing team."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract, xxhash64

from firstcart.errors import FolderError
from firstcart.operators.frames import repartition_for_write
from firstcart.storage import folders

# The messaging service's upload header: a single CSV field containing six tab-separated labels
# (ID, name, audience entry date, audience exit date, phone number, card number).
UPLOAD_HEADER = (
    "ID пользователя\t"
    '"Имя пользователя"\t'
    '"Дата проникновения в аудиторию"\t'
    '"Дата исчезновения из аудитории"\t'
    '"Номер телефона пользователя"\t'
    '"Номер карты пользователя"'
)

LIST_PARTITION_COLUMNS = ("step", "audience")

DETAIL_SCHEMA = (
    "createdate timestamp_ntz, push_id bigint, age_days int, offer string, audience int"
)
DETAIL_COLUMNS = ("createdate", "push_id", "age_days", "audience", "offer")


def format_for_upload(recipients: DataFrame) -> DataFrame:
    """Select the partition columns and ``push_id``, aliased to the upload header."""
    return recipients.select(
        *LIST_PARTITION_COLUMNS, col("push_id").alias(UPLOAD_HEADER)
    )


def write_upload_lists(recipients: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder`` with one CSV of IDs per non-empty step and audience."""
    overwrite_export(
        format_for_upload(recipients),
        folder,
        LIST_PARTITION_COLUMNS,
        "csv",
        header="true",
        escape='"',
    )


def read_upload_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported lists as ``push_id``, ``step`` and ``audience``, one row per ID line."""
    return spark.read.csv(
        str(folder), "push_id bigint, step int, audience int", header=True
    )


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported ID line as raw text, with its partition values and raw file header."""
    lines = spark.read.text(str(folder), recursiveFileLookup=True)
    lines = lines.selectExpr("_metadata.file_path AS file", "value AS line")
    is_id = col("line").rlike(r"\A-?[0-9]+\z")
    headers = lines.filter(~is_id).withColumnRenamed("line", "header")
    partition_cols = [
        regexp_extract("file", f".*/{key}=([0-9]+)/", 1).cast("int").alias(key)
        for key in LIST_PARTITION_COLUMNS
    ]
    return (
        lines.filter(is_id)
        .join(headers, "file", "left")
        .select(*partition_cols, "header", "line")
    )


def write_audience_details(recipients: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder`` with recipient details, partitioned by audience."""
    overwrite_export(
        recipients.select(*DETAIL_COLUMNS), folder, ("audience",), "parquet"
    )


def read_audience_details(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows written by ``write_audience_details``."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(str(folder)).select(*DETAIL_COLUMNS)


def overwrite_export(
    df: DataFrame,
    folder: str,
    partition_cols: tuple[str, ...],
    file_format: str,
    **options: str,
) -> None:
    """Overwrite the export in ``folder`` with ``df``, partitioned by ``partition_cols``.

    The entire folder is swapped, so no stale partitions remain, and a failed write leaves the
    previous export intact. The write is skipped if the export already contains the same rows.

    Raises:
        FolderError: ``folder`` contains entries that don't match the partition layout.
    """
    spark = df.sparkSession
    prefix = f"{partition_cols[0]}="
    unexpected = [
        name
        for name in folders.list_visible_names(spark, folder)
        if not name.startswith(prefix)
    ]
    if unexpected:
        raise FolderError(
            f"{folder} is not an export by {partition_cols[0]}: it holds {min(unexpected)!r}"
        )
    if folders.is_folder(spark, folder):
        reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
        if _has_same_rows(df, reader.load(str(folder), file_format, df.schema)):
            return
    with folders.replacement_for(spark, folder) as staging_dir:
        repartition_for_write(df, partition_cols).write.save(
            staging_dir, file_format, partitionBy=partition_cols, **options
        )


def _has_same_rows(df: DataFrame, published_df: DataFrame) -> bool:
    """Compare by row count and checksum to avoid a shuffle. An unreadable export is a mismatch."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    expected = df.agg(count("*"), checksum).first()
    try:
        return published_df.agg(count("*"), checksum).first() == expected
    except (Py4JJavaError, PySparkException):
        return False
