"""Stages that extract the offer blocks from each saved worksheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, inline, posexplode, when

from firstcart.operators.offers import VERSION_KEYS, parse_worksheets
from firstcart.settings import AUDIENCES, ROUNDS
from firstcart.sources.tables import Source, Tables


def slice_offer_block(spark: SparkSession, source: Source) -> DataFrame:
    """Return the worksheet rows in each round's offer block, excluding its header row."""
    row_no = col("row_no")
    round_cases = [
        when((row_no - r.label_row).isin(*AUDIENCES), r.number) for r in ROUNDS
    ]
    rows = Tables(spark, source).offer_versions.withColumn(
        "round_no", coalesce(*round_cases)
    )
    return rows.filter("round_no IS NOT NULL").select(
        *VERSION_KEYS, "round_no", "row_no", "cells"
    )


def number_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Return each block row's audience number, derived from its position, and its caption."""
    rows = _get_audience_rows(spark, source)
    return rows.select(
        *VERSION_KEYS, "round_no", "audience", get("cells", 0).alias("caption")
    )


def promote_header(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each block row to one raw cell per non-null header, including non-step headers."""
    rows = _get_audience_rows(spark, source)
    cells = rows.select("*", posexplode("labels").alias("index", "label"))
    return cells.filter("label IS NOT NULL").select(
        *VERSION_KEYS,
        "round_no",
        "audience",
        (col("index") + 1).alias("column_no"),
        "label",
        get("cells", "index").alias("cell"),
    )


def _get_audience_rows(spark: SparkSession, source: Source) -> DataFrame:
    blocks = parse_worksheets(
        Tables(spark, source).offer_versions, VERSION_KEYS
    ).select(*VERSION_KEYS, inline("blocks"))
    rows = blocks.select("*", posexplode("audience_rows").alias("position", "cells"))
    return rows.filter("cells IS NOT NULL").withColumn("audience", col("position") + 1)
