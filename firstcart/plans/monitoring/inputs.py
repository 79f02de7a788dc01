"""Data quality checks on the input tables, to execute before the daily run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from firstcart.functions.aggregates import sum_where
from firstcart.functions.dates import elapsed_seconds, month_start
from firstcart.operators.frames import union_by_name
from firstcart.operators.ordering import approx_percentiles
from firstcart.operators.purchases import with_online_flag
from firstcart.sources.tables import Source, Tables

CHECKED_TABLES = ("client_cards", "receipts", "online_sales", "registry")

# Event-time column of each table.
EVENT_TIME_COLUMNS = {"client_cards": "createdate", "receipts": "check_time"}

LAG_PERCENTILES = (50, 90, 95, 99)


def source_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of rows that fail each check, along with the table's total row count.

    The most severe check is 'null_buyer': a single failing row silently empties both rounds.

    Raises:
        SchemaError: A table's stored schema doesn't match its declared schema.
    """
    tables = Tables(spark, source)
    for name in CHECKED_TABLES:
        tables.check_schema(name)
    client_cards, receipts, sales, registry = (
        getattr(tables, name) for name in CHECKED_TABLES
    )

    future_signup = col("createdate") > col("loaded_at")
    check_results = union_by_name(
        _run_row_checks("client_cards", client_cards, future_signup=future_signup),
        _run_row_checks("receipts", receipts),
        _run_row_checks("online_sales", sales),
        _run_row_checks("registry", registry),
        _run_card_checks(client_cards, receipts, sales),
        _run_receipt_number_checks(receipts, sales),
        _run_id_checks(client_cards, registry),
    )
    results_by_table = check_results.groupBy("table_name").agg(
        collect_list(struct("check_name", "failed_rows")).alias("checks"),
        F.max("total_rows").alias("total_rows"),
    )
    return results_by_table.select("table_name", inline("checks"), "total_rows")


def _run_row_checks(table_name: str, df: DataFrame, **conditions: Column) -> DataFrame:
    """Count duplicates, nulls and rows matching the failure ``conditions`` in a single pass."""
    conditions |= {f"null_{c}": col(c).isNull() for c in df.columns if c != "loaded_at"}
    total_rows = sum_where("copies", lit(True))
    checks = [
        _build_check(table_name, name, sum_where("copies", is_invalid))
        for name, is_invalid in conditions.items()
    ]
    checks.append(_build_check(table_name, "repeated_row", total_rows - count("*")))
    distinct_df = df.groupBy(df.columns).agg(count("*").alias("copies"))
    return _evaluate_checks(distinct_df, checks, total_rows.alias("total_rows"))


def _run_card_checks(
    client_cards: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    counts_by_card = _count_rows_per_key(
        "card_number",
        count_if("is_nameless").alias("nameless"),
        count_if("is_online").alias("online"),
        holders=client_cards.withColumn("is_nameless", isnull("push_id")),
        receipts=with_online_flag(receipts, sales),
    )
    checks = [
        _build_check(
            "client_cards", "null_buyer", sum_where("nameless", col("online") > 0)
        ),
        _build_check(
            "receipts", "unknown_card", sum_where("receipts", col("holders") == 0)
        ),
    ]
    return _evaluate_checks(counts_by_card, checks)


def _run_receipt_number_checks(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    is_reused = (F.min("card_number") < F.max("card_number")).alias("is_reused")
    counts_by_receipt = _count_rows_per_key(
        "id_check", is_reused, receipts=receipts, sales=sales
    )
    checks = [
        _build_check(
            "receipts", "reused_number", sum_where("receipts", col("is_reused"))
        ),
        _build_check(
            "online_sales", "unknown_receipt", sum_where("sales", col("receipts") == 0)
        ),
    ]
    return _evaluate_checks(counts_by_receipt, checks)


def _run_id_checks(client_cards: DataFrame, registry: DataFrame) -> DataFrame:
    counts_by_id = _count_rows_per_key("push_id", cards=client_cards, entries=registry)
    unknown_id_check = _build_check(
        "registry", "unknown_id", sum_where("entries", col("cards") == 0)
    )
    return _evaluate_checks(counts_by_id, [unknown_id_check])


def _count_rows_per_key(
    key: str, *aggregates: Column, **tables: DataFrame
) -> DataFrame:
    """Count the rows per non-null ``key`` in each of the ``tables``."""
    tagged_df = union_by_name(
        *[df.withColumn("table", lit(name)) for name, df in tables.items()]
    )
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    return tagged_df.filter(col(key).isNotNull()).groupBy(key).agg(*counts, *aggregates)


def _build_check(table_name: str, check_name: str, failed_rows: Column) -> Column:
    return struct(
        lit(table_name).alias("table_name"),
        lit(check_name).alias("check_name"),
        failed_rows.alias("failed_rows"),
    )


def _evaluate_checks(
    df: DataFrame, checks: list[Column], *aggregates: Column
) -> DataFrame:
    """Evaluate all ``checks`` in a single aggregation of ``df`` and return one row per check."""
    results = df.agg(array(*checks).alias("checks"), *aggregates)
    return results.select("*", inline("checks")).drop("checks")


def load_lag_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return percentiles of ingestion lag (event to load, in seconds) per table and load month."""
    tables = Tables(spark, source)
    lag_dfs = [
        getattr(tables, name).select(
            lit(name).alias("table_name"),
            month_start("loaded_at").alias("load_month"),
            elapsed_seconds(event_time_col, "loaded_at").alias("lag_seconds"),
        )
        for name, event_time_col in EVENT_TIME_COLUMNS.items()
    ]
    keys = ["table_name", "load_month"]
    return approx_percentiles(
        union_by_name(*lag_dfs),
        keys,
        "lag_seconds",
        LAG_PERCENTILES,
        count_name="row_count",
    )
