"""Helpers to union, split and repartition DataFrames, and to zero-fill empty groups in reports."""

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    date_add,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from firstcart.functions.dates import start_of_day

# Sorting or grouping this many narrow rows takes a few hundred MB.
ROWS_PER_TASK = 2_000_000

_PARTITIONS_PER_FILE = 8
_COPIES_PER_CHUNK = 50_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls.

    A union followed by a group-by combines any number of tables in a single shuffle, and partial
    aggregation reduces a hot key to one row per task before that shuffle.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def split_by_time(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges at the start of each ascending ``cutoffs`` date.

    Rows with a null ``time_col`` go into the last split.
    """
    splits = []
    for cutoff in cutoffs:
        splits.append(df.filter(col(time_col) < start_of_day(cutoff)))
        df = df.filter((col(time_col) >= start_of_day(cutoff)) | isnull(time_col))
    return [*splits, df]


def repartition_by_size(df: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` for ``expected_rows``, its current or eventual row count.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, before any fan-out, and
    adds no partitions for an aggregation that outgrows them. Grouping the result by ``keys``, or a
    superset of them, needs no further shuffle. There is no partial aggregation before the shuffle,
    so ``keys`` should not be skewed.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(expected_rows / ROWS_PER_TASK)), *keys
    )


def repartition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition so that each ``keys`` group is written as one file per few input partitions.

    This spreads a large group across tasks. The fixed partition count keeps a small table's many
    files from being written sequentially.
    """
    file_index = floor(spark_partition_id() / _PARTITIONS_PER_FILE)
    return df.repartition(get_shuffle_partitions(df), *keys, file_index)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Counts are split into chunks and repartitioned before the final explode, so even a very large
    count is spread across all tasks.
    """
    columns = [name for name in df.columns if name != count_col]
    chunk_size = least(col("remaining"), lit(_COPIES_PER_CHUNK)).cast("int")
    chunks = sequence(count_col, lit(1), lit(-_COPIES_PER_CHUNK))
    return (
        df.select(*columns, explode(chunks).alias("remaining"))
        .repartition(get_shuffle_partitions(df), *columns, "remaining")
        .withColumn("copy", explode(array_repeat(lit(True), chunk_size)))
        .select(columns)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def explode_literals(values: Sequence) -> Column:
    """Return an expression that explodes a short list of literal ``values`` into one row each."""
    return explode(lit(list(values)))


def build_dimension_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Return the Cartesian product of small ``dimensions``, given as values by column name."""
    grid_df = spark.range(1, numPartitions=1)
    for name in dimensions:
        grid_df = grid_df.withColumn(name, explode_literals(dimensions[name]))
    return grid_df.select(*dimensions)


def build_date_spine(
    spark: SparkSession, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_col)
    )


def fill_missing_counts(
    spine_df: DataFrame, counts_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``counts_df`` to ``spine_df`` on ``keys`` (default: all spine columns) and zero-fill."""
    return spine_df.join(counts_df, list(keys) or spine_df.columns, "left").fillna(0)
