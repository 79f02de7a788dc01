"""Order-dependent operations that avoid sorting an unbounded group in a single task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from firstcart.functions.dates import to_calendar_date
from firstcart.operators.frames import union_by_name

# The rank error of an approximate percentile is at most the number of values divided by this.
_SKETCH_ACCURACY = 2_000


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the next ``time_col`` value within each ``keys`` group, null for the last.

    Timestamps must be distinct within a group. The window is partitioned by day, and only each
    day's first timestamp is sorted across days, to supply the lead for the preceding day's last row.
    """
    df = df.withColumn("day", to_calendar_date(time_col))
    boundary_df = (
        df.groupBy(*keys, "day")
        .agg(F.min(time_col).alias(time_col), lit(True).alias("is_follower"))
        .withColumn(
            time_col, lead(time_col).over(Window.partitionBy(*keys).orderBy("day"))
        )
        .filter(col(time_col).isNotNull())
    )
    return (
        union_by_name(df, boundary_df)
        .withColumn(
            output_col,
            lead(time_col).over(Window.partitionBy(*keys, "day").orderBy(time_col)),
        )
        .filter("is_follower IS NULL")
        .drop("day", "is_follower")
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    pcts: Sequence[int],
    count_name: str,
) -> DataFrame:
    """Return the non-null count and approximate percentile of ``value_col`` per group and ``pct``.

    Groups with only nulls are omitted. Sketches are merged across tasks, and the rank error is at
    most 0.05%.
    """
    percentiles = percentile_approx(
        value_col, [pct / 100 for pct in pcts], _SKETCH_ACCURACY
    )
    by_pct = map_from_arrays(lit(list(pcts)), percentiles)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias(count_name), by_pct.alias("by_pct"))
        .select("*", explode("by_pct").alias("pct", value_col))
        .select(*keys, "pct", count_name, value_col)
    )


def exact_quantiles(df: DataFrame, value_col: str, num_bins: int) -> list:
    """Return the exact nearest-rank j / ``num_bins`` quantiles for j from 1 to ``num_bins - 1``.

    A sketch places a narrow bucket around each quantile, exact counts determine which bucket really
    contains it, and only that bucket's distinct values are sorted. Sketch error can affect run time
    but not accuracy. ``df`` is scanned three times. The result is empty without non-null values.
    """
    values_df = df.select(col(value_col).alias("value")).dropna()
    values_df = values_df.withColumn("bracket", _quantile_bucket(values_df, num_bins))
    bucket_sizes = sorted(values_df.groupBy("bracket").count().collect())
    if not bucket_sizes:
        return []
    total = sum(size for _, size in bucket_sizes)
    positions = [
        _locate_rank(bucket_sizes, math.ceil(Fraction(total * j, num_bins)))
        for j in range(1, num_bins)
    ]

    bucket = col("bracket")
    rank_conditions = [
        (bucket == bucket_id) & (col("rank") >= rank) for bucket_id, rank in positions
    ]
    return list(
        values_df.filter(bucket.isin([bucket_id for bucket_id, _ in positions]))
        .groupBy(bucket, "value")
        .count()
        .withColumn(
            "rank", F.sum("count").over(Window.partitionBy(bucket).orderBy("value"))
        )
        .agg(*[F.min(when(condition, col("value"))) for condition in rank_conditions])
        .first()
    )


def _quantile_bucket(values_df: DataFrame, num_bins: int) -> Column:
    """Return an ascending bucket index for ``value``, with a narrow bucket around each quantile."""
    value = col("value").cast("double")
    margin = 2 / _SKETCH_ACCURACY
    probabilities = [
        j / num_bins + offset
        for j in range(1, num_bins)
        for offset in (-margin, margin)
    ]
    edges = (
        values_df.agg(
            percentile_approx(value, probabilities, _SKETCH_ACCURACY)
        ).first()[0]
        or []
    )
    edge_checks = [value >= low for low in edges[::2]] + [
        value > high for high in edges[1::2]
    ]
    return sum((check.cast("int") for check in edge_checks), lit(0))


def _locate_rank(bucket_sizes: Sequence[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Convert a global ``rank`` to its bucket and the rank within that bucket."""
    for bucket_id, size in bucket_sizes:
        if rank <= size:
            break
        rank -= size
    return bucket_id, rank
