"""Skew-resistant equi-joins, for data where one key holds a large share of the rows."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from firstcart.operators.frames import get_shuffle_partitions
from firstcart.storage.folders import materialize

# A key is salted if it holds about this share of the rows, or more.
HOT_KEY_SHARE = 0.01

# Up to this many matches per row, a join's input size reflects its skew well enough.
MAX_FAN_OUT = 16

# Using many tiles per task evens out the imbalance from hash collisions.
_TILES_PER_TASK = 16

# Frequent-key sketches are merged in this many shards, so no single task receives them all.
_SKETCH_SHARDS = 256


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle and nothing downstream reuses that partitioning. An aggregation by
    ``key`` next to the join breaks one of these conditions, leaving the hot key in a single task.
    Joining on an expression equivalent to the key forces dedicated shuffles, so both always hold.

    Args:
        also: An additional join condition.
    """
    right_key = f"other_{key}"
    keys_match = greatest(key, key) == greatest(right_key, right_key)
    condition = keys_match if also is None else keys_match & also
    return df.join(lookup_df.withColumnRenamed(key, right_key), condition, how).drop(
        right_key
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` occurs in ``other_df``. Both sides may be skewed."""
    return lookup_join(df, other_df.select(key).distinct(), key, "left_semi")


@dataclass(frozen=True)
class FrequentKeys:
    """Estimated row counts of a column's most frequent values, out of ``total`` non-null rows."""

    total: int
    rows: dict[int, int]


def find_frequent_keys(
    df: DataFrame, key: str, share: float = HOT_KEY_SHARE
) -> FrequentKeys:
    """Find every key on more than ``share`` of the rows, in one pass and without shuffling the keys.

    The sketches are sized to undercount by less than half of ``share``. A few less frequent keys
    may be included, but there are never more than ``4 / share`` in total.
    """
    sketch_size = math.ceil(12 / share)
    top_k = expr(f"approx_top_k({key}, {sketch_size}, {sketch_size})")
    # Store the total row count under the null key, so it is collected with the other counts.
    total_entry = expr("named_struct('item', bigint(NULL), 'count', count(*))")
    estimates = dict(
        df.filter(col(key).isNotNull())
        .groupBy(spark_partition_id() % _SKETCH_SHARDS)
        .agg(array_append(top_k, total_entry).alias("counts"))
        .select(inline("counts"))
        .groupBy("item")
        .agg(F.sum("count").alias("rows"))
        .orderBy(desc("rows"))
        .take(math.ceil(4 / share) + 1)
    )
    total = estimates.pop(None, 0)
    return FrequentKeys(
        total, {k: n for k, n in estimates.items() if n >= total * share / 2}
    )


def frequent_keys_from_counts(
    counts_df: DataFrame, key: str, share: float = HOT_KEY_SHARE
) -> FrequentKeys:
    """Return the frequent keys, at most ``1 / share``, from a precomputed ``count`` per ``key``."""
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    frequent_df = counts_df.filter(col("count") > total * share).select(key, "count")
    return FrequentKeys(total, dict(frequent_df.collect()))


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, key: str, hot_keys: FrequentKeys
) -> DataFrame:
    """Inner-join many-to-many, salting the ``hot_keys`` of ``skewed_df`` in proportion to their size.

    The salt is a hash of the row's content, so it is deterministic across task retries. Only the
    rows of ``other_df`` with a hot key are replicated. Any remaining skew, such as exact duplicates
    or a key that is hot in ``other_df``, is split by AQE.
    """
    num_salts = _salts_per_key(skewed_df, key, hot_keys)
    skewed_df = skewed_df.withColumn(
        "salt", pmod(F.hash(*skewed_df.columns), num_salts)
    )
    other_df = other_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return skewed_df.join(other_df, [key, "salt"]).drop("salt")


def _salts_per_key(df: DataFrame, key: str, hot_keys: FrequentKeys) -> Column:
    # Using several salts per task evens out the imbalance from hash collisions.
    total_salts = 4 * get_shuffle_partitions(df)
    salt_counts = {
        value: total_salts * count // hot_keys.total
        for value, count in hot_keys.rows.items()
    }
    cases = [
        when(col(key) == value, num_salts)
        for value, num_salts in salt_counts.items()
        if num_salts > 1
    ]
    return coalesce(*cases, lit(1))


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join many-to-many, splitting each hot key's cross product into tiles across all tasks.

    AQE detects skew from input size, so it misses a few hundred rows on each side producing
    millions. If ``left`` has more than ``MAX_FAN_OUT`` rows for any key, the output pairs per key
    are therefore counted first. Tiles are roughly square, which minimizes row replication.
    """
    left_counts = left.groupBy(key).agg(F.count(key).alias("n"))
    if left_counts.filter(col("n") > MAX_FAN_OUT).isEmpty():
        return left.join(right, key)

    num_partitions = get_shuffle_partitions(left)
    counts = left_counts.join(right.groupBy(key).agg(F.count("*").alias("m")), key)
    counts = materialize(
        counts.selectExpr("*", "double(n) * m AS pairs"), "pair-counts"
    )
    pairs_per_tile = max(
        (counts.agg(F.sum("pairs")).first()[0] or 0)
        / (_TILES_PER_TASK * num_partitions),
        1,
    )
    tile_side = math.sqrt(pairs_per_tile)
    # Safe to broadcast: there are fewer keys larger than one tile than there are tiles.
    grid_sizes = counts.filter(col("pairs") > pairs_per_tile).select(
        key,
        ceil(col("n") * least("m", lit(tile_side)) / pairs_per_tile).alias("row"),
        ceil(col("m") * least("n", lit(tile_side)) / pairs_per_tile).alias("column"),
    )

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        return (
            df.join(broadcast(grid_sizes), key, "left")
            .fillna({hash_col: 1, explode_col: 1})
            .withColumn(hash_col, pmod(xxhash64(*df.columns), hash_col))
            .withColumn(explode_col, explode(sequence(lit(0), col(explode_col) - 1)))
            .repartition(num_partitions, key, "row", "column")
        )

    joined_df = assign_tiles(left, "row", "column").join(
        assign_tiles(right, "column", "row"), [key, "row", "column"]
    )
    return joined_df.drop("row", "column")
