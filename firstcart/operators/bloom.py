"""A Bloom filter of IDs stored as a DataFrame, so it can exceed a single machine's memory.

Each ID sets a few bits of a single 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler,
2007). Building the filter is one aggregation by word, and probing it is one evenly distributed join.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from firstcart.operators.frames import union_by_name

# These settings give a false positive rate of about 0.6%.
BITS_PER_ID = 14
NUM_PROBES = 6

_WORDS_PER_ROW = 1024


def build_bloom_filter(ids_df: DataFrame, num_ids: int) -> DataFrame:
    """Build a filter for ``num_ids`` distinct ``push_id``s, as rows of ``first_word`` and ``words``."""
    num_words = max(1, math.ceil(num_ids * BITS_PER_ID / 64))
    zero_words_df = ids_df.sparkSession.range(num_words).selectExpr(
        "id AS word_no", "0 AS word"
    )
    masks_df = ids_df.select(_word_index(lit(num_words)), _bit_mask().alias("word"))
    first_word = col("word_no") - col("word_no") % _WORDS_PER_ROW
    sorted_words = sort_array(collect_list(struct("word_no", "word")))
    return (
        union_by_name(masks_df, zero_words_df)
        .groupBy("word_no")
        .agg(bit_or("word").alias("word"))
        .groupBy(first_word.alias("first_word"))
        .agg(sorted_words["word"].alias("words"))
    )


def probe_bloom_filter(
    ids_df: DataFrame, bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``, which is false only if the ID is definitely not in the filter."""
    words_df = bloom_df.select(
        "first_word", posexplode("words").alias("position", "word")
    )
    num_words = bloom_df.agg(F.sum(size("words"))).scalar()
    return (
        ids_df.select("*", _word_index(num_words), _bit_mask().alias("mask"))
        .join(
            words_df.selectExpr("first_word + position AS word_no", "word"), "word_no"
        )
        .select(*ids_df.columns, expr("word & mask = mask").alias(flag_col))
    )


def _word_index(num_words: Column) -> Column:
    return pmod(xxhash64("push_id"), num_words).alias("word_no")


def _bit_mask() -> Column:
    positions = [
        pmod(xxhash64("push_id", lit(probe)), 64) for probe in range(NUM_PROBES)
    ]
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
