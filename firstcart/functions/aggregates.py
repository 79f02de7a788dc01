"""Conditional sums, and mergeable approximate distinct counts for overlapping groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

# HyperLogLog with 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def sum_where(column: str, condition: Column) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning zero if none match."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def distinct_sketch(id_col: Column | str) -> Column:
    """Aggregate the non-null values of ``id_col`` into a HyperLogLog sketch."""
    return hll_sketch_agg(id_col, REGISTER_BITS)


def distinct_estimate(sketch_col: Column | str) -> Column:
    """Merge a group's HyperLogLog sketches and return the approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))
