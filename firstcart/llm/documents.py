"""Helpers for keying documents, joining results back to them and sampling labelled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_HASHED_ROW = 48


def document_key() -> Column:
    """Return a non-null ``key`` column that distinguishes texts even if they share a ``doc_id``."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def pack_documents(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join``, broadcasting ``lookup_df`` if it is small to avoid shuffling ``df``.

    If its measured size exceeds ``MAX_BROADCAST_BYTES``, both sides are shuffled instead. The
    result is the same either way.
    """
    lookup_df = materialize(lookup_df, "lookup")
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_HASHED_ROW
    is_small = (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
    return lookup_join(df, broadcast(lookup_df) if is_small else lookup_df, key, how)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``document_key``, preserving all columns."""
    packed = pack_documents(docs, document_key())
    return size_aware_lookup_join(
        packed, rejected.select("key"), "key", "left_anti"
    ).select("row.*")


def sample_ids(labelled: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` ``doc_id``s present in both tables."""
    ids = (
        labelled.select("doc_id")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    # Pre-filter so that only about twice the sample size reaches the final top-k task.
    candidates = ids.filter(uniform_hash * ids.count() < 2 * size + 100)
    return candidates.orderBy(uniform_hash, "doc_id").limit(size)
