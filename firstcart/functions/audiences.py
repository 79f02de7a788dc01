"""Deterministic assignment of customers to audiences and holdout groups by ID."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, lit, pmod, xxhash64

from firstcart.settings import AUDIENCES

_HOLDOUT_BUCKETS = 10_000


def assign_audience(push_id: Column | str = "push_id") -> Column:
    """Return the 1-based audience number, from the ID's positive modulo by the audience count."""
    return (pmod(push_id, len(AUDIENCES)) + 1).cast("int").alias("audience")


def count_distinct_audiences(push_id: Column | str = "push_id") -> Column:
    """Count the distinct audiences in a group, using a bitmask to avoid a second shuffle."""
    return bit_count(
        bit_or(call_function("shiftleft", lit(1), assign_audience(push_id)))
    )


def held_out(push_id: Column | str, salt: str, fraction: float) -> Column:
    """Return whether the customer is in the holdout group for ``salt``.

    Hashing makes the assignment independent of the audience. Increasing ``fraction`` only adds
    customers to the holdout.
    """
    bucket = pmod(xxhash64(lit(salt), push_id), _HOLDOUT_BUCKETS)
    return bucket < round(fraction * _HOLDOUT_BUCKETS)
