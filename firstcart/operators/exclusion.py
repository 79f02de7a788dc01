"""Exclusion of existing buyers from the campaign."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from firstcart.operators.customers import drop_null_ids
from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize

NULL_BUYER_WARNING = (
    "A card without an ID has an online purchase; no customer is eligible."
)

_log = logging.getLogger(__name__)


class BuyerExclusion:
    """Keeps rows whose ``push_id`` is ``NOT IN`` the distinct ``buyers``, with SQL null semantics.

    Spark's own ``NOT IN`` would broadcast the buyers regardless of size. Here they are materialized
    and counted once, which resolves the two null edge cases and leaves a plain anti-join.

    Attributes:
        blocks_everyone: Whether any buyer has a null ID, in which case no customer is provably a
            non-buyer and all rows are excluded.
    """

    def __init__(self, buyers: DataFrame):
        self.buyers = materialize(buyers.select("push_id"), "buyers")
        self._count, non_null_count = self.buyers.agg(
            count("*"), count("push_id")
        ).first()
        self.blocks_everyone = non_null_count < self._count
        if self.blocks_everyone:
            _log.warning(NULL_BUYER_WARNING)

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to non-buyers. Rows with a null ID are kept only if there are no buyers."""
        if self.blocks_everyone:
            return df.limit(0)
        if self._count == 0:
            return df
        return lookup_join(drop_null_ids(df), self.buyers, "push_id", "left_anti")
