"""Filtering a large table by the keys of a small one, without shuffling the large table."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialized
from firstcart.storage.stored_table import StoredTable

# This many integer keys make a hash table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

_MAX_RANGES = 32


class KeySet:
    """The non-null values of the integer column ``key`` in ``rows``, which should be cheap to read.

    The keys are counted once, unless ``count`` is given. Up to ``MAX_BROADCAST_KEYS`` keys are
    broadcast, so the target table is filtered without a shuffle. Larger sets fall back to a shuffle
    join, with the same result.
    """

    def __init__(self, rows: DataFrame, key: str, count: int | None = None):
        self._key = key
        self._keys = rows.select(key).dropna()
        self._is_small = (
            self._keys.count() if count is None else count
        ) <= MAX_BROADCAST_KEYS

    def screen(self, df: DataFrame) -> DataFrame:
        """Keep the rows of ``df`` whose key is in the set."""
        if self._is_small:
            return df.join(broadcast(self._keys), self._key, "left_semi").select(
                df.columns
            )
        return lookup_join(df, self._keys.distinct(), self._key, "left_semi")

    def seek(self, df: DataFrame) -> DataFrame:
        """Like ``screen``, with predicate pushdown to skip pages of Parquet sorted by the key."""
        return self.screen(df.filter(self._in_ranges) if self._is_small else df)

    def before_join(self, df: DataFrame) -> DataFrame:
        """Apply ``screen`` if the keys can be broadcast; otherwise leave filtering to the later join."""
        return self.screen(df) if self._is_small else df

    def seek_before_join(self, df: DataFrame) -> DataFrame:
        """Like ``before_join``, with predicate pushdown for Parquet sorted by the key."""
        return self.seek(df) if self._is_small else df

    def missing_from(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys that do not occur in ``df``."""
        matched_keys = self.screen(df.select(self._key)).distinct()
        return self._keys.distinct().join(matched_keys, self._key, "left_anti")

    @cached_property
    def _in_ranges(self) -> Column:
        """A pushdown predicate covering the range of the keys, excluding its widest gaps."""
        keys = np.unique(self._keys.toArrow().column(0).to_numpy())
        gaps = np.diff(keys.astype(np.float64))
        runs = np.split(keys, np.sort(np.argsort(gaps)[1 - _MAX_RANGES :]) + 1)
        ranges = [
            col(self._key).between(int(run[0]), int(run[-1]))
            for run in runs
            if len(run)
        ]
        return reduce(or_, ranges, lit(False))


@contextmanager
def materialized_with_keys(
    rows: DataFrame, purpose: str, key: str
) -> Iterator[tuple[DataFrame, KeySet]]:
    """Yield the materialized ``rows`` and their ``KeySet``, counting the keys during the write."""
    observation = Observation()
    with materialized(
        rows.observe(observation, F.count(key).alias("keys")), purpose
    ) as stored_df:
        yield stored_df, KeySet(stored_df, key, observation.get["keys"])


def append_with_keys(
    table: StoredTable, rows: DataFrame, commit_number: int, key: str
) -> tuple[DataFrame, KeySet]:
    """Append ``rows`` and return the stored rows and their ``KeySet``, counted during the write."""
    if table.has_commit(commit_number):
        # The commit already exists, so nothing is written and an observation would block forever.
        stored_df = table.append(rows, commit_number)
        return stored_df, KeySet(stored_df, key)
    observation = Observation()
    stored_df = table.append(
        rows.observe(observation, F.count(key).alias("keys")), commit_number
    )
    return stored_df, KeySet(stored_df, key, observation.get["keys"])
