"""Mix sources to target weights, using subset sum to match each source's word budget.

A source is repeated for as many full epochs as its target allows. For the remaining budget, its
documents are stratified by exact length: each length is sampled at about the same rate, and a
bounded knapsack picks the counts that fill the remainder. Within a length, the documents with the
lowest seeded hashes are selected. Each knapsack task only needs one source's length histogram.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from firstcart.llm.batches import columns_except
from firstcart.llm.documents import size_aware_lookup_join, pack_documents
from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize

MAX_EPOCHS = 3

# Approximate word budget left to the knapsack, raised to twice the longest document if needed.
_KNAPSACK_WORDS = 1 << 16

# Documents of the same length are ranked in buckets, keyed by this many high bits of their hash.
_BUCKET_BITS = 12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``source``, ``text``) to sample.

    The budget is ``budget_fraction`` of the total word count, split across sources by ``weights``
    (``source``, ``weight``). Each source is capped at ``max_epochs`` times its size, and the excess
    is redistributed by weight. Words are delimited by ASCII whitespace. The plan is deterministic
    for the same rows and ``seed``.

    A null source is treated like any other. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Texts are never truncated; null and empty texts have
    size 0 and are never sampled. Rows that match on all three columns (null-safe) are grouped into
    one entry and get the same number of copies. Other columns are ignored.

    Returns:
        ``doc_id``, ``source``, ``key``, the number of matching ``rows``, the ``size`` and
        ``copies`` of each, and the source's ``source_size`` and ``target``.
    """
    word_count = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )
    entries = docs.select(_sampling_key(seed), word_count.alias("size")).groupBy(
        "key", "size"
    )
    entries = entries.agg(F.count("*").alias("rows"))
    length = (col("size") * col("rows")).alias("length")
    entries = materialize(
        entries.withColumn("class", struct("key.origin", length)), "sizes"
    )

    length_counts = entries.groupBy("class").count().select("class.*", "count")
    quotas = _compute_quotas(
        lookup_join(
            length_counts,
            _targets(entries, weights, budget_fraction, max_epochs),
            "origin",
        ),
        seed,
    )

    is_sampled = (col("quota") > 0) & (col("key.draw") <= col("cutoff"))
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("int")).otherwise(0)
    return size_aware_lookup_join(
        entries, _with_cutoffs(quotas, entries), "class"
    ).select(
        "key.doc_id",
        "key.origin.source",
        "key",
        "rows",
        "size",
        copies.alias("copies"),
        "source_size",
        "target",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` by the number of copies that ``plan_mix`` assigns to it.

    Adds a 1-based copy number as ``epoch``, replacing any existing column of that name.
    """
    plan = plan_mix(docs, weights, budget_fraction, max_epochs, seed).filter(
        "copies > 0"
    )
    packed_docs = pack_documents(
        docs.select(columns_except(docs, "epoch")), _sampling_key(seed)
    )
    sampled_docs = size_aware_lookup_join(
        packed_docs, plan.select("key", "copies"), "key"
    )
    return sampled_docs.select(
        "row.*", explode(sequence(lit(1), "copies")).alias("epoch")
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    sorted_sources = sources.orderBy(asc_nulls_last("source")).select(
        "source",
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("row"),
    )
    sorted_sources = materialize(sorted_sources, "ordered-sources")
    partition_stats = sorted(
        sorted_sources.groupBy("part").agg(F.min("row"), F.count("*")).collect()
    )
    start_ranks = accumulate([count for *_, count in partition_stats], initial=0)
    offsets = [
        lit(n)
        for (partition_id, min_id, _), rank in zip(partition_stats, start_ranks)
        for n in (partition_id, rank - min_id)
    ]
    rank = col("row") + create_map(*offsets).cast("map<int, bigint>")[col("part")]
    return sorted_sources.select(
        "source", lit(list(weight_cycle))[rank % len(weight_cycle)].alias("weight")
    )


def fit_counts_to_budget(
    lengths: np.ndarray, available: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the ``available`` documents to sample per length to fill ``budget``.

    ``lengths`` must be sorted ascending. The knapsack's DP table scales with the longest document,
    not with the budget.
    """
    total_words = int(lengths @ available)
    proportional_budget = max(
        0, budget - max(_KNAPSACK_WORDS, 2 * int(lengths.max(initial=0)))
    )
    counts = np.zeros(len(lengths), np.int64)
    cumulative_words = allocated_words = 0
    # Carry the rounding remainder over to shorter lengths so that the error doesn't accumulate.
    for i in np.flatnonzero(lengths)[::-1]:
        length = int(lengths[i])
        cumulative_words += length * int(available[i])
        counts[i] = min(
            available[i],
            (cumulative_words * proportional_budget // total_words - allocated_words)
            // length,
        )
        allocated_words += length * int(counts[i])
    return counts + solve_bounded_knapsack(
        lengths, available - counts, budget - allocated_words, seed
    )


def solve_bounded_knapsack(
    lengths: np.ndarray, available: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return per-length counts whose total is closest to ``budget``. Ties go to the lower total."""
    # Binary splitting: items of 1, 2, 4, ... documents can represent any count. Totals above twice
    # the budget are skipped because selecting nothing would be closer.
    items = []
    for i in np.flatnonzero(lengths):
        remaining = min(available[i], 2 * budget // lengths[i])
        count = 1
        while remaining:
            items.append((i, min(count, remaining)))
            remaining = remaining - min(count, remaining)
            count = 2 * count
    items = np.random.default_rng(abs(seed)).permutation(items)

    reachable = np.arange(2 * budget + 1) == 0
    last_item = np.zeros(len(reachable), np.int32)
    for item_index, (i, count) in enumerate(items):
        if reachable[budget]:
            break
        item_words = lengths[i] * count
        new_totals = item_words + np.flatnonzero(
            reachable[:-item_words] & ~reachable[item_words:]
        )
        reachable[new_totals], last_item[new_totals] = True, item_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    counts = np.zeros(len(lengths), np.int64)
    while total:
        i, count = items[last_item[total]]
        counts[i] += count
        total -= lengths[i] * count
    return counts


def _sampling_key(seed: int) -> Column:
    sample_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    return struct(sample_hash, "doc_id", _null_safe_source_key()).alias("key")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _targets(
    entries: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Compute per-source word targets, redistributing capped sources' excess by weight."""
    source_sizes = entries.groupBy("class.origin").agg(
        F.sum("class.length").alias("source_size")
    )
    weights = weights.filter("weight > 0").groupBy(_null_safe_source_key())
    sources = source_sizes.join(
        weights.agg(expr("double(sum(weight)) AS weight")), "origin", "left"
    )
    sources = materialize(sources.fillna({"weight": 0.0}), "source-sizes")

    cap = max_epochs * col("source_size")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "origin", "source_size", least(allocation, cap).alias("target")
            )
        allocation = (
            (budget_fraction * total_words - capped_words)
            * col("weight")
            / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of extra copies per source and length."""

    def fit_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("length")
        lengths = group["length"].to_numpy()
        available = group["quota"].to_numpy()
        counts = fit_counts_to_budget(
            lengths, available, group["budget"][0].as_py(), seed
        )
        return group.set_column(
            group.schema.get_field_index("quota"), "quota", [counts]
        )

    length_counts = length_counts.selectExpr(
        "origin",
        "length",
        "source_size",
        "target",
        "int(bigint(round(target)) div greatest(source_size, 1)) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS budget",
        "count AS quota",
    )
    quotas = length_counts.groupBy("origin.source").applyInArrow(
        fit_source_quotas, length_counts.schema.toNullable()
    )
    stratum_key = struct("origin", "length").alias("class")
    return quotas.select(stratum_key, "source_size", "target", "epochs", "quota")


def _with_cutoffs(quotas: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each stratum's ``cutoff``, the highest hash within its quota.

    Only the bucket that contains the cutoff is sorted.
    """
    bucket = shiftright("key.draw", 64 - _BUCKET_BITS).alias("lane")
    hashes = entries.select("class", bucket, col("key.draw").alias("cutoff"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("class").orderBy("lane")
    ) - col("count")
    cutoff_buckets = (
        hashes.groupBy("class", "lane")
        .count()
        .join(quotas, "class")
        .withColumn("wanted", greatest("quota", lit(1)) - preceding_count)
        .filter("wanted BETWEEN 1 AND count")
    )
    rank = row_number().over(Window.partitionBy("class", "lane").orderBy("cutoff"))
    ranked = hashes.join(cutoff_buckets, ["class", "lane"]).withColumn("rank", rank)
    return ranked.filter("rank = wanted").select(*quotas.columns, "cutoff")
