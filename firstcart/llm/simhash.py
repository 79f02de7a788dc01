"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into ``b`` blocks, two fingerprints that differ in at most ``d`` bits match on at least
``b - d`` blocks (Manku, Jain and Das Sarma, 2007). Each combination of that many blocks keys one
hash table, and Hamming distance is only checked within a bucket. Blocking has no false negatives.

Fingerprints are deduplicated first, and each comparison emits a spanning forest rather than all
matching pairs. Near duplicates still skew buckets with distinct fingerprints, so oversized buckets
are salted into cells. Edges within cells already connect most of such a bucket into one large
component, the core. Comparing two core members cannot change the grouping, so only the remaining
fingerprints, the outliers, are compared across cells.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from firstcart.llm.batches import with_text_columns
from firstcart.llm.documents import (
    document_key,
    size_aware_lookup_join,
    pack_documents,
    without,
)
from firstcart.operators.frames import get_shuffle_partitions, union_by_name
from firstcart.operators.graph import connected_components
from firstcart.operators.joins import lookup_join, tiled_join
from firstcart.storage.folders import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Buckets with more fingerprints than this are split into cells of roughly this size.
CELL_SIZE = 1024

# Blocks are added until the expected number of unrelated fingerprints per bucket is at most this.
_TARGET_BUCKET_SIZE = 64

# Each round compares the still unmatched outliers against this many times more core cells.
_BATCH_GROWTH_FACTOR = 16

_SHINGLE_BATCH_SIZE = 1 << 15
_EDGES_SCHEMA = "node bigint, neighbor bigint"


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time. A
    text shorter than ``shingle_words`` is a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(words), _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *[words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + size)]
        )
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority = 2 * bit_counts > len(words) - size + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of similar fingerprints.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Texts are not truncated. Null and empty texts get fingerprint 0, which is matched like any
    other. Other columns are ignored.

    Returns:
        ``doc_id``, ``key``, ``fingerprint``, ``component`` (one of the group's fingerprints) and
        ``component_id`` (the group's minimum ``doc_id``, or null if it has none).
    """

    def compute_fingerprints(texts: pa.Array) -> Sequence:
        return [[compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    hashed = with_text_columns(
        docs, "fingerprint bigint", lambda: compute_fingerprints, keep=[document_key()]
    )
    hashed = materialize(hashed, "fingerprints")
    components = connected_components(build_similarity_edges(hashed, max_distance))
    members = lookup_join(
        hashed, components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    members = materialize(members, "members")
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, "component").select("key.doc_id", "*")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties are broken by row hash.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy("component", "key").count()
    canonical_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("kept")
    key_counts = lookup_join(
        key_counts, key_counts.groupBy("component").agg(canonical_key), "component"
    )
    duplicates = materialize(key_counts.filter("key != kept OR count > 1"), "surplus")

    unique_docs = without(docs, duplicates)
    repeated_keys = duplicates.filter("key = kept").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    copies = size_aware_lookup_join(
        pack_documents(docs, document_key()), repeated_keys, "key"
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_docs.union(copies.groupBy("key").agg(canonical_row).select("row.*"))


def build_similarity_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Build edges (``node``, ``neighbor``) connecting ``fingerprint``s within ``max_distance``."""
    distinct = materialize(df.select("fingerprint").distinct(), "distinct-fingerprints")
    masks = build_block_masks(distinct.count(), max_distance)
    keys = array(*[col("fingerprint").bitwiseAND(lit(mask)) for mask in masks])
    entries = distinct.select("fingerprint", posexplode(keys).alias("table", "blocks"))
    entries = entries.select("fingerprint", xxhash64("table", "blocks").alias("bucket"))
    cells = _split_buckets_into_cells(entries, cell_size)
    edges = _find_edges_within_cells(cells, max_distance)
    salted_cells = cells.filter("cell IS NOT NULL")
    if salted_cells.isEmpty():
        return edges

    components = materialize(connected_components(edges), "known-groups")
    cores, outliers = _split_by_largest_component(
        salted_cells, components.toDF("fingerprint", "component")
    )
    outlier_cells = _split_buckets_into_cells(outliers, cell_size)
    return union_by_name(
        components.toDF("node", "neighbor"),
        _find_edges_within_cells(
            union_by_name(outlier_cells, _build_cell_pairs(outlier_cells)), max_distance
        ),
        *_link_to_largest_components(outliers, cores, max_distance, cell_size),
    )


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return the bitmask that selects each hash table's key, as a signed 64-bit integer.

    More blocks mean more tables but longer keys, which keeps the comparisons per fingerprint
    bounded as the corpus grows. The number of blocks does not affect which matches are found.
    """
    n_key_blocks = 2
    while n_fingerprints > _TARGET_BUCKET_SIZE * 2 ** (
        64 * n_key_blocks / (n_key_blocks + max_distance)
    ):
        n_key_blocks += 1
    n_blocks = n_key_blocks + max_distance
    blocks = [
        2 ** (64 * (i + 1) // n_blocks) - 2 ** (64 * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_buckets_into_cells(
    entries: DataFrame, cell_size: int, least: int = 2
) -> DataFrame:
    """Collect the ``members`` of each ``bucket``, salting oversized buckets by ``cell``.

    Unsalted buckets have a null ``cell`` and are dropped if they have fewer than ``least`` members.
    """
    n_cells = ceil(count("*") / cell_size).alias("n_cells")
    oversized_buckets = entries.groupBy("bucket").agg(n_cells).filter("n_cells > 1")
    cells = (
        size_aware_lookup_join(entries, oversized_buckets, "bucket", "left")
        .groupBy(
            "bucket", pmod(xxhash64("bucket", "fingerprint"), "n_cells").alias("cell")
        )
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .filter(f"size(members) >= {least} OR cell IS NOT NULL")
    )
    return materialize(cells, "cells")


def _find_edges_within_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.zeros((2, 0), np.int64)]
            for members in batch["members"].to_numpy(zero_copy_only=False):
                edges.extend(_spanning_forest(np.sort(members), max_distance))
            yield pa.record_batch(list(np.hstack(edges)), ["node", "neighbor"])

    return cells.select("members").mapInArrow(find_edges, _EDGES_SCHEMA)


def _split_by_largest_component(
    cells: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each bucket into the cells of its largest component and the remaining outliers."""
    entries = cells.select("bucket", "cell", explode("members").alias("fingerprint"))
    entries = lookup_join(entries, components, "fingerprint", "left")
    entries = entries.withColumn("component", coalesce("component", "fingerprint"))
    entries = materialize(entries, "crowded-entries")
    largest = max_by("component", struct("count", "component")).alias("core")
    cores = (
        entries.groupBy("bucket", "component").count().groupBy("bucket").agg(largest)
    )
    entries = size_aware_lookup_join(entries, cores, "bucket")
    core_cells = entries.filter("component = core").groupBy("bucket", "cell", "core")
    return (
        materialize(
            core_cells.agg(collect_list("fingerprint").alias("core_members")), "cores"
        ),
        materialize(
            entries.filter("component != core").drop("cell", "component"), "strays"
        ),
    )


def _link_to_largest_components(
    outliers: DataFrame, cores: DataFrame, max_distance: int, cell_size: int
) -> Iterator[DataFrame]:
    """Yield an edge from each outlier to its bucket's core if it matches any core member.

    Core cells are processed in rounds. One match is enough, so matched outliers are excluded from
    later rounds. Only outliers with no match have to be compared against the entire core.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            for core, core_members, candidates in zip(*columns):
                matches = candidates[
                    _within_hamming_distance(
                        candidates, core_members, max_distance
                    ).any(axis=1)
                ]
                yield pa.record_batch(
                    {"node": matches, "neighbor": np.full(len(matches), core)}
                )

    max_cell = cores.agg(F.max("cell")).first()[0]
    start, end = 0, _BATCH_GROWTH_FACTOR
    while start <= max_cell:
        core_batch = cores.filter(col("cell").between(start, end - 1)).drop("cell")
        pairs = tiled_join(
            core_batch,
            _split_buckets_into_cells(outliers, cell_size, least=1),
            "bucket",
        )
        edges = pairs.select("core", "core_members", "members").mapInArrow(
            find_edges, _EDGES_SCHEMA
        )
        edges = materialize(edges.distinct(), "stray-links")
        yield edges
        outliers = outliers.join(
            edges.toDF("fingerprint", "core"), ["fingerprint", "core"], "anti"
        )
        start, end = end, end * _BATCH_GROWTH_FACTOR


def _build_cell_pairs(cells: DataFrame) -> DataFrame:
    """Merge the ``members`` of each cell pair in a salted bucket, balanced across partitions."""
    cells = cells.filter("cell IS NOT NULL")
    max_cells = cells.groupBy("bucket").agg(F.max("cell").alias("last"))
    other_cells = array_remove(sequence(lit(0), "last"), col("cell"))
    replicated = lookup_join(cells, max_cells, "bucket").withColumn(
        "partner", explode(other_cells)
    )
    return (
        replicated.withColumn("pair", sort_array(array("cell", "partner")))
        .repartition(get_shuffle_partitions(cells), "bucket", "pair")
        .groupBy("bucket", "pair")
        .agg(flatten(collect_list("members")).alias("members"))
        .select("members")
    )


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance


def _spanning_forest(members: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield edges from the smallest member of each connected component to its other members."""
    adjacency = _within_hamming_distance(members, members, max_distance)
    if np.count_nonzero(adjacency) == len(members):
        return
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root = unvisited.argmax()
        frontier = [root]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield np.stack([np.full(len(frontier), members[root]), members[frontier]])
