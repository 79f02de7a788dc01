"""Test fingerprints against Spark's xxhash64, and duplicate groups against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from firstcart.llm import simhash
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    table,
    collect_sorted,
    add_conflicting_values,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def flip_random_bits(rng, fingerprint, count, positions=range(64)):
    return to_signed_int64(
        fingerprint ^ sum(1 << bit for bit in rng.sample(positions, count))
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(xxhash64(lit("É one two"))).first()
    assert simhash.compute_simhash(" É\tONE\n\ntwo ".encode()) == expected


def test_near_duplicate_groups_match_brute_force(spark):
    docs = make_edge_case_documents()
    for seed in range(5):
        words = generate_text(seed, 300).split()
        for revision in range(12):
            words[25 * revision] = "changed"
            docs.append((100 * seed + 50 - revision, " ".join(words)))
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    edges = find_close_pairs(fingerprints, 4)
    components = find_connected_components(fingerprints, edges)
    rows = list(zip([doc[0] for doc in docs], fingerprints))
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                {
                    other_id
                    for other_id, other in rows
                    if other in components[fingerprint]
                }
                - {None},
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]
    result_df = simhash.find_near_duplicate_groups(
        add_conflicting_columns(table(spark, docs))
    )
    assert collect_sorted(
        result_df.select("doc_id", "fingerprint", "component_id")
    ) == collect_sorted(expected)
    assert len(edges) > 20


@pytest.mark.parametrize("distance", [4, 2])
def test_skewed_buckets_preserve_components_with_fewer_edges(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        flip_random_bits(rng, -12345, rng.randrange(4), range(0, 64, 5))
        for _ in range(900)
    }
    fingerprints |= {flip_random_bits(rng, 0, 12, range(30, 64)) for _ in range(300)}
    for _ in range(150):
        base = to_signed_int64(rng.getrandbits(64))
        fingerprints |= {base, flip_random_bits(rng, base, distance + rng.randrange(2))}

    fingerprints_df = table(
        spark,
        [(fingerprint,) for fingerprint in fingerprints] * 2,
        "fingerprint bigint",
    )
    edges = collect_sorted(
        simhash.build_similarity_edges(
            fingerprints_df, distance, cell_size=64
        ).distinct()
    )
    pairs = find_close_pairs(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 2


def test_links_outlier_to_its_only_neighbor_in_any_cell_of_a_skewed_bucket(spark):
    # Half of the bits are constant, so all neighbors fall into one bucket of about 40 cells.
    rng = random.Random(0)
    cluster = {
        flip_random_bits(rng, 0, rng.randrange(12), range(11)) for _ in range(2000)
    }
    outliers = {
        flip_random_bits(rng, member, 4, range(11, 32))
        for member in rng.sample(sorted(cluster), 150)
    }
    fingerprints = (
        cluster
        | outliers
        | {flip_random_bits(rng, 0xFFFFF << 12, 3, range(11)) for _ in range(99)}
    )

    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted(
        simhash.build_similarity_edges(fingerprints_df, cell_size=32)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )


@pytest.mark.parametrize("count", [1, 10**9, 10**11])
def test_block_masks_tolerate_four_bit_flips_at_any_corpus_size(count):
    masks = np.array(simhash.build_block_masks(count, 4))
    rng = random.Random(0)
    assert all((masks & flip_random_bits(rng, 0, 4) == 0).any() for _ in range(2000))
    assert count / 2.0 ** np.bitwise_count(masks.view(np.uint64)).min() <= 100


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 100)
    unique_rows = [
        (3, text),
        (7, other_text),
        (8, None),
        (None, generate_text(3, 50)),
        (3, generate_text(4, 50)),
    ]
    duplicate_rows = [
        (4, text + " more"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (9, ""),
        unique_rows[3],
    ]
    docs_df = add_conflicting_columns(table(spark, duplicate_rows + unique_rows))
    result_df = simhash.drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df) == collect_sorted(
        add_conflicting_values(unique_rows)
    )
