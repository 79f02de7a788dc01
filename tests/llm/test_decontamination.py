"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pytest

from firstcart.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    table,
    collect_sorted,
    add_conflicting_values,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id, text, items, window):
    item_ids_by_ngram = {}
    for item_id, item in items:
        item = split_words(item)
        for start in range(max(len(item) - window, 0) + 1 if item else 0):
            item_ids_by_ngram.setdefault(
                tuple(item[start : start + window]), set()
            ).add(item_id)
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    starts = sorted(n for n in matched_positions if n - 1 not in matched_positions)
    ends = sorted(n + 1 for n in matched_positions if n + 1 not in matched_positions)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        spans,
        contaminated,
    )


@pytest.mark.parametrize("window", [13, 5])
def test_find_contamination_matches_brute_force(spark, window):
    rng = random.Random(0)
    items = [(n, generate_text(100 + n, n)) for n in range(1, 31)]
    items += [
        (31, None),
        (32, "?!"),
        (33, items[20][1]),
        (None, generate_text(1, 15)),
        (7, generate_text(2, 20)),
    ]
    items += [(34, "la " * 40), (35, "ÉTÉ straße"), items[15]]
    docs = make_edge_case_documents() + [(900, "la " * 12), (901, "LA, la! " * 30)]
    for doc_id in range(200):
        parts = []
        for _, text in rng.sample(items, 3):
            offset = rng.choice([0, 0, 1, 5])
            length = rng.choice([12, 13, 14, 99])
            excerpt = (text or "").split()[offset : offset + length]
            parts += [
                generate_text(rng.random(), rng.choice([0, 3, 200])),
                " -\n".join(excerpt).title(),
            ]
        docs.append((doc_id, " ".join(parts)))
    # Split one window across the boundary between two consecutive documents.
    docs += [
        (902, " ".join(items[12][1].split()[:4])),
        (903, " ".join(items[12][1].split()[4:])),
    ]

    benchmark_df = add_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    report_df = find_contamination(
        add_conflicting_columns(table(spark, docs)), benchmark_df, window
    )
    expected = [brute_force_contamination(*doc, items, window) for doc in docs]
    assert collect_sorted(report_df.drop("key")) == collect_sorted(expected)
    assert 20 < sum(row[-1] for row in expected) < len(docs) - 20


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"question{n}" for n in range(13))
    clean_rows = make_edge_case_documents(100) + [
        (1, f"{generate_text(1, 248)} {item}")
    ]
    contaminated_rows = [
        (2, f"{generate_text(2, 247)} {item}"),
        (-8, item),
        (None, item),
        (None, item),
    ]
    docs_df = add_conflicting_columns(table(spark, clean_rows + contaminated_rows))
    result_df = drop_contaminated(docs_df, table(spark, [(0, item)], ITEMS_SCHEMA))
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df) == collect_sorted(
        add_conflicting_values(clean_rows)
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        collect_sorted(
            drop_contaminated(table(spark, rows), table(spark, [], ITEMS_SCHEMA))
        )
        == rows
    )
    assert (
        collect_sorted(
            drop_contaminated(table(spark, []), table(spark, rows, ITEMS_SCHEMA))
        )
        == []
    )


def test_winnow_selects_sparse_fingerprints_covering_every_window():
    hashes = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    positions, _ = winnow(hashes, 13)
    assert set(positions - np.arange(len(positions))) == set(range(6))
    assert len(set(positions)) < 0.3 * len(hashes)
