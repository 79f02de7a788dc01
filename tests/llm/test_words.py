"""Tests for vectorized tokenization and hashing against a per-text regex reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from firstcart.llm import documents, words
from firstcart.llm.batches import slice_batches
from firstcart.llm.words import Words
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    table,
    collect_sorted,
    add_conflicting_values,
)

TEXTS = st.lists(
    st.text("aAbZ09 \n\t\0.!_é😀", max_size=30).map(str.encode), max_size=6
)
PATTERNS = {
    words.NON_WHITESPACE: rb"\S+",
    words.LETTERS_AND_DIGITS: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    words.WORDS_AND_PUNCTUATION: rb"[0-9a-z\x80-\xFF]+|[^0-9a-z\x80-\xFF\s]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_batch_tokenization_matches_per_text_regex(texts, classes):
    tokenized = Words.of(
        pa.array([b"skipped", *texts], pa.binary())[1:], classes, lower=True
    )
    expected = [re.findall(PATTERNS[classes], text.lower()) for text in texts]
    tokens = tokenized.to_arrow().to_pylist()
    assert tokens == sum(expected, [])
    assert tokenized.counts().tolist() == list(map(len, expected))
    hashes = tokenized.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_slice_batches_bounds_size_and_preserves_rows():
    texts = [b"x" * size for size in (0, 0, 4, 4, 4, 100, 0, 1, 9, 9)]
    batches = [
        batch["t"].to_pylist()
        for batch in slice_batches([pa.record_batch({"t": texts})], size=10)
    ]
    assert sum(batches, []) == texts
    assert all(len(b"".join(batch[:-1])) < 10 for batch in batches)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_broadcasts_rejected_rows_only_within_size_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", limit)
    rows = make_edge_case_documents(100)
    rejected_df = table(spark, rows[10:]).select(documents.document_key())
    filtered_df = documents.without(
        add_conflicting_columns(table(spark, rows)), rejected_df
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        add_conflicting_values(rows[:10])
    )
    assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast


def test_sample_is_bounded_deterministic_and_limited_to_shared_ids(spark):
    docs = spark.range(4000).toDF("doc_id")
    labelled_df = docs.select((col("doc_id") * 2).alias("doc_id"))
    hash_ordered_df = labelled_df.filter("doc_id < 4000").orderBy(
        shiftrightunsigned(xxhash64("doc_id"), 1)
    )
    sample_df = documents.sample_ids(
        labelled_df.union(labelled_df), docs.repartition(3), 30
    )
    assert collect_sorted(sample_df) == collect_sorted(hash_ordered_df.limit(30))
