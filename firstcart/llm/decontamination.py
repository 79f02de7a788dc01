"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of each word span.
Identical spans select the same k-gram, so every occurrence of a benchmark window shares its
fingerprint, even though only about 30% of k-grams are kept. Candidates are found by joining on
fingerprint, then extended to full windows and verified by text comparison. The result is exact,
with no false negatives or false positives.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
)

from firstcart.llm.batches import TextFunction, with_text_columns
from firstcart.llm.documents import document_key, without
from firstcart.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    hash_to_buckets,
    combine_hashes,
    mix64,
)
from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# A fixed-size 16 MB Bloom filter discards most fingerprints before the join. A fingerprint's
# high bits select a 64-bit slot, and groups of its low bits select the bits to probe in that slot.
_SLOT_BITS = 21
_PROBE_SHIFTS = (0, 6, 12)

_WINDOWS_SCHEMA = (
    "windows array<struct<fingerprint bigint, lead int, length int, passage string>>"
)
_SEEDS_SCHEMA = (
    "seeds array<struct<fingerprint bigint, position int, first int, context string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each document's (``doc_id``, ``text``) overlap with items (``item_id``, ``text``).

    A window is any ``window_size`` consecutive words of a benchmark item, or the whole item if it
    is shorter. A document word counts as a hit if it falls within an occurrence of a window.

    Each row of ``docs`` produces one output row and is evaluated on its own full text, even if its
    ``doc_id`` is null or duplicated. Null and empty texts have no words. Items sharing an
    ``item_id`` are listed once; items with a null ``item_id`` produce hits but are not listed.
    Other columns are ignored.

    Returns:
        ``doc_id``, ``key``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, the ``spans``
        of hit words (zero-based ``start``, exclusive ``end``), and ``contaminated``, which is true
        if there are hits and they cover at least ``min_percent`` percent of the words.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, window_size), "benchmark-windows"
    )
    seeded_docs = materialize(
        _with_seed_matches(docs, windows, window_size), "fingerprints"
    )
    doc_matches = _aggregate_matches(_find_window_matches(seeded_docs, windows))
    n_hit = coalesce("n_hit", lit(0))
    return lookup_join(seeded_docs.drop("seeds"), doc_matches, "key", "left").select(
        "key.doc_id",
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        *[coalesce(name, array()).alias(name) for name in ("item_ids", "spans")],
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    report = find_contamination(docs, benchmark, window_size, min_percent)
    return without(docs, report.filter("contaminated"))


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum k-gram in each run of ``span`` word hashes."""
    k = span - 2 * span // 5
    n_spans = len(hashes) - span + 1
    if n_spans <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    kgrams = combine_hashes(*[hashes[i : len(hashes) - k + 1 + i] for i in range(k)])
    # Pack each k-gram's offset into the low bits, so the minimum also gives the argmin and breaks ties.
    offset_mask = np.uint64(2 ** span.bit_length() - 1)
    high_bits = kgrams & ~offset_mask
    minima = high_bits[:n_spans].copy()
    for offset in range(1, span - k + 1):
        np.minimum(
            minima, high_bits[offset : offset + n_spans] | np.uint64(offset), out=minima
        )
    positions = np.arange(n_spans) + (minima & offset_mask).view(np.int64)
    return positions, kgrams[positions]


def _winnow_span(length: int, window_size: int) -> int:
    """Return the winnowing span for windows of ``length`` words.

    Short windows are rounded down to a power of two to reduce the number of passes.
    """
    return window_size if length == window_size else 1 << (length.bit_length() - 1)


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Explode items into windows. ``lead`` is the ``fingerprint``'s word offset in ``passage``."""

    def extract_windows(texts: pa.Array) -> Sequence:
        words = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
        hashes = words.hashes()
        windows = [[] for _ in texts]
        for item_idx in np.flatnonzero(words.counts()):
            start, end = words.bounds[item_idx : item_idx + 2].tolist()
            length = min(window_size, end - start)
            positions, kgrams = winnow(
                hashes[start:end], _winnow_span(length, window_size)
            )
            fingerprints = mix64(kgrams).view(np.int64)
            offsets = range(end - start - length + 1)
            passages = {words.phrase(start + i, start + i + length): i for i in offsets}
            for passage, i in passages.items():
                windows[item_idx].append(
                    (fingerprints[i], positions[i] - i, length, passage)
                )
        return [windows]

    items = with_text_columns(
        benchmark, _WINDOWS_SCHEMA, lambda: extract_windows, keep=["item_id"]
    )
    return items.select("item_id", inline("windows"))


def _with_seed_matches(
    docs: DataFrame, windows: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's fingerprints that pass the Bloom filter, with their context words."""
    spans = {
        _winnow_span(length, window_size)
        for length in windows.agg(collect_set("length")).first()[0]
    }
    probe_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >>> {n} & 63))" for n in _PROBE_SHIFTS
    )
    slots = windows.groupBy(shiftrightunsigned("fingerprint", 64 - _SLOT_BITS))
    slots = slots.agg(bit_or(expr(probe_sql))).toArrow()
    broadcast_slots = docs.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in slots.columns]
    )

    def make_seed_extractor() -> TextFunction:
        bloom = np.zeros(1 << _SLOT_BITS, np.uint64)
        used_slots, bits = broadcast_slots.value
        bloom[used_slots] = bits.view(np.uint64)

        def extract_seeds(texts: pa.Array) -> Sequence:
            words = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
            hashes = words.hashes()
            seeds = [[] for _ in texts]
            for span in spans:
                for position, fingerprint in _filter_by_bloom(
                    *winnow(hashes, span), bloom
                ):
                    doc_idx = np.searchsorted(words.bounds, position, "right") - 1
                    start, end = words.bounds[doc_idx : doc_idx + 2].tolist()
                    context_start = max(start, position - span + 1)
                    context = words.phrase(
                        context_start, min(end, position + window_size)
                    )
                    seeds[doc_idx].append(
                        (fingerprint, position - start, context_start - start, context)
                    )
            return words.counts(), seeds

        return extract_seeds

    return with_text_columns(
        docs,
        f"n_words bigint, {_SEEDS_SCHEMA}",
        make_seed_extractor,
        keep=[document_key()],
    )


def _filter_by_bloom(
    positions: np.ndarray, kgrams: np.ndarray, bloom: np.ndarray
) -> zip:
    is_new = np.diff(positions, prepend=-1) != 0
    positions = positions[is_new]
    fingerprints = mix64(kgrams[is_new])
    slots = bloom[hash_to_buckets(fingerprints, _SLOT_BITS)]
    in_bloom = np.all(
        [slots >> (fingerprints >> shift & 63) & 1 for shift in _PROBE_SHIFTS], axis=0
    )
    return zip(
        positions[in_bloom].tolist(), fingerprints[in_bloom].view(np.int64).tolist()
    )


def _find_window_matches(seeded_docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``key``, ``start``, ``length`` and ``item_id`` of each window occurrence.

    Each seed is extended once per distinct (``lead``, ``length``) alignment of its fingerprint,
    then joined on passage text. This avoids join fan-out when many items share a common phrase.
    """
    alignments = windows.select("fingerprint", "lead", "length").distinct()
    hits = lookup_join(
        seeded_docs.select("key", inline("seeds")), alignments, "fingerprint"
    )
    hits = hits.withColumn("start", expr("position - lead")).filter("start >= first")
    passage = expr(
        "array_join(slice(split(context, ' '), start - first + 1, length), ' ')"
    )
    candidates = hits.select("key", "start", passage.alias("passage"))
    return lookup_join(
        candidates, windows.select("passage", "length", "item_id"), "passage"
    )


def _aggregate_matches(occurrences: DataFrame) -> DataFrame:
    doc_matches = occurrences.groupBy("key").agg(
        collect_set(struct("start", "length")).alias("places"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_ranges = transform(
        "places", lambda m: sequence(m.start, m.start + m.length - 1)
    )
    doc_matches = doc_matches.withColumn(
        "hit", sort_array(array_distinct(flatten(hit_ranges)))
    )
    next_positions = transform("hit", lambda position: position + 1)
    spans = arrays_zip(
        array_except("hit", next_positions).alias("start"),
        array_except(next_positions, "hit").alias("end"),
    )
    n_hit = size("hit").cast("bigint")
    return doc_matches.select(
        "key", n_hit.alias("n_hit"), "item_ids", spans.alias("spans")
    )
