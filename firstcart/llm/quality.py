"""Quality filtering based on text statistics and a trusted-to-raw likelihood ratio.

Unigrams and bigrams of words and punctuation runs are hashed into buckets. One multinomial over
the buckets is fitted on trusted documents and another on the whole corpus, as in importance
resampling for data selection (Xie, Santurkar, Ma and Liang, 2023). Instead of resampling, each
document's log-likelihood ratio per n-gram is compared with a fixed threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct

from firstcart.llm.batches import slice_batches, encode_utf8, with_text_columns
from firstcart.llm.documents import sample_ids
from firstcart.llm.words import (
    NON_WHITESPACE,
    WORDS_AND_PUNCTUATION,
    Words,
    hash_to_buckets,
    build_byte_class_table,
    combine_hashes,
)

BUCKET_BITS = 16
MAX_TRUSTED_DOCS = 100_000
SYMBOLS = b"#*$%&|<>"

# Additive smoothing, applied to each trusted bucket count and proportionally to the raw count.
# A bucket's ratio stays near 1 until it has more than this many n-grams of evidence.
_PSEUDO_COUNT = 5

_LINE_BYTE_CLASSES = build_byte_class_table(rb"[^\n]")
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_log_ratio: In nats per n-gram. Text typical of the corpus scores near 0; the default
            rejects text whose n-grams are, on average, 20% less likely in trusted text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.22


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED_DOCS
) -> np.ndarray:
    """Compute each bucket's log probability ratio of trusted text to all of ``docs``.

    Raw counts cover every row of ``docs``. Trusted counts cover rows whose ``doc_id`` is in
    ``trusted``, limited to a deterministic sample of ``max_trusted`` IDs. If there are no trusted
    words, all ratios are 1 and the ratio check rejects nothing.
    """
    trusted_ids = sample_ids(trusted, docs, max_trusted).withColumn(
        "is_trusted", lit(True)
    )
    texts = docs.select("doc_id", "text").join(broadcast(trusted_ids), "doc_id", "left")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << BUCKET_BITS, np.int64)
        for batch in slice_batches(batches):
            tokens = Words.of(batch.column(1), WORDS_AND_PUNCTUATION)
            is_trusted = np.repeat(
                batch.column(0).to_numpy(zero_copy_only=False), tokens.counts()
            )
            for buckets in _ngram_buckets(tokens):
                counts += np.bincount(2 * buckets + is_trusted, minlength=len(counts))
        raw_counts = counts[::2] + counts[1::2]
        used_buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "raw": raw_counts[used_buckets],
                "target": counts[1::2][used_buckets],
            }
        )

    totals = (
        texts.select(isnotnull("is_trusted"), encode_utf8())
        .mapInArrow(count_ngrams, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    used_buckets, raw_counts, trusted_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(1 << BUCKET_BITS)
    log_ratios[used_buckets] = np.log(
        (trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
    )
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and apply ``rules`` to each full ``text`` in one shuffle-free pass.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null and
    empty texts get all-zero metrics and so fail the minimum word count. Thresholds are inclusive.
    Other columns are ignored.

    Returns:
        ``doc_id``; ``n_words``, delimited by ASCII whitespace; ``word_chars``, the code points in
        those words; ``n_symbols``, occurrences of ``SYMBOLS``; ``n_dup_lines``, non-blank lines
        that duplicate an earlier line; ``n_repeat_words``, words covered by a repeated trigram;
        ``log_ratio``; ``base_failed``, true if the text is too short or repetitive; and ``kept``.
    """
    return _with_quality_metrics(docs, log_ratios, rules, "doc_id")


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    evaluated = _with_quality_metrics(docs, log_ratios, rules, struct("*").alias("row"))
    return evaluated.where("kept").select("row.*")


def _with_quality_metrics(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules,
    passthrough_col: Column | str,
) -> DataFrame:
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> Sequence:
        words = Words.of(texts, NON_WHITESPACE)
        tokens = Words.of(texts, WORDS_AND_PUNCTUATION)
        unigrams, bigrams = _ngram_buckets(tokens)
        log_ratio_sums = tokens.sums(
            broadcast_ratios.value[unigrams] + broadcast_ratios.value[bigrams]
        )
        raw_texts = texts.to_pylist()
        return (
            words.counts(),
            [
                len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES))
                for text in raw_texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
            _count_duplicate_lines(Words.of(texts, _LINE_BYTE_CLASSES), words),
            _count_repeated_words(words),
            log_ratio_sums / np.maximum(2 * tokens.counts(), 1),
        )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        with_text_columns(
            docs, _METRICS_SCHEMA, lambda: compute_metrics, keep=[passthrough_col]
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
        )
    )


def _ngram_buckets(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and of the bigram ending at that token."""
    unigram_hashes = tokens.hashes()
    bigram_hashes = combine_hashes(tokens.previous(unigram_hashes), unigram_hashes)
    return hash_to_buckets(unigram_hashes, BUCKET_BITS), hash_to_buckets(
        bigram_hashes, BUCKET_BITS
    )


def _numbered(words: Words) -> np.ndarray:
    """Dictionary-encode ``words`` as collision-free integer IDs less than the word count."""
    return words.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    line_ids = _numbered(lines)
    is_duplicate = (
        pd.Series(lines.owners() * len(line_ids) + line_ids).duplicated().to_numpy()
    )
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    return lines.sums(is_duplicate & has_word).astype(np.int64)


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = _numbered(words)
    doc_indices = words.owners()
    trigram_starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = doc_indices[trigram_starts]
    for offset in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(word_ids) + word_ids[trigram_starts + offset]
        )
    repeated_starts = trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return words.sums(is_covered).astype(np.int64)
