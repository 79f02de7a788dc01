"""Score documents by their likelihood under a unigram subword language model.

The model (Kudo, 2018) samples pieces independently until it emits the end token. A text's
probability is the sum over all its segmentations, computed by the forward algorithm in log space.
The piece vocabulary is fixed and comes from an existing tokenizer. Probabilities are initialized
from the tokenizer's scores and fitted to the training documents by expectation maximization (EM).
A word-level unigram model serves as a baseline.

Texts are split into words on ASCII whitespace, with A-Z lowercased. Pieces never cross word
boundaries, so training runs on the corpus's distinct words, which stay in a distributed table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from firstcart.llm.batches import (
    TextFunction,
    slice_batches,
    encode_utf8,
    with_text_columns,
)
from firstcart.llm.lattice import SegmentationLattice, Pieces
from firstcart.llm.words import NON_WHITESPACE, Words
from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize

EM_STEPS = 2

# Broadcast the most frequent words up to this size. The rest are joined and contain no hot keys.
COMMON_WORD_BYTES = 16 << 20

# Total pseudo-count given to the tokenizer's scores, so that no piece has zero probability.
_PRIOR_PIECES = 1000

# The end-of-text token is counted as the empty word.
_END_TOKEN = b""

_SCORES_SCHEMA = "n_tokens bigint, n_common bigint, log_common double, score double, rare array<binary>"
_BYTES_PER_ENTRY = 20
_COUNTING_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The subword model and word-level baseline fitted to a corpus.

    Attributes:
        vocabulary: The ``count`` of each training ``word``, including the end token.
        n_tokens: Total number of training words and end tokens.
        n_distinct: Number of rows in ``vocabulary``.
        n_texts: Number of training texts, which equals the end token count.
        common_from: Minimum count for a word to be broadcast.
        log_prob_of_end: Log probability of the end token, the mass not assigned to ``pieces``.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int
    common_from: int
    pieces: Pieces
    log_prob_of_end: float


def fit_language_model(
    docs: DataFrame,
    prior: Pieces,
    em_steps: int = EM_STEPS,
    max_broadcast_bytes: int = COMMON_WORD_BYTES,
) -> LanguageModel:
    """Count the words in ``text`` and fit the piece probabilities by EM, starting from ``prior``.

    Duplicate rows are all counted, and null texts are treated as empty. If ``docs`` is empty or
    ``em_steps`` is 0, the pieces keep the proportions of ``prior``. ``max_broadcast_bytes`` only
    affects performance.
    """
    vocabulary = materialize(_count_words(docs), "vocabulary")
    buckets = vocabulary.groupBy(length(F.bin("count")).alias("digits")).agg(
        F.min("count").alias("least"),
        count("*").alias("words"),
        F.sum("count").alias("tokens"),
        F.sum(when(col("word") == lit(_END_TOKEN), col("count")).otherwise(0)).alias(
            "ends"
        ),
        F.sum(length("word") + _BYTES_PER_ENTRY).alias("size"),
    )
    buckets = buckets.toArrow().to_pandas().sort_values("digits", ascending=False)
    n_tokens, n_distinct, n_texts = (
        int(buckets[name].sum()) for name in ("tokens", "words", "ends")
    )
    min_common_count = min(
        buckets["least"][buckets["size"].cumsum() <= max_broadcast_bytes],
        default=n_tokens + 1,
    )

    pseudo_counts = _PRIOR_PIECES * np.exp(prior.log_probs)
    counts, end_count = pseudo_counts, 1
    for _ in range(em_steps):
        expected = _compute_expected_counts(
            vocabulary, Pieces.weighted(prior.edges, counts, end_count)
        )
        counts = pseudo_counts + expected
        end_count = n_texts + 1
    return LanguageModel(
        vocabulary,
        n_tokens,
        n_distinct,
        n_texts,
        min_common_count,
        Pieces.weighted(prior.edges, counts, end_count),
        math.log(end_count / (counts.sum() + end_count)),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each full ``text`` and its end token under both models.

    Each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null.
    Null and empty texts contain only the end token. Both scores are finite for any text. Other
    columns are ignored.

    Returns:
        ``doc_id``; ``n_tokens``, the word count plus the end token; ``n_known``, the number of
        those seen in training; ``base_score``, from word counts with add-one smoothing that
        includes the unknown word; ``score``, marginalized over all segmentations; and the
        per-token ``perplexity`` derived from ``score``.
    """
    pieces = model.pieces
    n_texts = model.n_texts
    log_prob_of_end = model.log_prob_of_end
    is_common = col("count") >= model.common_from
    common_words = with_text_columns(
        model.vocabulary.where(is_common),
        "log_prob double",
        lambda: lambda words: [SegmentationLattice(words, pieces).log_likelihoods()],
        text="word",
    )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        common_words.toArrow().combine_chunks()
    )

    def make_scorer() -> TextFunction:
        # Append a zero sentinel (index -1) for rare words, whose counts are joined in later.
        log_counts = np.append(
            np.log10(broadcast_vocab.value["count"].to_numpy() + 1), 0
        )
        log_probs = np.append(broadcast_vocab.value["log_prob"].to_numpy(), 0)

        def score_batch(texts: pa.Array) -> Sequence:
            words = Words.of(texts, NON_WHITESPACE, lower=True)
            tokens = words.to_arrow()
            vocab_indices = (
                pc.index_in(tokens, broadcast_vocab.value["word"])
                .fill_null(-1)
                .to_numpy()
            )
            rare_positions = np.flatnonzero(vocab_indices < 0)
            rare_tokens = tokens.take(rare_positions)
            log_likelihoods = log_probs[vocab_indices]
            log_likelihoods[rare_positions] = SegmentationLattice(
                rare_tokens, pieces
            ).log_likelihoods()
            rare_offsets = rare_positions.searchsorted(words.bounds)
            return (
                words.counts() + 1,
                words.counts() - np.diff(rare_offsets) + (n_texts > 0),
                words.sums(log_counts[vocab_indices]) + math.log10(n_texts + 1),
                (words.sums(log_likelihoods) + log_prob_of_end) / math.log(10),
                pa.ListArray.from_arrays(rare_offsets, rare_tokens),
            )

        return score_batch

    scored = with_text_columns(
        docs, _SCORES_SCHEMA, make_scorer, "text", _COUNTING_SLICE_BYTES, ["doc_id"]
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_sums = (
        lookup_join(rare_words, model.vocabulary.where(~is_common), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
        )
    )
    log_normalizer = col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        (col("log_common") + zeroifnull("log_rare") - log_normalizer).alias(
            "base_score"
        ),
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNTING_SLICE_BYTES):
            words = Words.of(batch.column(0), NON_WHITESPACE, lower=True).to_arrow()
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
            yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})

    partial_counts = docs.select(encode_utf8()).mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _compute_expected_counts(vocabulary: DataFrame, pieces: Pieces) -> np.ndarray:
    """Run the E-step. The result has one value per trie node, regardless of corpus size."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pieces.edges))
        for batch in slice_batches(batches):
            counts += SegmentationLattice(batch["word"], pieces).expected_counts(
                batch["count"].to_numpy()
            )
        used_nodes = np.flatnonzero(counts)
        yield pa.record_batch({"node": used_nodes, "uses": counts[used_nodes]})

    words = vocabulary.where(col("word") != lit(_END_TOKEN)).select("count", "word")
    totals = (
        words.mapInArrow(run_e_step, "node bigint, uses double")
        .groupBy("node")
        .sum("uses")
    )
    nodes, node_counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(nodes, node_counts, len(pieces.edges))
