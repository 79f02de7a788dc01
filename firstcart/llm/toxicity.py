"""Toxicity classification using the likelihood ratio of two Kneser-Ney models, one per class.

Both are interpolated bigram models (Kneser and Ney, 1995) over word stems. Independently trained
models would disagree by chance on every rare n-gram, and that noise would outweigh the few words
that make a text toxic. An n-gram therefore gets class-specific counts only if the classes differ
significantly on it. For all other n-grams, both models use the pooled counts.

Both orders use continuation counts: an n-gram counts once per distinct preceding word. Duplicate
texts and phrases repeated within a text thus carry no more weight than a single occurrence.

A word backs off to its stem unless its class distribution differs significantly from the stem's.
It is then treated as a separate stem, which distinguishes an insult from a harmless word with the
same prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    shiftright,
    struct,
    try_divide,
    zeroifnull,
)

from firstcart.llm.batches import (
    TextFunction,
    slice_batches,
    encode_utf8,
    with_text_columns,
)
from firstcart.llm.documents import sample_ids
from firstcart.llm.stems import tokenize_and_stem
from firstcart.llm.words import Words, hash_to_buckets, mix64
from firstcart.operators.frames import union_by_name
from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize

MAX_PER_CLASS = 5_000

# Model size limits. The probability mass of pruned bigrams goes to the lower-order model.
STEM_BITS = 20
MAX_BIGRAMS = 200_000
MIN_BIGRAM_COUNT = 3

DISCOUNT = 0.75

# An n-gram is class-specific if its G statistic (p < 0.0001) and rate ratio meet these thresholds.
MIN_G_STATISTIC = 15.1
MIN_RATE_RATIO = 4

# Added to the word count so that a single word can't dominate the score of a very short text.
_LENGTH_PRIOR = 20

_STEM_MASK = (1 << STEM_BITS) - 1
_CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class KneserNeyModel:
    """Language model parameters for both classes, with one column per class.

    P(stem | previous) is ``backoff[previous] * continuation[stem]``, plus the bigram's
    ``discounted`` probability if it is in ``bigrams``. ``whole_words`` holds the hashes of the
    words that are exempt from stemming.
    """

    whole_words: np.ndarray
    bigrams: np.ndarray
    discounted: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the linear calibration from per-word log ratio to log odds."""

    classes: KneserNeyModel
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_per_class: int = MAX_PER_CLASS
) -> ToxicityModel:
    """Train on the full texts of ``docs`` labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Uses a deterministic sample of at most ``max_per_class`` IDs per class. Null IDs and labels are
    ignored, and duplicate rows count once. If a class has no examples, or no n-gram distinguishes
    the classes, the model scores every text 0.
    """
    labels_by_class = [
        labels.where(col("toxic").cast("int") == label) for label in (0, 1)
    ]
    ids = [sample_ids(df, docs, max_per_class) for df in labels_by_class]
    ids = union_by_name(
        *[df.withColumn("label", lit(label)) for label, df in enumerate(ids)]
    )
    examples = docs.select("doc_id", "text").join(broadcast(ids), "doc_id")
    examples = materialize(examples, "examples")

    stem_exceptions = _find_stem_exceptions(examples)
    language_model = _fit_kneser_ney(
        materialize(_count_bigrams(examples, stem_exceptions), "bigrams"),
        stem_exceptions,
    )
    ratios = _with_log_ratios(examples, language_model, "doc_id", "label").groupBy(
        "doc_id", "label"
    )
    ratios = ratios.agg(F.max("log_ratio").alias("log_ratio")).drop("doc_id").toArrow()
    ratios = ratios.sort_by([("label", "ascending"), ("log_ratio", "ascending")])
    return ToxicityModel(
        language_model, *_calibrate(*(column.to_numpy() for column in ratios.columns))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full ``text`` independently, in one pass with no shuffle.

    Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Null and empty texts have a log ratio of 0. Other columns are ignored.

    Returns:
        ``doc_id``; ``log_ratio``, the toxic minus the ordinary log-likelihood per word; ``score``,
        between 0 and 1; and ``predicted``, which is 1 if the score is at least 0.5.
    """
    return _with_toxicity_scores(docs, model, "doc_id")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return (
        _with_toxicity_scores(docs, model, struct("*").alias("row"))
        .where("predicted = 0")
        .select("row.*")
    )


def _with_toxicity_scores(
    docs: DataFrame, model: ToxicityModel, keep_col: Column | str
) -> DataFrame:
    log_odds = model.slope * col("log_ratio") + model.intercept
    return (
        _with_log_ratios(docs, model.classes, keep_col)
        .withColumn("score", 1 / (1 + exp(-log_odds)))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def _hash_stems(
    texts: pa.Array, stem_exceptions: np.ndarray
) -> tuple[Words, np.ndarray]:
    words, stems = tokenize_and_stem(texts)
    word_hashes = words.hashes()
    stem_hashes = stems.hashes()
    is_exception = pd.Index(word_hashes.view(np.int64)).isin(stem_exceptions)
    # Rehash so that a short word doesn't collide with the stem that has the same spelling.
    stem_hashes[is_exception] = mix64(word_hashes[is_exception])
    return words, hash_to_buckets(stem_hashes, STEM_BITS)


def _find_stem_exceptions(examples: DataFrame) -> np.ndarray:
    """Return hashes of words whose class distribution differs significantly from their stem's."""

    def extract_word_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, stems = tokenize_and_stem(batch.column(1))
            word = words.hashes().view(np.int64)
            stem = hash_to_buckets(stems.hashes(), STEM_BITS)
            label = np.repeat(batch["label"].to_numpy(), words.counts())
            context_key = (stem << STEM_BITS | words.previous(stem)) << 1 | label
            contexts_pdf = pd.DataFrame(
                {"word": word, "seen": context_key}
            ).drop_duplicates()
            yield pa.RecordBatch.from_pandas(contexts_pdf, preserve_index=False)

    contexts = examples.select("label", encode_utf8()).mapInArrow(
        extract_word_contexts, "word bigint, seen bigint"
    )
    stem = shiftright("seen", STEM_BITS + 1).alias("stem")
    words = materialize(
        contexts.distinct().groupBy("word", stem).agg(*_class_counts()), "words"
    )
    stems = words.groupBy("stem").agg(
        *[F.sum(name).alias(f"stem_{name}") for name in _CLASSES]
    )

    share = expr("(ordinary + toxic) / (stem_ordinary + stem_toxic)")
    lift = [try_divide(name, share * col(f"stem_{name}")) for name in _CLASSES]
    g_statistic = 2 * sum(
        col(name) * zeroifnull(ln(x)) for name, x in zip(_CLASSES, lift)
    )
    is_skewed = greatest(*lift) >= MIN_RATE_RATIO * least(*lift)
    exceptions = lookup_join(words, stems, "stem").where(
        (g_statistic >= MIN_G_STATISTIC) & is_skewed
    )
    return np.sort(exceptions.select("word").toArrow()["word"].to_numpy())


def _class_counts() -> list[Column]:
    """Return one row count aggregate per class. The label is the lowest bit of ``seen``."""
    return [
        count_if(col("seen") % 2 == i).alias(name) for i, name in enumerate(_CLASSES)
    ]


def _count_bigrams(examples: DataFrame, stem_exceptions: np.ndarray) -> DataFrame:
    """Count the distinct preceding stems for each ``bigram`` and class."""

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, stems = _hash_stems(batch.column(1), stem_exceptions)
            prev_stems = words.previous(stems)
            trigram = (prev_stems << STEM_BITS | stems) << STEM_BITS | words.previous(
                prev_stems
            )
            label = np.repeat(batch["label"].to_numpy(), words.counts())
            yield pa.record_batch({"seen": pd.unique(trigram << 1 | label)})

    trigrams = (
        examples.select("label", encode_utf8())
        .mapInArrow(extract_trigrams, "seen bigint")
        .distinct()
    )
    return trigrams.groupBy(shiftright("seen", STEM_BITS + 1).alias("bigram")).agg(
        *_class_counts()
    )


def _fit_kneser_ney(bigrams: DataFrame, stem_exceptions: np.ndarray) -> KneserNeyModel:
    """Aggregate the counts into bounded-size tables in Spark and fit both models on the driver."""

    def collect_counts(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        keys, *values = (column.to_numpy() for column in df.toArrow().columns)
        return keys, np.stack(values, axis=1).astype(np.float64)

    def sum_by_stem(stems: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(stems, v, 1 << STEM_BITS) for v in values.T], axis=1
        )

    bigram = col("bigram")
    total = col("ordinary") + col("toxic")
    nonzero_counts = [count_if(col(name) > 0) for name in _CLASSES]
    stems, stem_counts = collect_counts(
        bigrams.groupBy(bigram.bitwiseAND(_STEM_MASK)).agg(*nonzero_counts)
    )
    by_context = bigrams.groupBy(shiftright(bigram, STEM_BITS))
    contexts, context_counts = collect_counts(by_context.sum(*_CLASSES))
    frequent = bigrams.where(total >= MIN_BIGRAM_COUNT).orderBy(total.desc(), bigram)
    top_bigrams, top_counts = collect_counts(frequent.limit(MAX_BIGRAMS))

    is_significant_stem = np.zeros(1 << STEM_BITS, bool)
    stem_totals = stem_counts.sum(axis=0)
    bigram_totals = context_counts.sum(axis=0)
    is_significant_stem[stems] = _differs_significantly(stem_counts, stem_totals)
    counts = sum_by_stem(
        stems,
        _select_class_or_pooled_counts(
            stem_counts, stem_totals, is_significant_stem[stems]
        ),
    )
    continuation = np.maximum(counts - DISCOUNT, 0) / np.maximum(counts.sum(axis=0), 1)
    continuation += (1 - continuation.sum(axis=0)) / len(continuation)

    is_class_specific = (
        _differs_significantly(top_counts, bigram_totals)
        | is_significant_stem[top_bigrams & _STEM_MASK]
    )
    counts = _select_class_or_pooled_counts(
        top_counts, bigram_totals, is_class_specific
    )
    prev_stems = top_bigrams >> STEM_BITS
    pruned_counts = sum_by_stem(contexts, context_counts) - sum_by_stem(
        prev_stems, top_counts
    )
    context_totals = pruned_counts.sum(axis=1, keepdims=True) + sum_by_stem(
        prev_stems, counts
    )
    discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        context_totals[prev_stems], 1
    )
    tables = discounted, 1 - sum_by_stem(prev_stems, discounted), continuation
    return KneserNeyModel(
        stem_exceptions, top_bigrams, *(table.astype(np.float32) for table in tables)
    )


def _differs_significantly(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Test each row of ``counts`` against the class proportions, by G-test and rate ratio."""
    if not class_totals.all():
        return np.zeros(len(counts), bool)
    lift = counts / (
        counts.sum(axis=1, keepdims=True) * class_totals / class_totals.sum()
    )
    g_statistic = 2 * (counts * np.log(np.where(counts > 0, lift, 1))).sum(axis=1)
    return (g_statistic >= MIN_G_STATISTIC) & (
        lift.max(1) >= MIN_RATE_RATIO * lift.min(1)
    )


def _select_class_or_pooled_counts(
    counts: np.ndarray, class_totals: np.ndarray, is_class_specific: np.ndarray
) -> np.ndarray:
    """Return per-class counts scaled to the pooled total where flagged, else pooled counts."""
    scaled = counts * class_totals.sum() / np.maximum(class_totals, 1)
    return np.where(
        is_class_specific[:, None], scaled, counts.sum(axis=1, keepdims=True)
    )


def _with_log_ratios(
    df: DataFrame, language_model: KneserNeyModel, *keep_cols: Column | str
) -> DataFrame:
    model_bc = df.sparkSession.sparkContext.broadcast(vars(language_model))

    def make_scorer() -> TextFunction:
        model = KneserNeyModel(**model_bc.value)
        # Unknown bigrams get index -1, which selects the appended row of zeros.
        bigram_index = pd.Index(model.bigrams)
        discounted = np.pad(model.discounted, ((0, 1), (0, 0)))

        def compute_log_ratios(texts: pa.Array) -> list[np.ndarray]:
            words, stems = _hash_stems(texts, model.whole_words)
            prev_stems = words.previous(stems)
            probs = model.backoff.take(prev_stems, axis=0) * model.continuation.take(
                stems, axis=0
            )
            probs += discounted.take(
                bigram_index.get_indexer(prev_stems << STEM_BITS | stems), axis=0
            )
            log_ratio_sums = words.sums(np.log(probs[:, 1] / probs[:, 0]))
            return [log_ratio_sums / (words.counts() + _LENGTH_PRIOR)]

        return compute_log_ratios

    return with_text_columns(df, "log_ratio double", make_scorer, keep=keep_cols)


def _calibrate(labels: np.ndarray, log_ratios: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept. A small L2 penalty keeps them finite."""
    if len(set(labels)) < 2 or not log_ratios.std():
        return 0.0, -np.inf
    features = np.stack([log_ratios / log_ratios.std(), np.ones(len(labels))], axis=1)
    weights, l2_penalty = np.zeros(2), 0.01
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
    return float(weights[0] / log_ratios.std()), float(weights[1])
