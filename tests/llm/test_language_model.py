"""Test lattice sums against exhaustive enumeration, and document scores against reference counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstcart.llm.language_model import fit_language_model, score_documents
from firstcart.llm.lattice import SegmentationLattice, Pieces
from firstcart.llm.token_counts import resolve_tokenizer_path
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    table,
    collect_sorted,
)

# Synthetic vocabulary. All other single bytes get the minimum weight.
WEIGHTS = {
    b" ": 9,
    b"a": 8,
    b"ab": 7,
    b" a": 6,
    b"abab": 5,
    b" bab": 4,
    "é".encode(): 3,
    b"ba": 1,
}
ALL_WEIGHTS = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
LOG_PROBS = {
    piece: math.log(n / sum(ALL_WEIGHTS.values())) for piece, n in ALL_WEIGHTS.items()
}


@pytest.fixture(scope="module")
def prior():
    return Pieces.from_sentencepiece(resolve_tokenizer_path("piece_bpe_32k.model"))


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefixes = [text[:n] for n in range(1, len(text) + 1) if text[:n] in ALL_WEIGHTS]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :])
    ]


def chance(segmentation):
    return math.prod(
        ALL_WEIGHTS[piece] / sum(ALL_WEIGHTS.values()) for piece in segmentation
    )


@settings(deadline=None)
@given(st.lists(st.text("abé?", max_size=7).map(str.encode), max_size=4))
def test_forward_backward_matches_exhaustive_enumeration(words):
    pieces = Pieces.of(WEIGHTS)
    lattice = SegmentationLattice(pa.array(words, pa.binary()), pieces)
    segmentations_per_word = [enumerate_segmentations(b" " + word) for word in words]
    likelihoods = [sum(map(chance, segs)) for segs in segmentations_per_word]
    assert np.exp(lattice.log_likelihoods()) == pytest.approx(
        likelihoods, rel=1e-9, abs=0
    )

    weighted_counts = [
        sum(chance(seg) * seg.count(b"ab") for seg in segs)
        for segs in segmentations_per_word
    ]
    node = np.isclose(np.exp(pieces.log_probs), chance([b"ab"])).argmax()
    frequencies = np.arange(len(words)) + 1
    expected = sum(frequencies * weighted_counts / likelihoods)
    assert lattice.expected_counts(frequencies)[node] == pytest.approx(expected)


def forward_sum(text):
    log_alphas = [0.0]
    for end in range(1, len(text) + 1):
        suffixes = [text[start:end] for start in range(max(end - 4, 0), end)]
        log_terms = [
            log_alphas[-len(suffix)] + LOG_PROBS[suffix]
            for suffix in suffixes
            if suffix in ALL_WEIGHTS
        ]
        log_alphas.append(
            max(log_terms)
            + math.log(sum(math.exp(term - max(log_terms)) for term in log_terms))
        )
    return log_alphas[-1]


def test_long_words_match_unchunked_forward_pass():
    random_word = "".join(random.Random(0).choices("abé?", k=150_000)).encode()
    words = [b"bab", random_word, b"ab" * 2000, b"", b"a"]
    pieces = Pieces.of(WEIGHTS)
    lattice = SegmentationLattice(pa.array(words, pa.binary()), pieces)
    expected = [forward_sum(b" " + word) for word in words]
    assert lattice.log_likelihoods() == pytest.approx(expected, rel=1e-9)

    piece_counts = lattice.expected_counts(np.arange(len(words)) + 1)
    assert piece_counts[pieces.edges == ord("?")] == pytest.approx(
        [2 * random_word.count(b"?")]
    )


@pytest.mark.parametrize(
    "common_bytes", [0, 2000, 10**6], ids=["joined", "both", "broadcast"]
)
def test_scores_match_reference_for_any_broadcast_size(spark, prior, common_bytes):
    training_docs = make_edge_case_documents() + [
        (n, generate_text(n, 50).title()) for n in range(20)
    ]
    docs = training_docs + [
        (n, generate_text(n, 50) + " unseen Unseen") for n in range(20, 30)
    ]
    model = fit_language_model(
        add_conflicting_columns(table(spark, training_docs)), prior, 1, common_bytes
    )
    assert np.exp(
        [*model.pieces.log_probs, model.log_prob_of_end]
    ).sum() == pytest.approx(1)

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in docs:
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        word_log_probs = SegmentationLattice(
            pa.array(tokens[:-1], pa.binary()), model.pieces
        ).log_likelihoods()
        score = float(word_log_probs.sum() + model.log_prob_of_end) / math.log(10)
        expected.append(
            (doc_id, len(tokens), sum(t in counts for t in tokens), base_score, score)
        )
    actual = collect_sorted(
        score_documents(add_conflicting_columns(table(spark, docs)), model).drop(
            "perplexity"
        )
    )
    expected_approx = [
        (*row[:3], *map(pytest.approx, row[3:], [1e-9] * 2))
        for row in collect_sorted(expected)
    ]
    assert actual == expected_approx
    assert model.n_tokens == counts.total()


def test_training_improves_held_out_score_and_ranks_gibberish_lower(spark, prior):
    training_df = table(spark, [(n, generate_text(n, 300)) for n in range(40)])
    held_out_df = table(
        spark, [(0, generate_text(99, 300)), (1, generate_text(99, 300)[::-1])]
    )
    models = [fit_language_model(training_df, prior, steps) for steps in range(3)]
    scores = [
        dict(collect_sorted(score_documents(held_out_df, model)["doc_id", "score"]))
        for model in models
    ]
    assert scores[0][0] < scores[1][0] < scores[2][0]
    assert scores[2][1] < 1.5 * scores[2][0]


def test_handles_empty_training_or_scoring_input(spark, prior):
    model = fit_language_model(table(spark, []), prior)
    assert collect_sorted(score_documents(table(spark, []), model)) == []
    ((*counts, score, _),) = collect_sorted(
        score_documents(table(spark, [(1, "a b")]), model)
    )
    assert counts == [1, 3, 0, 0]
    assert -math.inf < score < 0
