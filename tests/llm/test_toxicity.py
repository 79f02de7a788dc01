"""Tests for the toxicity model on held-out documents, using synthetic insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firstcart.llm import toxicity
from firstcart.llm.queries import toxicity_scores
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    table,
    collect_sorted,
    add_conflicting_values,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The last entry is toxic only as a bigram: its individual words are just as frequent in clean text.
INSULTS = ["grobnik", "Snarfling!", "zorp face"]


def generate_text_with_phrases(seed, phrases):
    words = generate_text(seed, 150).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_training_example(n):
    is_toxic = n % 4 == 0
    return generate_text_with_phrases(
        n, [INSULTS[n % 3]] * 4 if is_toxic else ["zorp ban", "ban face"] * (n % 3)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_edge_case_documents() + [
        (n, make_training_example(n)) for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] * 2 + [
        (None, 1),
        (-4, None),
        (-1, 0),
    ]
    # Near-duplicates of one toxic document must not cause its harmless words to score as toxic.
    docs += [
        (n, f"{make_training_example(0)} harmless pastime {n}")
        for n in range(1000, 1100)
    ]
    labels += [(n, 1) for n in range(1000, 1100)]
    docs = add_conflicting_columns(table(spark, docs))
    labels = add_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    return toxicity.fit_toxicity_model(docs, labels, max_per_class=400)


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    classes = model.classes
    first_stems = classes.bigrams >> toxicity.STEM_BITS
    assert classes.continuation.min() > 0
    for stem in [*first_stems[:20], 12345]:
        lower_order = classes.backoff[stem] * classes.continuation.sum(
            axis=0, dtype=np.float64
        )
        total = classes.discounted[first_stems == stem].sum(axis=0) + lower_order
        assert total == pytest.approx([1, 1], abs=1e-5)


def test_drops_unseen_toxic_documents_and_preserves_other_rows(spark, model):
    unseen_rows = [(n, make_training_example(n)) for n in range(2000, 2100)]
    clean_rows = make_edge_case_documents() + [
        (n, text) for n, text in unseen_rows if n % 4
    ]
    clean_rows.append((1, generate_text_with_phrases(1, ["harmless pastime"] * 5)))
    toxic_rows = [row for row in unseen_rows if row not in clean_rows] + [
        (None, generate_text_with_phrases(2, ["GROBNIKS"] * 4))
    ]
    docs = add_conflicting_columns(table(spark, clean_rows + toxic_rows))
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df) == collect_sorted(
        add_conflicting_values(clean_rows)
    )


def test_detects_insults_in_word_suffixes_and_unsegmented_text(spark):
    def make_text(n):
        is_toxic = n % 2
        variant = n // 2 % 4
        rng = random.Random(n)
        if variant < 3:
            pairs = [
                ("grobnitude", "grobnik"),
                ("грозань", "гробник"),
                ("ban", "x" * 36 + "zorpy"),
            ]
            return generate_text_with_phrases(n, [pairs[variant][is_toxic]] * 4)
        line = [chr(0x4E00 + rng.randrange(200)) for _ in range(150)]
        for _ in range(4):
            line.insert(rng.randrange(9, 150), "咕噜" if is_toxic else "咕咚")
        return "".join(line)

    labels = table(spark, [(n, n % 2) for n in range(600)], LABELS_SCHEMA)
    docs = table(spark, [(n, make_text(n)) for n in range(680)])
    scored_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    unseen_df = scored_df.filter("doc_id >= 600").select("doc_id", "predicted")
    assert collect_sorted(unseen_df) == collect_sorted(
        [(n, n % 2) for n in range(600, 680)]
    )


def test_score_depends_only_on_text(spark, model):
    texts = [text for _, text in make_edge_case_documents()] + [
        make_training_example(0)
    ]
    forward_scores, reversed_scores = (
        collect_sorted(
            toxicity.score_toxicity(table(spark, rows), model).select("doc_id", "score")
        )
        for rows in (list(enumerate(texts)), list(enumerate(texts))[::-1])
    )
    assert forward_scores == reversed_scores
    assert len(forward_scores) == len(texts)
    assert all(0 <= score <= 1 for _, score in forward_scores)


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, labels):
    docs = table(spark, [(0, make_training_example(0))])
    model = toxicity.fit_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert collect_sorted(
        toxicity.score_toxicity(docs, model).select("score", "predicted")
    ) == [(0, 0)]


def test_holdout_recall_and_precision_meet_thresholds(spark, large_sample):
    labels = spark.read.parquet(f"{large_sample}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, large_sample).join(labels, "doc_id").filter("held_out")
    )
    true_positives, predicted_positives, actual_positives = scored_df.agg(
        F.sum(col("predicted") * col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_positives >= 0.9 * actual_positives
    assert true_positives >= 0.97 * predicted_positives
