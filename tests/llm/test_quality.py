"""Test text metrics against a pure-Python reference, and the likelihood ratio on held-out data."""

import random
from collections import Counter

import pytest

from firstcart.llm.quality import drop_low_quality, fit_log_ratios, evaluate_quality
from firstcart.sources.tables import Tables
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    table,
    collect_sorted,
    add_conflicting_values,
)


def reference_metrics(text):
    text = (text or "").encode()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    fails_rules = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(text.count, b"#*$%&|<>")
    )
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        n_chars,
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        fails_rules,
        not fails_rules,
    )


def ids(spark, values):
    return table(spark, [(value,) for value in values], "doc_id bigint")


def test_metrics_match_reference_and_only_rules_apply_without_trusted_documents(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b ", "é ", "#<", " ", "\n", "\n", "\r\n", "a b c\n"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(150)))) for n in range(300)
    ]
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    docs += make_edge_case_documents() + [
        (300, " ".join(words)) for words in boundary_cases
    ]

    docs_df = add_conflicting_columns(table(spark, docs))
    result_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, ids(spark, [None, 12345]))
    )
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in docs]
    assert collect_sorted(result_df.drop("log_ratio")) == collect_sorted(expected)
    assert [row[-1] for row in expected[-4:]] == [True, False, True, False]


def test_drops_documents_unlike_trusted_text_and_preserves_other_rows(spark):
    clean_rows = [(n, generate_text(n, 200)) for n in range(100)] + [
        (None, generate_text(100, 60))
    ] * 2
    # Synthetic low-quality text that passes the base rules.
    low_quality_rows = [
        (n, generate_text(n, 200).replace(" ", " ~~ ")) for n in range(200, 210)
    ]
    docs_df = add_conflicting_columns(
        table(spark, clean_rows + low_quality_rows + [(300, None), (0, "short")])
    )
    result_df = drop_low_quality(
        docs_df, fit_log_ratios(docs_df, ids(spark, range(1, 99)), max_trusted=30)
    )
    assert result_df.columns == docs_df.columns
    assert collect_sorted(result_df) == collect_sorted(
        add_conflicting_values(clean_rows)
    )


def test_predictions_match_held_out_labels(spark, large_sample):
    docs_df, labels_df = map(Tables(spark, large_sample).load, ["documents", "labels"])
    log_ratios = fit_log_ratios(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    predictions_df = evaluate_quality(docs_df, log_ratios).join(labels_df, "doc_id")
    predictions_df = predictions_df.filter(
        "doc_id % 2 = 1 AND n_words >= 50"
    ).selectExpr("quality", "int(kept)")
    pass_rate_by_label = dict(
        collect_sorted(predictions_df.groupBy("quality").avg("kept"))
    )
    assert pass_rate_by_label == pytest.approx({0: 0, 1: 1}, abs=0.02)
