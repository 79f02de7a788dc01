"""Test mixing against hand-computed targets, and the knapsack solver against brute force."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from firstcart.llm import mixing
from tests.llm.corpus import (
    add_conflicting_columns,
    generate_text,
    collect_dicts,
    table,
    collect_sorted,
    add_conflicting_values,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_total_closest_to_budget(count_by_length, budget):
    lengths, available = (
        np.array(list(values), int)
        for values in (count_by_length, count_by_length.values())
    )
    totals = {
        int(lengths @ counts) for counts in product(*[range(n + 1) for n in available])
    }
    counts = mixing.solve_bounded_knapsack(lengths, available, budget, seed=0)
    assert ((0 <= counts) & (counts <= available)).all()
    assert lengths @ counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(0, 3000)
    available = np.random.default_rng(0).integers(10**6, 10**7, len(lengths))
    budget = int(lengths @ available) * 3 // 10
    counts = mixing.fit_counts_to_budget(lengths, available, budget)
    assert lengths @ counts == budget
    assert counts[1:] / available[1:] == pytest.approx(0.3, abs=0.05)


def test_redistributes_excess_from_capped_sources_and_meets_targets_exactly(spark):
    rng = random.Random(0)
    sizes = [rng.randrange(1, 20) for _ in range(100)]
    sizes = {
        "large": [*sizes, *[20 - size for size in sizes], *[10] * 640],
        "medium": [100] * 15,
        None: [30, 70, 0],
        "unweighted": [500],
        "blank": [0],
    }
    rows = [(size, source) for source in sizes for size in sizes[source]]
    rows = [
        (n, generate_text(n, size) or None, source)
        for n, (size, source) in enumerate(rows)
    ]
    weights = [
        ("large", 0.5),
        ("large", 0.5),
        ("medium", 1.0),
        (None, 2.0),
        ("blank", 1.0),
    ]
    docs_df, weights = table(spark, rows, SOURCED_DOCUMENTS_SCHEMA), table(
        spark, [*weights, ("absent", 9.0)], WEIGHTS_SCHEMA
    )

    # The budget is 10,500 words. The null source is capped at 300, and "medium" only reaches
    # its cap of 4,500 once that excess has been redistributed.
    targets = {"large": 5700, "medium": 4500, None: 300, "unweighted": 0, "blank": 0}
    plan_rows = collect_dicts(
        mixing.plan_mix(add_conflicting_columns(docs_df), weights)
    )
    words_by_source = Counter()
    for row in plan_rows:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["source_size"] == sum(sizes[row["source"]])
        words_by_source[row["source"]] += row["size"] * row["copies"]
    assert len(plan_rows) == len(rows)
    assert words_by_source == targets

    copies_by_doc = {row["doc_id"]: row["copies"] for row in plan_rows}
    plan_dfs = [
        mixing.plan_mix(docs_df.repartition(7), weights, seed=seed) for seed in (0, 1)
    ]
    same_seed_copies, other_seed_copies = (
        dict(collect_sorted(plan_df["doc_id", "copies"])) for plan_df in plan_dfs
    )
    assert copies_by_doc == same_seed_copies != other_seed_copies


def test_emits_each_row_once_per_epoch(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, generate_text(0, 100_000), None),
        (1, "c", "x"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*rows, (2, None, "x"), (3, " ", None)], SOURCED_DOCUMENTS_SCHEMA)
    )
    weights_df = table(spark, [("x", 1.0), (None, 1.0)], WEIGHTS_SCHEMA)
    mixed_df = mixing.mix_documents(
        docs_df.withColumn("epoch", lit("old")), weights_df, 5, max_epochs=2
    )
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert collect_sorted(mixed_df) == collect_sorted(
        [(*row, epoch) for row in add_conflicting_values(rows) for epoch in (1, 2)]
    )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["", "B", "a", "s10", "s2", "é", "\uffff", "😀", None]
    docs_df = table(
        spark,
        [(0, "", source) for source in sources[::-1] * 2],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    weights_df = mixing.assign_cyclic_weights(docs_df, (1, 2, 3))
    assert dict(collect_sorted(weights_df)) == dict(zip(sources, [1, 2, 3] * 3))
