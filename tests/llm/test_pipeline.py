"""Test the full pipeline on a synthetic corpus with injected defects, and queries on sample data."""

from collections import Counter

import duckdb

import corpus_pipeline
from firstcart.llm import queries
from firstcart.statements import get_report_sql
from tests.compare import assert_same_table
from tests.llm.corpus import (
    add_conflicting_columns,
    generate_text,
    collect_dicts,
    table,
)

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def tables(spark, docs, labels, items):
    return {
        "documents": add_conflicting_columns(
            table(spark, docs, SOURCED_DOCUMENTS_SCHEMA)
        ),
        "labels": table(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": table(spark, items, "item_id bigint, text string"),
    }


def test_drops_bad_documents_and_mixes_the_rest_by_weight(spark):
    clean_docs = [
        (n, generate_text(n, 200), ["a", "b", None][n % 3]) for n in range(90)
    ]
    clean_docs[0] = (None, *clean_docs[0][1:])
    toxic = [
        " grobnik ".join(generate_text(100 * n + k, 40) for k in range(5))
        for n in range(1, 31)
    ]
    low_quality = [generate_text(n, 200).replace(" ", " | ") for n in range(200, 210)]
    duplicates = [clean_docs[1][1], clean_docs[2][1].replace("a", "A")]
    contaminated = [f"{generate_text(300, 100)} {generate_text(-1000, 20)}"]
    bad_texts = [
        *toxic,
        *low_quality,
        *duplicates,
        *contaminated,
        None,
        "",
        "too short",
        "again " * 99,
    ]
    docs = (
        clean_docs
        + [clean_docs[5]]
        + [(n, text, "a") for n, text in enumerate(bad_texts, 100)]
    )
    labels = [(n, 1, 0) for n in range(60)] + [(n, None, 1) for n in range(100, 120)]

    input_tables = tables(spark, docs, labels, [(0, generate_text(-1000, 20))])
    mixed_df = corpus_pipeline.run(spark, input_tables)
    assert mixed_df.columns == [*input_tables["documents"].columns, "epoch"]
    copies_by_doc = Counter(
        (row["doc_id"], row["text"], row["source"]) for row in collect_dicts(mixed_df)
    )
    assert copies_by_doc.keys() <= set(clean_docs)
    assert Counter((doc[2], copies_by_doc[doc]) for doc in clean_docs) == {
        ("a", 0): 15,
        ("a", 1): 15,
        ("b", 1): 30,
        (None, 1): 15,
        (None, 2): 15,
    }


def test_empty_input_returns_no_rows(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [], [])).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(
            get_report_sql(queries.benchmark_overlap)
        ).to_arrow_table()
    assert_same_table(queries.benchmark_overlap(spark, sample), expected)
    assert any(expected["contaminated"].to_pylist())
