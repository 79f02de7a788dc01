"""Build a training mix from raw documents: four filter stages, then weighted source mixing.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Stages pass rows through unmodified, preserve extra columns
regardless of name, and evaluate full texts without truncation. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from firstcart.llm import decontamination, mixing, quality, simhash, toxicity
from firstcart.llm.queries import SOURCE_WEIGHTS, training_labels, trusted_labels
from firstcart.sources.tables import Source, Tables
from firstcart.storage.folders import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Drop documents classified as toxic.

    Null text is treated as empty, and identical texts get the same result.
    """
    model = toxicity.fit_toxicity_model(docs, training_labels(Tables(spark, sf_dir)))
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts always fail, and identical texts get the same result.
    """
    log_ratios = quality.fit_log_ratios(docs, trusted_labels(Tables(spark, sf_dir)))
    return quality.drop_low_quality(docs, log_ratios)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Keep the row with the lowest ID in each group of near-duplicates.

    Null and empty texts are also deduplicated.
    """
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark.

    Null, empty and duplicate texts are retained.
    """
    return decontamination.drop_contaminated(
        docs, Tables(spark, sf_dir).load("benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Emit each row once per ``epoch`` in which it is sampled.

    A null source is treated as its own source. Texts with no words are dropped.
    """
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet in the shared directory."""
    docs = Tables(spark, sf_dir).load("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
