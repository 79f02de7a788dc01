"""Queries that run each operator on a full table with its production settings.

A source is a directory of ``NAME.parquet`` tables, or a mapping from table names to DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from firstcart.llm import chat, language_model, mixing, quality, toxicity
from firstcart.llm.decontamination import find_contamination
from firstcart.llm.lattice import Pieces
from firstcart.llm.licenses import scan_licenses
from firstcart.llm.simhash import find_near_duplicate_groups
from firstcart.llm.style_tree import extract_main_text
from firstcart.llm.token_counts import count_tokens, resolve_tokenizer_path
from firstcart.operators.frames import replicate_rows
from firstcart.sources.tables import Source, Tables

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = (1, 2, 3)


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    tables = Tables(spark, source)
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        tables.load("documents"), tables.load("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex SimHash and the minimum ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(Tables(spark, source).load("documents"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def conversation_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format ``turns``, then hash the turns and loss-mask text parsed back from the output."""
    formatted = col("formatted")
    parsed = chat.format_conversations(turns, template).select(
        "conv_id",
        "formatted",
        template.parse(formatted).alias("turns"),
        array_join(
            chat.extract_loss_texts(formatted, col("loss_spans"), template), ""
        ).alias("loss"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(Tables(spark, source).load("pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_tokens(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``TOKEN_LIMIT``."""
    docs = Tables(spark, source).load("documents")
    counts = count_tokens(docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate each document's quality, using those labeled high quality as the trusted set."""
    tables = Tables(spark, source)
    docs = tables.load("documents")
    evaluated = quality.evaluate_quality(
        docs, quality.fit_log_ratios(docs, trusted_labels(tables))
    )
    return evaluated.select(*evaluated.drop("log_ratio").columns, "log_ratio")


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the words sampled from each document (``taken``) for a mix as large as the corpus."""
    docs = Tables(spark, source).load("documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return replicate_rows(
        plan.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "rows"
        ),
        "rows",
    )


def likelihood_scores(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds."""
    docs = Tables(spark, source).load("documents")
    is_holdout = _is_in_fold(2, of=7)
    prior = Pieces.from_sentencepiece(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    model = language_model.fit_language_model(docs.filter(~is_holdout), prior)
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity with a model trained on four of five label folds."""
    tables = Tables(spark, source)
    docs = tables.load("documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(tables))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        "predicted",
        "log_ratio",
    )


def document_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's best-matching license and a comma-separated list of all matches."""
    return scan_licenses(Tables(spark, source).load("documents")).select(
        "doc_id",
        "license",
        "dice",
        array_join("licenses", ",").alias("licenses"),
        size("matches").cast("bigint").alias("n_matches"),
    )


def trusted_labels(tables: Tables) -> DataFrame:
    """Return the labels of documents known to be high quality."""
    return tables.load("labels").filter("quality = 1")


def training_labels(tables: Tables) -> DataFrame:
    """Return the toxicity model's training labels. The rest are held out for evaluation."""
    return tables.load("labels").filter(~_is_in_fold(0, of=5))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string maps to ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
