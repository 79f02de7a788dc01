"""Detect licenses using the Dice coefficient over word bigrams, with only Spark built-in functions.

A notice can be a sentence, line, code comment, paragraph or whole file, so each of these is compared
with the templates. Text is normalized to lowercase alphanumeric tokens, which removes comment
markers and line wrapping. Copyright statements are stripped and "licence" becomes "license". A
multi-paragraph license may also be embedded in a longer text, so wherever such a template's opening
words occur, a span of the template's length is compared too. A notice such as "This project is
released under ..." is compared both as written and in the canonical form "Licensed under ...".

For bigram multisets A and B, the coefficient 2|A ∩ B| / (|A| + |B|) can reach a threshold t only
if the smaller is at least t / (2 - t) times the size of the larger. This length filter prunes each
passage's candidate templates, and passages too long for every template are never tokenized.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from firstcart.llm.documents import document_key, size_aware_lookup_join
from firstcart.llm.license_texts import TEMPLATES
from firstcart.operators.joins import lookup_join

MIN_DICE = 0.8

# Long enough to distinguish a license heading from a mention of its name.
_PREFIX_WORDS = 8

_WORD_CHARS = r"\p{L}\p{N}"
_PARAGRAPH_BREAK_PATTERN = rf"\n[^{_WORD_CHARS}\n]*+\n"
_COPYRIGHT_PATTERN = (
    r"(?:copyright|©)(?:\s|\(c\)|©)*+\d{4}(?:(?!all rights|\.\s)[^\n])*+"
)
_COMMENT_PATTERN = rf"(?m)(?:^\h*+(?:[#*;%]|/[/*]|--)[^{_WORD_CHARS}\n]*+[{_WORD_CHARS}][^\n]*+\n?){{2,}}+"

# Whole-line sentences are already compared as lines, so the first alternative captures nothing.
_SENTENCE_PATTERN = (
    rf"(?m)^[^{_WORD_CHARS}\n]*+(?:[^.!?\n]++|[.!?](?=\S))++(?:[.!?]\h*+$|\s*+\z)"
    rf"|(?=[{_WORD_CHARS}])((?:[^.!?]++|[.!?](?=\S))++)"
)

# Matches an optional subject (within one sentence and line) and the phrase before a license name.
_LEAD_IN_PATTERN = (
    rf"\A[^{_WORD_CHARS}]*+(?!(?:no|none|not|nothing|neither)\s)"
    r"(?:(?:(?![.!?]\s).)*?\b(?:is|are|ha(?:s|ve)\s++been)\s++(?:(?:also|hereby|now)\s++)?)??"
    r"(?:licensed|released|distributed|published|provided|(?:made\s++)?available)\s++under\s++"
    r"(?:the\s++terms\s++(?:and\s++conditions\s++)?of\s++)?"
)


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return the bundled templates as a DataFrame with ``license`` and ``text`` columns."""
    rows = [struct(lit(name), lit(text)) for name, text in TEMPLATES]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF("license", "text")
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_dice: float = MIN_DICE
) -> DataFrame:
    """Detect licenses in each ``text`` by matching against ``templates`` (``license``, ``text``).

    Each sentence, line, comment, paragraph, candidate span (unit ``stretch``) and full text is
    matched to its most similar template, if their Dice coefficient is at least ``min_dice``. Ties
    are broken by longer template, then by license name. Each input row produces one output row,
    even if it is a duplicate or its ``doc_id`` is null. Texts are never truncated. Texts and
    templates that are null or have fewer than two words match nothing. Other columns are ignored,
    and empty input produces empty output.

    Returns:
        ``doc_id``; the ``license`` and ``dice`` of the best match, or nulls; the sorted distinct
        ``licenses`` of all matches; and the ``matches``, best first, each with the matching
        ``unit`` and its one-based ``number``.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    templates = (
        load_default_templates(docs.sparkSession) if templates is None else templates
    )
    templates = templates.select("license", "text").dropna().distinct()
    templates = templates.select(
        "license", xxhash64("text").alias("template"), _normalize_text()
    )
    index = _explode_bigrams(templates).withColumnRenamed("size", "template_size")
    max_template_size = index.agg(F.max("template_size")).first()[0] or 0
    index = index.groupBy(index.columns).agg(count("*").alias("in_template"))

    word_cutoff = math.ceil(max_template_size * (2 - min_dice) / min_dice) + 2
    is_too_long = col("text").rlike(
        rf"\A(?:[^{_WORD_CHARS}]*+[{_WORD_CHARS}]++){{{word_cutoff}}}+"
    )
    passages = _with_canonical_forms(
        _split_passages(docs, _extract_candidate_spans(templates, min_dice))
    )
    bigrams = _prune_candidate_bigrams(
        _explode_bigrams(passages.filter(~is_too_long)), index, min_dice
    )
    total_size = col("size") + col("template_size")
    pair_cols = [
        "key",
        "row",
        "unit",
        "number",
        "form",
        "size",
        "license",
        "template",
        "template_size",
    ]
    scored_pairs = (
        size_aware_lookup_join(bigrams, index, "bigram")
        .filter(2 * least("size", "template_size") / total_size >= min_dice)
        .groupBy(*pair_cols, "bigram", "in_template")
        .count()
        .groupBy(*pair_cols)
        .agg((2 * F.sum(least("count", "in_template")) / total_size).alias("dice"))
    )

    match = struct("license", "dice", "unit", "number").alias("match")
    sort_key = struct((-col("dice")).alias("by_dice"), (-col("template_size")), match)
    doc_matches = (
        scored_pairs.filter(col("dice") >= min_dice)
        .groupBy("key", "unit", "number")
        .agg(F.min(sort_key).alias("best"))
        .groupBy("key")
        .agg(sort_array(collect_list("best"))["match"].alias("matches"))
    )
    matches = coalesce("matches", array())
    return lookup_join(docs.select(document_key()), doc_matches, "key", "left").select(
        "key.doc_id",
        *[get(matches, 0)[name].alias(name) for name in ("license", "dice")],
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def _normalize_text() -> Column:
    text = replace(lower("text"), lit("licenc"), lit("licens"))
    has_copyright = text.contains("copyright") | text.contains("©")
    return (
        when(has_copyright, regexp_replace(text, _COPYRIGHT_PATTERN, ""))
        .otherwise(text)
        .alias("text")
    )


def _extract_candidate_spans(templates: DataFrame, min_dice: float) -> Column:
    """Extract spans of ``text`` that match a multi-paragraph template's prefix and length.

    A span ends early if its prefix occurs again, so spans for the same template never overlap.
    """

    def is_multi_paragraph(text: Column) -> Column:
        paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)
        return F.size(F.filter(paragraphs, lambda p: p.rlike(f"[{_WORD_CHARS}]"))) > 1

    words = regexp_extract_all("text", lit(f"[{_WORD_CHARS}]+"), 0)
    prefixes = templates.filter(is_multi_paragraph(col("text")))
    prefixes = prefixes.select(
        F.slice(words, 1, _PREFIX_WORDS), F.size(words)
    ).distinct()
    empty_array = array().cast("array<string>")
    span_arrays = []
    for prefix, size in sorted(prefixes.collect()):
        prefix_pattern = f"[^{_WORD_CHARS}]++".join(prefix) + f"(?![{_WORD_CHARS}])"
        min_words = max(math.floor(size * min_dice / (2 - min_dice)) - len(prefix), 0)
        body_pattern = f"(?:[^{_WORD_CHARS}]++(?!{prefix_pattern})[{_WORD_CHARS}]++){{{min_words},{size - len(prefix)}}}+"
        may_match = col("text").contains(max(prefix, key=len))
        spans = regexp_extract_all("text", lit(prefix_pattern + body_pattern), 0)
        span_arrays.append(when(may_match, spans).otherwise(empty_array))
    return concat(empty_array, *span_arrays)


def _split_passages(docs: DataFrame, candidate_spans: Column) -> DataFrame:
    """Explode documents into one row per passage.

    Passages are lines; sentences, comments and paragraphs that are not exactly one line;
    ``candidate_spans``; and the full text of multi-paragraph documents.
    """

    def unit_struct(name: str, texts: Column) -> Column:
        return struct(lit(name).alias("unit"), texts.alias("texts"))

    # A unique row ID keeps the bigram counts of duplicate rows separate.
    texts = docs.select(
        document_key(), monotonically_increasing_id().alias("row"), _normalize_text()
    )
    texts = texts.withColumn("paragraphs", split("text", _PARAGRAPH_BREAK_PATTERN))
    all_units = array(
        unit_struct("line", split("text", "\n")),
        unit_struct("sentence", regexp_extract_all("text", lit(_SENTENCE_PATTERN), 1)),
        unit_struct("comment", regexp_extract_all("text", lit(_COMMENT_PATTERN), 0)),
        unit_struct(
            "paragraph", transform("paragraphs", lambda p: when(p.contains("\n"), p))
        ),
        unit_struct("stretch", candidate_spans),
        unit_struct("text", when(F.size("paragraphs") > 1, array("text"))),
    )
    return (
        texts.select("key", "row", inline_outer(all_units))
        .select("key", "row", "unit", posexplode("texts").alias("position", "text"))
        .select("key", "row", "unit", (col("position") + 1).alias("number"), "text")
    )


def _with_canonical_forms(passages: DataFrame) -> DataFrame:
    """Emit each passage as ``form`` 0 and, if it has a lead-in, its canonical version as form 1."""
    text = col("text")
    other_cols = passages.drop("text").columns
    both_forms = array(text, regexp_replace(text, _LEAD_IN_PATTERN, "licensed under "))
    forms = when(
        text.contains("under") & text.rlike(_LEAD_IN_PATTERN), both_forms
    ).otherwise(array(text))
    return passages.select(*other_cols, posexplode_outer(forms).alias("form", "text"))


def _prune_candidate_bigrams(
    bigrams: DataFrame, index: DataFrame, min_dice: float
) -> DataFrame:
    """Keep the ``bigrams`` found in the template index, for passages with enough of them to match.

    If k of a passage's n bigrams are in the index, its Dice coefficient is at most 2k / (n + k).
    Ordinary prose is pruned here at one row per passage, before the join can fan it out to every
    template that shares a common bigram such as "of the".
    """
    passage_cols = bigrams.drop("bigram").columns
    size = col("size")

    def may_match(other_size: Column) -> Column:
        return 2 * least(size, other_size) / (size + other_size) >= min_dice

    size_bounds = index.groupBy("bigram").agg(
        F.min("template_size").alias("shortest"),
        F.max("template_size").alias("longest"),
    )
    return (
        size_aware_lookup_join(bigrams, size_bounds, "bigram")
        .filter(may_match(greatest("shortest", least("longest", size))))
        .groupBy(*passage_cols)
        .agg(collect_list("bigram").alias("known"))
        .filter(may_match(F.size("known")))
        .select(*passage_cols, explode("known").alias("bigram"))
    )


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per hashed ``bigram``, with the bigram count as ``size``."""
    other_cols = df.drop("text").columns
    words = regexp_extract_all("text", lit(f"[{_WORD_CHARS}]+"), 0).alias("words")
    # A plain explode would make the optimizer infer a filter that tokenizes the text again.
    second_word_idx = explode_outer(
        expr("if(size > 0, sequence(1, size), NULL)")
    ).alias("second")
    return (
        df.select(*other_cols, words)
        .withColumn("size", F.size("words") - 1)
        .select("*", second_word_idx)
        .filter("second IS NOT NULL")
        .selectExpr(
            *other_cols, "size", "xxhash64(words[second - 1], words[second]) AS bigram"
        )
    )
