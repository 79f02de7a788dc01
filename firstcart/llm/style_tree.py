"""Main-text extraction using site style trees (Yi, Liu and Li, 2003).

All pages of a host are merged into one tree, where branches with the same path form a node. A node
is important if its presentation or content varies between pages; anything a site repeats across
pages is boilerplate. Both kinds of variation are measured as entropy over all pages of the host.

The tree is a table built by aggregation, so no task has to hold an entire site in memory. Pages
with the same layout share one mask of leaves to keep.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from firstcart.llm.batches import with_text_columns
from firstcart.llm.documents import size_aware_lookup_join
from firstcart.llm.page_outline import OUTLINE_SCHEMA, outline
from firstcart.operators.joins import lookup_join
from firstcart.storage.folders import materialize

# Minimum importance for a node to be kept, relative to the site's node with the most distinct prose.
MIN_IMPORTANCE = 0.3

# A page's main branch is the deepest one that contains its title, if any, and a large enough share
# of its information. The threshold is lower with a title or article markup, and lowest with both.
# Important nodes outside it are also kept, except for marked sidebars, comments and teasers.
UNTITLED_SHARE = 0.8
TITLED_SHARE = 0.6
ARTICLE_SHARE = 0.4
TITLED_ARTICLE_SHARE = 0.1

# A site of identical pages has zero diversity. This floor keeps its nodes ranked by size.
_MIN_DIVERSITY = 0.01

_HOST_PATTERN = r"\A\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE, use_hints: bool = True
) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``. Character references are decoded, and retained blocks
    are joined in order with single spaces, without truncation. Each input row produces one output
    row, including duplicates and rows with a null ``page_id``. Null or empty pages produce empty
    text, pages without a host are treated as one site, and other columns are ignored.

    Args:
        use_hints: Trust markup hints such as ``<nav>`` or ``class="comments"``. Entropy alone can't
            distinguish user comments from an article, and is unreliable for hosts with few pages.
            If false, hinted elements are scored like any other and kept if in the main branch.
    """

    def parse_outlines(htmls: pa.Array) -> Sequence:
        decoded = (html.decode("utf-8-sig", "replace") for html in htmls.to_pylist())
        return list(zip(*map(outline, decoded)))

    site = xxhash64(lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)))
    outlines = with_text_columns(
        pages, OUTLINE_SCHEMA, lambda: parse_outlines, "html", keep=["page_id", "url"]
    )
    layout = xxhash64(site, "branches.path", "branches.has_title", "branches.ancestors")
    outlines = materialize(
        outlines.withColumns({"site": site, "layout": layout}), "outlines"
    )

    tree = materialize(build_style_tree(outlines, use_hints), "style-tree")
    leaf_masks = _build_leaf_masks(
        outlines, _filter_important_nodes(tree, min_importance), use_hints
    )
    content_blocks = F.filter("blocks", lambda block: get("is_kept", block.leaf))
    return size_aware_lookup_join(outlines, leaf_masks, "layout", "left").select(
        "page_id", "url", array_join(content_blocks["text"], " ").alias("text")
    )


def build_style_tree(outlines: DataFrame, use_hints: bool = True) -> DataFrame:
    """Aggregate the outlines of each ``site`` into one row per ``node`` that contains text.

    Using the node's page count as the log base, ``presentation`` is the entropy of its styles and
    ``content`` is 1 minus the mean entropy of its distinct blocks across pages. ``importance`` is
    high if either is high, and decreases with link density. ``information`` is characters per page
    weighted by importance. ``is_stray`` flags nodes that look like a sidebar, comment or teaser on
    most of their pages.
    """
    char_sums = [F.sum(c).alias(c) for c in ("chars", "link_chars")]
    style_counts = (
        outlines.select("site", inline("branches"))
        .groupBy("site", _node_key(), "is_hinted", "style")
        .agg(count("*").alias("n"), count_if("is_stray").alias("strays"), *char_sums)
    )
    style_stats = style_counts.groupBy("site", "node", "is_hinted").agg(
        expr("sum(n) AS pages"),
        expr("sum(n * ln(n)) / sum(n) AS log_same_style"),
        expr("sum(chars) / sum(n) AS chars_per_page"),
        expr("1 - sum(link_chars) / sum(chars) AS plain_share"),
        expr("2 * sum(strays) > sum(n) AS is_stray"),
    )

    def to_feature(block: Column) -> Column:
        digest = xxhash64(block.text).alias("digest")
        chars = length(block.text).alias("chars")
        return struct(col("branches")[block.leaf].path.alias("path"), digest, chars)

    features = outlines.select(
        "site", inline(_distinct_structs(transform("blocks", to_feature)))
    )
    block_counts = features.groupBy(_node_key(), "digest", "chars").count()
    content_stats = block_counts.groupBy("node").agg(
        expr("sum(chars) AS distinct_chars"),
        expr("sum(chars * ln(count)) / sum(chars) AS log_same_block"),
    )

    def compute_diversity(log_count_col: str) -> Column:
        return 1 - zeroifnull(try_divide(log_count_col, ln("pages")))

    presentation = compute_diversity("log_same_style")
    content = compute_diversity("log_same_block")
    diversity = greatest(1 - (1 - presentation) * (1 - content), lit(_MIN_DIVERSITY))
    prose_share = when(col("is_hinted") & use_hints, 0).otherwise(col("plain_share"))
    importance = F.round(diversity * prose_share, 9)
    return style_stats.join(content_stats, "node").select(
        "site",
        "node",
        presentation.alias("presentation"),
        content.alias("content"),
        importance.alias("importance"),
        (importance * col("chars_per_page")).alias("information"),
        (prose_share * col("distinct_chars")).alias("distinct_prose"),
        "is_stray",
    )


def _node_key() -> Column:
    return xxhash64("site", "path").alias("node")


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate an array by sorting, since Spark's ``array_distinct`` is quadratic on structs."""

    def drop_adjacent_duplicates(sorted_array: Column) -> Column:
        return F.filter(
            sorted_array, lambda x, i: ~x.eqNullSafe(get(sorted_array, i - 1))
        )

    return transform(array(sort_array(structs)), drop_adjacent_duplicates)[0]


def _filter_important_nodes(tree: DataFrame, min_importance: float) -> DataFrame:
    baseline = max_by("importance", struct("distinct_prose", "importance")).alias(
        "richest"
    )
    nodes = lookup_join(tree, tree.groupBy("site").agg(baseline), "site")
    is_important = col("importance") >= min_importance * col("richest")
    important_nodes = nodes.filter("importance > 0").filter(is_important)
    return important_nodes.select("node", "information", "is_stray")


def _build_leaf_masks(
    outlines: DataFrame, important_nodes: DataFrame, use_hints: bool
) -> DataFrame:
    """Build the ``is_kept`` leaf mask for each ``layout``.

    Important nodes are kept unless they are flagged ``is_stray`` and lie outside the main branch.
    """
    leaves = (
        outlines.select(
            "site", "layout", posexplode("branches").alias("leaf", "branch")
        )
        .select("site", "layout", "leaf", "branch.*")
        .select("layout", _node_key(), "leaf", "has_title", "ancestors")
        .distinct()
    )
    leaf_ancestors = lookup_join(leaves, important_nodes, "node").select(
        "*", posexplode("ancestors").alias("depth", "branch")
    )
    branches = leaf_ancestors.groupBy("layout", "depth", "branch").agg(
        F.sum("information").alias("information"),
        F.max("has_title").alias("has_title"),
        collect_list("leaf").alias("leaves"),
        collect_list(when(~col("is_stray"), col("leaf"))).alias("prose"),
    )
    layout_window = Window.partitionBy("layout")
    share = col("information") / F.max("information").over(layout_window)
    min_article_share = when(col("has_title"), TITLED_ARTICLE_SHARE).otherwise(
        ARTICLE_SHARE
    )
    is_article = col("branch.is_article") & use_hints & (share >= min_article_share)
    is_main = share >= when(col("has_title"), TITLED_SHARE).otherwise(UNTITLED_SHARE)
    rank_key = struct(
        is_article, is_article | is_main, "has_title", "depth", share, "branch"
    )
    content_leaves = array_union(max_by("leaves", "merit"), min_by("prose", "depth"))
    return (
        branches.withColumn("merit", rank_key)
        .groupBy("layout")
        .agg(_positions_to_mask(content_leaves).alias("is_kept"))
    )


def _positions_to_mask(positions: Column) -> Column:
    """Convert distinct ``positions`` to a boolean mask, avoiding a linear search per block."""
    missing = array_except(sequence(lit(0), array_max(positions)), positions)
    odd = transform(positions, lambda n: 2 * n + 1)
    even = transform(missing, lambda n: 2 * n)
    return transform(sort_array(concat(odd, even)), lambda n: n % 2 == 1)
