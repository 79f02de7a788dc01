"""Convert a page into the leaves that it contributes to its site's style tree.

A leaf holds the text of one branch. Its ``path`` is a hash that matches the corresponding leaf on
other pages. The title's leaf gets a distinct path, so it isn't merged with content that a banner
shifts into the same position on some pages.
"""

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

from firstcart.llm.page_reader import BOILERPLATE_TAGS, Block, Branch, parse_page

OUTLINE_SCHEMA = (
    "blocks array<struct<leaf int, text string>>, "
    "branches array<struct<path bigint, style bigint, chars bigint, link_chars bigint, "
    "is_hinted boolean, is_stray boolean, has_title boolean, "
    "ancestors array<struct<ancestor bigint, is_article boolean>>>>"
)

# Headings that introduce boilerplate rather than article content.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? )?(comments|replies)( \(\d+\))?|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)

# Tags that may hold a user comment, unless the element or its container has a content keyword.
_LIST_ENTRY_TAGS = {"article", "div", "li"}
_CONTENT_KEYWORDS = {"article", "body", "content", "paragraph", "story", "text"}

# Text before the title that is shorter than this is treated as a teaser, not an article paragraph.
_LINE_CHARS = 80


def outline(html: str) -> tuple[list[tuple], list[tuple]]:
    """Parse possibly malformed ``html`` into ordered blocks and non-empty leaves.

    The result matches ``OUTLINE_SCHEMA``. Each block references its ``leaf`` by 0-based index.
    """
    blocks, branches = parse_page(html)
    subtree_chars = _count_subtree_chars(blocks, branches)
    _add_boilerplate_hints(blocks, branches)
    title = _find_title(blocks, subtree_chars)
    title_lineage = set(title.branch.lineage() if title else ())
    _propagate_hints(branches, title_lineage, subtree_chars)
    paths, ancestors = _compute_branch_paths(branches)

    boundaries = _find_boundary_paragraphs(blocks)
    list_entries = _find_list_entries(blocks, branches, title_lineage, subtree_chars)
    before_title = set(blocks[: blocks.index(title)] if title else ())
    leaves = defaultdict(list)
    leaf_indices = {}
    block_rows = []
    for block in blocks:
        branch, boundary = block.branch, boundaries.get(block, 0)
        path = (
            paths[branch]
            + branch.is_hinted
            + 2 * (branch in title_lineage)
            + 4 * boundary
        )
        leaves[path].append(block)
        block_rows.append(
            (leaf_indices.setdefault(path, len(leaf_indices)), block.text)
        )

    def compute_leaf_features(leaf_blocks: list[Block]) -> tuple:
        branch = leaf_blocks[0].branch
        style = 0 if leaf_blocks[0] in boundaries else _hash(*branch.children)
        n_chars = sum(len(block.text) for block in leaf_blocks)
        link_chars = sum(
            block.link_chars for block in leaf_blocks if block is not title
        )
        is_teaser = leaf_blocks[-1] in before_title and n_chars < _LINE_CHARS
        is_likely_boilerplate = branch.is_hinted or branch in list_entries or is_teaser
        return (
            style,
            n_chars,
            link_chars,
            branch.is_hinted,
            is_likely_boilerplate,
            title in leaf_blocks,
            ancestors[branch],
        )

    return block_rows, [
        (path, *compute_leaf_features(leaf_blocks))
        for path, leaf_blocks in leaves.items()
    ]


def _hash(*parts: object) -> int:
    return xxh64_intdigest(" ".join(map(str, parts)).encode()) >> 2


def _count_subtree_chars(blocks: list[Block], branches: list[Branch]) -> Counter:
    subtree_chars = Counter()
    for block in blocks:
        subtree_chars[block.branch] += len(block.text)
    for branch in reversed(branches[1:]):
        subtree_chars[branch.parent] += subtree_chars[branch]
    return subtree_chars


def _add_boilerplate_hints(blocks: list[Block], branches: list[Branch]) -> None:
    """Outside the article, flag headers with a ``nav`` and branches with a boilerplate heading."""
    for nav in branches:
        if nav.tag == "nav":
            for branch in nav.lineage():
                branch.is_hinted |= branch.is_header and not branch.in_article
    for branch, first_block in {
        block.branch: block for block in reversed(blocks)
    }.items():
        if (
            first_block.heading
            and branch.parent
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text)
        ):
            branch.is_hinted |= all(
                ancestor.tag != "article" for ancestor in branch.lineage()
            )


def _find_title(blocks: list[Block], subtree_chars: Counter) -> Block | None:
    """Return the ``h1`` with the most text under it, falling back to the first ``h2``.

    Headings in sidebars and similar boilerplate containers are excluded.
    """
    containers = {}
    last_h1 = {}
    chars_by_heading = Counter()
    fallback_h2 = None
    for block in blocks:
        if block.branch not in containers:
            root, *descendants = block.branch.lineage()
            containers[block.branch] = next(
                (b for b in reversed(descendants) if b.is_hinted), root
            )
        container = containers[block.branch]
        has_most_text = 2 * subtree_chars[container] > subtree_chars[root]
        if block.heading == "h1" and (has_most_text or block.branch.in_article):
            last_h1[container] = block
        elif block.heading == "h2" and has_most_text and not fallback_h2:
            is_page_wrapper = container is root or container.tag == "form"
            if is_page_wrapper or (
                block.branch.in_article and not container.parent.in_article
            ):
                fallback_h2 = block
        if container in last_h1:
            chars_by_heading[last_h1[container]] += len(block.text)

    def score_heading(heading: Block) -> tuple:
        container = containers[heading.branch]
        is_unhinted = not container.is_hinted
        return (
            is_unhinted and heading.branch.in_article,
            container.tag not in BOILERPLATE_TAGS,
            chars_by_heading[heading],
        )

    return max(chars_by_heading, key=score_heading, default=fallback_h2)


def _propagate_hints(
    branches: list[Branch], title_lineage: set[Branch], subtree_chars: Counter
) -> None:
    """Propagate boilerplate hints to descendants.

    Hints on a form or other wrapper around the whole article are dropped instead.
    """
    main_lineage = {
        ancestor
        for branch in branches
        if branch.is_main
        for ancestor in branch.lineage()
    }
    nav_lineage = {
        ancestor for nav in branches if nav.tag == "nav" for ancestor in nav.lineage()
    }
    for branch in branches[1:]:
        has_most_text = 2 * subtree_chars[branch] > subtree_chars[branches[0]]
        has_title = branch in title_lineage
        is_wrapper = (
            branch in main_lineage
            or (has_title and (has_most_text or branch.in_article))
            or (has_most_text and branch.tag == "form" and branch in nav_lineage)
        )
        is_site_header = branch.is_header and not (branch.in_article or has_title)
        is_hinted = (branch.is_hinted or is_site_header) and not is_wrapper
        branch.is_hinted = branch.parent.is_hinted or is_hinted


def _find_list_entries(
    blocks: list[Block],
    branches: list[Branch],
    title_lineage: set[Branch],
    subtree_chars: Counter,
) -> set[Branch]:
    """Find likely unlabeled comments: repeated siblings of one kind that don't contain the title.

    Their container must have no body text of its own. If it also contains the article, the siblings
    only need to be more specific than a bare ``div``.
    """
    body_chars = Counter()
    for block in blocks:
        if not (block.heading or block.branch.is_hinted):
            body_chars[block.branch] += len(block.text)
    content_lineage = title_lineage or set(
        max(body_chars, key=body_chars.get, default=branches[0]).lineage()
    )
    article_branches = set()
    sibling_groups = defaultdict(list)
    for branch in branches[1:]:
        if branch.parent in article_branches or (
            branch in content_lineage and branch.tag == "article"
        ):
            article_branches.add(branch)
        if (
            branch.tag in _LIST_ENTRY_TAGS
            and subtree_chars[branch]
            and branch.parent not in article_branches
        ):
            sibling_groups[branch.parent, branch.kind].append(branch)

    def has_content_keyword(kind: str) -> bool:
        return not _CONTENT_KEYWORDS.isdisjoint(kind.split()[1:])

    entries = set()
    for (container, kind), siblings in sibling_groups.items():
        if (
            len(siblings) < 2
            or siblings[0].is_hinted
            or has_content_keyword(kind)
            or content_lineage & set(siblings)
        ):
            continue
        if container in content_lineage:
            entries.update(siblings if kind != "div" else ())
        elif not (body_chars[container] or has_content_keyword(container.kind)):
            has_most_text = (
                2 * sum(subtree_chars[sibling] for sibling in siblings)
                > subtree_chars[container]
            )
            entries.update([container] if has_most_text else ())
    for branch in branches[1:]:
        if branch.parent in entries:
            entries.add(branch)
    return entries


def _compute_branch_paths(branches: list[Branch]) -> tuple[dict, dict]:
    """Compute each branch's path hash and ancestor list.

    In ancestor lists, sibling sections of the same kind all use the first one's path.
    """
    paths = {branches[0]: 0}
    ancestors = {branches[0]: ((0, False),)}
    canonical_paths = {}
    for branch in branches[1:]:
        paths[branch] = _hash(paths[branch.parent], branch.kind, branch.number)
        parent_ancestors = ancestors[branch.parent]
        sibling_key = (
            branch.kind if branch.tag == "section" else (branch.kind, branch.number)
        )
        canonical_path = canonical_paths.setdefault(
            (parent_ancestors[-1], sibling_key), paths[branch]
        )
        ancestors[branch] = (
            *parent_ancestors,
            (canonical_path, branch.is_main or branch.tag == "article"),
        )
    return paths, ancestors


def _find_boundary_paragraphs(blocks: list[Block]) -> dict[Block, int]:
    """Map the first and last paragraphs to 1 and 2 when no markup delimits the article.

    Site navigation and recurring notices tend to appear there, so each is scored as its own leaf.
    """
    blocks_by_branch = defaultdict(list)
    for block in blocks:
        if not block.branch.is_hinted:
            blocks_by_branch[block.branch].append(block)
    body = max(
        blocks_by_branch.values(),
        key=lambda group: sum(len(block.text) for block in group),
        default=[],
    )
    if len(body) < 3 or body[0].branch.in_article:
        return {}
    return {
        block: n for n, block in enumerate([body[0], body[-1]], 1) if not block.heading
    }
