"""Parse possibly malformed HTML into visible text blocks and the branches that contain them.

A branch is a layout element, such as a ``div`` or any element with a class. Plain paragraphs,
headings and list items belong to the enclosing branch, so the branch structure does not depend on
article length.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by function.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LIST_TAGS = {"dl", "ol", "table", "ul"}
_LAYOUT_TAGS = _LIST_TAGS | set(
    "article aside center div footer header main menu nav section".split()
)
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | HEADING_TAGS
    | set(
        "address blockquote caption dd details dialog dt fieldset figcaption figure form hgroup legend "
        "li p pre summary td th tr".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = tuple(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_RENDERED_TAGS = {
    *_RAW_TEXT_TAGS,
    *"audio button canvas datalist object select svg template video".split(),
}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe topbar".split()
)
# Modifier classes such as "has-sidebar" describe a state or topic, not the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)(?=[-_A-Z])\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Used to truncate numeric character references. Eight digits already exceed the Unicode range, and
# int() raises on strings with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Elements nested deeper than this are merged into their ancestor's branch. Their text is preserved.
_MAX_DEPTH = 48


@dataclass(eq=False, slots=True)
class Branch:
    """A layout element: the ``number``-th of its ``kind`` (tag plus name tokens) in ``parent``."""

    parent: "Branch | None" = None
    tag: str = ""
    kind: str = ""
    number: int = 0
    depth: int = 1
    is_hinted: bool = False
    is_header: bool = False
    is_main: bool = False
    in_article: bool = False
    is_data_table: bool = False
    children: list[str] = field(default_factory=list)

    def lineage(self) -> list["Branch"]:
        """Return the branches from the root down to this one, inclusive."""
        return [*self.parent.lineage(), self] if self.parent else [self]


@dataclass(eq=False, slots=True)
class Block:
    """A contiguous run of text. ``heading`` is the heading tag, or empty for other text."""

    branch: Branch
    text: str
    link_chars: int
    heading: str


@dataclass(slots=True)
class _Element:
    tag: str
    branch: Branch
    is_unseen: bool = False
    heading: str = ""
    siblings: dict[str, int] = field(default_factory=dict)


def parse_page(html: str) -> tuple[list[Block], list[Branch]]:
    """Parse ``html`` into blocks and branches in document order. The first branch is the root."""
    parser = _PageParser()
    # Match browser behavior: "<![" opens a comment, and a tag truncated at EOF is not rendered.
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! ["))
    if not re.match(r"<[!/?a-zA-Z]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks, list(parser.branches.values())


class _PageParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.branches = {(): Branch()}
        self.blocks = []
        self._open = [_Element("", self.branches[()])]
        self._open_tags = Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close_last()
        attributes = {name: value or "" for name, value in attrs}
        self._in_link |= tag == "a" and "href" in attributes
        enclosing = self._open[-1]
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_invisible = tag in _NON_RENDERED_TAGS or is_hidden
        branch = (
            enclosing.branch
            if is_invisible
            else self._branch_of(tag, attributes, enclosing)
        )
        if (
            tag in _BLOCK_TAGS
            or is_invisible
            or branch is not enclosing.branch
            or self._open_tags[tag]
        ):
            if branch is not enclosing.branch:
                self.end_block()
            heading = tag if tag in HEADING_TAGS else enclosing.heading
            self._open.append(
                _Element(tag, branch, enclosing.is_unseen or is_invisible, heading)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)
            self._link_chars += len(data) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(element.branch, text, link_chars, element.heading))
        self._text, self._link_chars = [], 0

    def _close_last(self) -> str:
        if self._open[-1].branch is not self._open[-2].branch:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link &= tag not in _LAYOUT_TAGS
        return tag

    def _branch_of(
        self, tag: str, attributes: dict[str, str], enclosing: _Element
    ) -> Branch:
        """Return the branch that the element starts, or the enclosing branch if it starts none."""
        parent = enclosing.branch
        names = " ".join(
            [
                attributes.get("class", ""),
                attributes.get("id", ""),
                attributes.get("role", ""),
            ]
        )
        name_tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        }
        # An id alone doesn't count on a heading or paragraph: it's an anchor derived from the text.
        has_semantic_names = (
            tag in _LAYOUT_TAGS
            or "class" in attributes
            or "role" in attributes
            or tag == "td"
        )
        is_hinted = tag in BOILERPLATE_TAGS or (
            has_semantic_names and bool(name_tokens & _BOILERPLATE_KEYWORDS)
        )
        if tag not in _BLOCK_TAGS and (not is_hinted or self._open_tags["pre"]):
            return parent
        parent.children.append(tag)
        parent.is_data_table |= tag == "th"
        is_layout_candidate = tag in _LIST_TAGS or (
            tag == "td" and not parent.is_data_table
        )
        is_layout = (
            not parent.in_article if is_layout_candidate else tag in _LAYOUT_TAGS
        )
        is_named_container = (
            has_semantic_names
            and name_tokens
            and (tag == "h1" or tag not in HEADING_TAGS)
        )
        if (
            not (is_layout or is_named_container or is_hinted)
            or parent.depth >= _MAX_DEPTH + is_hinted
        ):
            return parent

        kind = " ".join([tag, *sorted(name_tokens)])
        ordinal = enclosing.siblings[kind] = enclosing.siblings.get(kind, 0) + 1
        branch = Branch(parent, tag, kind, ordinal, parent.depth + 1, is_hinted)
        branch.is_header = "header" in {tag, *name_tokens}
        branch.is_main = tag == "main" or attributes.get("role") == "main"
        branch.in_article = parent.in_article or branch.is_main or tag == "article"
        return self.branches.setdefault((parent, kind, ordinal), branch)
