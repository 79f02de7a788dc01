"""Test main-text extraction on synthetic sites with known article text."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstcart.llm.page_outline import outline
from firstcart.llm.style_tree import extract_main_text
from tests.llm.corpus import (
    add_conflicting_columns,
    generate_text,
    table,
    collect_sorted,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
FRAGMENTS = "<p> </p> <td> <a </a> <nav> </nav> <!-- <![ &# < > x ' <svg>".split()
FRAGMENTS += (
    "<h1> <h2> <form> <article> <section> </section> <header> <main> Comments".split()
)


def make_article(n):
    blocks = [
        generate_text(n, 5),
        *[generate_text(1000 * n + k, 60) for k in range(1, 2 + n % 4)],
    ]
    return "<p>".join([f"<h1>{blocks[0]}</h1>", *blocks[1:]]), " ".join(blocks)


def unnamed_boxes(n, body):
    """Render a page of plain divs with no semantic hints.

    The legal footer is longer than most articles, and a share prompt is nested in the article.
    """
    return (
        f"<div>Home News Sport</div><div>{generate_text(-n, 6)}</div>"
        f"<div><div>{body}<div>Tell your friends</div></div><div>{generate_text(-1, 30)}</div></div>"
        f"<div>{generate_text(-2, 200)}</div>"
    )


def table_layout(n, body):
    return f"<table><tr><td>{generate_text(-3, 90)}<td>{body}<tr><td>{generate_text(-4, 20)}</table>"


def unnamed_comments(n, body):
    title, rest = body.split("</h1>")
    comments = "".join(f"<div>{generate_text(n + k / 10, 20)}</div>" for k in range(3))
    return f"<div><header>{title}</h1></header><div>{rest}</div></div><div>{comments}</div>"


def named_parts(n, body):
    """Render a page whose boilerplate varies per page, so only markup hints can identify it."""
    return (
        f"<form><header>{generate_text(n + 1, 4)}</header><div class='page with-sidebar'>"
        f"<nav>{generate_text(n + 2, 9)}</nav><div id=cookieNotice>{generate_text(n + 3, 9)}</div>"
        f"<article class=has-ads>{body}<div class='ad-slot'>{generate_text(n + 4, 9)}</div></article>"
        f"<section id=comments><article>{generate_text(n + 5, 900)}</article></section>"
        f"<aside>{generate_text(n + 6, 50)}</aside></div><footer>{generate_text(n + 7, 9)}</footer></form>"
    )


def site(host, layout, page_ids):
    """Return a (page_id, url, html, expected_text) row for each page ID."""
    return [
        (n, f"https://{host}/{n}", layout(n, make_article(n)[0]), make_article(n)[1])
        for n in page_ids
    ]


def assert_extracted_text(spark, pages, **options):
    pages_df = add_conflicting_columns(
        table(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    )
    result_df = extract_main_text(pages_df, **options)
    assert collect_sorted(result_df) == collect_sorted(
        [(n, url, text) for n, url, _, text in pages]
    )


def test_entropy_removes_site_boilerplate_without_hints(spark):
    pages = site("a.example", unnamed_boxes, range(10, 22))
    pages += site("user@A.example:8080", unnamed_boxes, [22])
    pages += site("b.example", table_layout, range(30, 36))
    pages += [pages[0]] * 100
    pages.append(
        (
            23,
            "http://a.example",
            unnamed_boxes(23, "").replace(generate_text(-23, 6), ""),
            "",
        )
    )
    assert_extracted_text(spark, pages, use_hints=False)


def test_falls_back_to_markup_hints_without_repeated_boilerplate(spark):
    long_text = generate_text(0, 200_000)
    pages = site("one.example", named_parts, [100]) + site(
        "many.example", named_parts, range(9)
    )
    pages += site("talk.example", unnamed_comments, range(40, 48))
    pages += site("copies.example", named_parts, [200]) * 3
    pages += [
        (None, None, "<p>No host</p>", "No host"),
        (1, "", None, ""),
        (2, "not a URL", "", ""),
        (3, "http://menu.example", "<nav>Only a menu</nav>", ""),
        (4, "http://long.example", "<div>" * 3000 + long_text, long_text),
    ]
    assert_extracted_text(spark, pages)


# Placeholders: {N} is N words of article text; [N] is N words of boilerplate that varies per page.
MARKED_LAYOUTS = [
    "<article><h1>{5}</h1><p>{50}<ul><li><a href=/x>{6}</a><li><a href=/y>{6}</a></ul></article>",
    "<div class='page has-sidebar'><div><h2>{5}</h2><p>{90}</div><div id=sidebar>[20]</div></div>",
    "<div class=sidebar-left><article><h2>{5}</h2><p>{90}</article><aside>[20]</aside></div>",
    "<article class='post category-social tag-ads'><h2>{5}</h2><div>{90}</div></article>",
    "<form><div id=content><h2>{5}</h2><p>{90}</div><footer>[9]</footer></form>",
    "<form><nav>[4]</nav><div>{90}</div></form>",
    "<div><div><h1>{5}</h1><p>{50}</div><div><h3>12 Comments</h3><div>[200]</div></div></div>",
    "<article><h1>{5}</h1><p>{50}</article><div><div>[90]</div><div>[90]</div></div>",
    "<div><section><h1>{5}</h1><p>{200}</section><section><h2>{4}</h2><p>{40}</section></div>",
    "<header><h1>[2]</h1><nav>[4]</nav></header><div><h2>{5}</h2><p>{90}</div>",
    "<header><h1>[2]</h1></header><div><h1>{5}</h1><p>{90}</div>",
    "<article><h1>{5}</h1><p>{40}</article><div class=related><article><h1>[5]</h1>[90]</article>",
    "<div>{90}</div><aside><article><h1>[5]</h1><p>[30]</article></aside>",
    "<nav>[3]</nav><div class=sidebar><h2>[2]</h2><p>[40]</div>",
]
REPEATING_LAYOUTS = [
    "<article><h1>{5}</h1><h2 class=part>{In short}</h2><p>{50}</article>",
    "<div class=post><h1>{5}</h1><p>{50}<p>{50}<p>Get all our news by mail, every week.</div>",
    "<p><a href=/>Home</a> | <a href=/n>News</a><h1>{5}</h1><p>{50}<hr><p>All rights reserved.",
    "BANNER<div>Home News</div><div><h1>{5}</h1><p>{50}</div><div>"
    + generate_text(-1, 40)
    + "</div>",
    "<div class=tag-[1]><div><h1>{5}</h1><p>{50}</div><div>"
    + generate_text(-1, 150)
    + "</div></div>",
]


def render_page(host, layout, n):
    """Render ``layout`` as a row in the same format as ``site``.

    ``BANNER`` becomes a cookie banner on every third page.
    """
    article_texts = []

    def fill_placeholder(match):
        text = (
            generate_text(1000 * n + match.start(), int(match[1]))
            if match[1].isdigit()
            else match[1]
        )
        article_texts.extend([text] * match[0].startswith("{"))
        return text

    markup = re.sub(r"[{[]([\w ]+)[]}]", fill_placeholder, layout)
    markup = markup.replace(
        "BANNER", "<div>Please accept our cookies.</div>" * (n % 3 == 0)
    )
    return n, f"https://{host}.example/{n}", markup, " ".join(article_texts)


def test_extracts_exact_article_text_from_common_layouts(spark):
    layouts = list(enumerate(MARKED_LAYOUTS + REPEATING_LAYOUTS))
    pages = [
        render_page(f"many-{k}", layout, n) for k, layout in layouts for n in range(12)
    ]
    assert_extracted_text(
        spark,
        pages
        + [
            render_page(f"one-{k}", layout, 1)
            for k, layout in enumerate(MARKED_LAYOUTS)
        ],
    )


def test_merges_article_split_across_containers_and_excludes_comments(spark):
    intro = "<div class=intro><h1>{5}</h1>{130}</div>"
    comments = "<div>[20]</div>" * 3
    layouts = [
        "<div class=post>" + intro + "<div class=more>{70}</div></div>",
        "<main><article><h1>{5}</h1>{30}</article><div>{170}</div></main>",
        "<div>" + intro + "</div><div class=more>{12}</div><div>" + comments + "</div>",
        "<div><div class=lead>{40}</div>" + intro + "</div>",
        "<article><h1>{5}</h1>{90}</article><div class=body><div>{30}</div><div>{30}</div></div>",
        "<article><h1>{5}</h1>{90}</article><div>{30}</div>"
        + "<div class=c>[20]</div>" * 2,
        "<div>{180}</div><div>{20}</div>",
    ]
    hosts = [(k, n_pages) for k in range(len(layouts)) for n_pages in (1, 8)]
    assert_extracted_text(
        spark,
        [
            render_page(f"{k}-{n_pages}", layouts[k], n)
            for k, n_pages in hosts
            for n in range(n_pages)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_extracted_text(spark, [])


@pytest.mark.parametrize(("use_hints", "least_share"), [(True, 1), (False, 0.9)])
def test_extracts_articles_from_sample_pages(spark, sample, use_hints, least_share):
    expected = set()
    for page in pq.read_table(sample / "pages.parquet").to_pylist():
        article_html = re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article_html)).split())
        expected.add((page["page_id"], page["url"], text))
    result_df = extract_main_text(
        spark.read.parquet(f"{sample}/pages.parquet"), use_hints=use_hints
    )
    assert len(expected.intersection(collect_sorted(result_df))) >= least_share * len(
        expected
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &nosuch; a < b &",
            ["<p> &amp; é😀 &nosuch; a < b &"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>c -->b",
            ["ab"],
        ),
        ("a<span hidden><span>x</span>y</span>b<p style='display: none'>z", ["ab"]),
        (
            "<ul><li>a<li>b</ul></div></p>c<button>no</button><![endif]>d",
            ["a", "b", "cd"],
        ),
        ("<p>cut off <a href='htt", ["cut off"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long references"
        ),
    ],
)
def test_outline_blocks_contain_only_visible_text(markup, blocks):
    assert [text for _, text in outline(markup)[0]] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_outline_handles_arbitrary_markup(fragments):
    blocks, branches = outline("".join(fragments))
    assert {leaf for leaf, _ in blocks} == set(range(len(branches)))


def test_extracts_full_article_from_page_with_many_branches(spark):
    paragraphs = [f"Paragraph {n} of a made-up page." for n in range(10_000)]
    body = "".join(f"<div>{text}</div><aside>Advert</aside>" for text in paragraphs)
    page = (
        1,
        "http://long.example/",
        f"<nav>Menu</nav><article><h1>Title</h1>{body}</article>",
    )
    result_df = extract_main_text(table(spark, [page], PAGES_SCHEMA))
    assert collect_sorted(result_df) == [(*page[:2], " ".join(["Title", *paragraphs]))]
