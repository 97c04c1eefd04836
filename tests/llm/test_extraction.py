from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.dom import parse_page
from orderloom.llm.extraction import extract_main_text
from orderloom.llm.wrappers import (
    extract_articles,
    fold,
    induce_wrapper,
    simple_tree_matching,
)
from tests.llm.corpus import run_corpus_sql, prose, table, with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE = prose(-1, 120)
MARKUP_FRAGMENTS = (
    "<p> </p> <div> </div> <h1> <main> <article> <a href=x> <![x < & a b".split()
)


def article(page: int) -> list[str]:
    return [
        prose(page, 6),
        *[
            prose(100 * page + 1_000 + paragraph, 30)
            for paragraph in range(1 + page % 4)
        ],
    ]


def unmarked_layout(page: int) -> str:
    """Render a page with no semantic tags or class names that identify its sections."""
    title, *body = article(page)
    links = "".join(
        f'<a href="/{link}">{prose(page + link + 50, 3)}</a> ' for link in range(6)
    )
    comments = "".join(
        f'<div class="k"><p>{prose(page * 9 + n + 70, 20)}</p></div>'
        for n in range(page % 5)
    )
    optional_banner = "<div>Closed on public holidays</div>" * (page % 2)
    return (
        f"<body><div>Gazette</div>{optional_banner}<div>{links}</div><div><h1>{title}</h1><div><p>{'<p>'.join(body)}"
        f"<p>Thank you for reading.</div></div><div>{prose(page + 90, 9)}</div><div>{comments}</div>"
        f"<div>{BOILERPLATE}</div>"
    )


def table_layout(page: int) -> str:
    title, *body = article(page)
    content = f"<h1>{title}</h1>{'<br><br>'.join(body)}"
    return f"<table><tr><td>Gazette<td>Since 1901<tr><td><a href=/>Home</a><td>{content}<tr><td>{BOILERPLATE}</table>"


def marked_layout(page: int) -> str:
    title, *body = article(page)
    return (
        f'<title>x</title><form><div class="page has-sidebar"><header><h1>Gazette</h1></header><div id="cookieBar">'
        f"{prose(page + 30, 12)}</div><main><article><header><h1>{title}</h1></header><p>{'</p><p>'.join(body)}</p>"
        f'<div class="ad-slot">{prose(page + 40, 9)}</div><form><label>Name</label></form></article>'
        f'<section id="comments"><article><p>{prose(page + 60, 300)}</article></section></main>'
        f"<aside>{prose(page + 20, 200)}</aside><footer>{BOILERPLATE}</footer></div></form>"
    )


@pytest.mark.parametrize("layout", [unmarked_layout, table_layout, marked_layout])
@pytest.mark.parametrize("pages", [3, 20])
def test_extracts_articles_without_boilerplate_or_other_dynamic_content(layout, pages):
    extracted = extract_articles([layout(page) for page in range(pages)])
    assert [" ".join(blocks) for blocks in extracted] == [
        " ".join(article(page)) for page in range(pages)
    ]


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    assert "Thank you for reading." in extract_articles([unmarked_layout(3)])[0]
    assert extract_articles([marked_layout(3)]) == [article(3)]


def test_supports_multiple_layouts_per_host():
    layouts = [unmarked_layout, table_layout, marked_layout]
    extracted = extract_articles([layouts[page % 3](page) for page in range(18)])
    assert [" ".join(blocks) for blocks in extracted] == [
        " ".join(article(page)) for page in range(18)
    ]


@pytest.mark.parametrize("shown", [[1, 1], [1, 1, 1, 1, 1], [1, 1, 1, 1, 1, 1, 2, 3]])
def test_duplicate_articles_are_not_treated_as_boilerplate(shown):
    pages = [
        f"<div>{prose(index, 4)}</div>{marked_layout(page)}"
        for index, page in enumerate(shown)
    ]
    assert extract_articles(pages) == [article(page) for page in shown]


def test_preserves_line_repeated_in_many_articles():
    bodies = [[prose(page, 20)] + ["As ever."] * (page % 2) for page in range(10)]
    assert (
        extract_articles([f"<div><p>{'<p>'.join(body)}</div>" for body in bodies])
        == bodies
    )


def test_entity_decoding_and_whitespace_match_browser_rendering():
    page = (
        "<article><h2> A&amp;B\n&#233;&lt;p&gt; </h2><p>un<b>bro</b>ken<br>next<script>x='</p>'</script><!-- no -->"
        '<span hidden>no</span><ul><li>one<li><a href="/">two</a> and more</ul>tail<p style="display: none">no'
    )
    assert extract_articles([page]) == [
        ["A&B é<p>", "unbroken next", "one", "two and more", "tail"]
    ]


@pytest.mark.parametrize(
    "unseen",
    ["<span hidden>no", "<button>no", "<svg><svg></svg>no", "<video><div>no</div>no"],
)
def test_unclosed_hidden_element_ends_with_its_parent_block(unseen):
    assert extract_articles(
        [f"<article><div>before{unseen}</div><p>after</p></article>"]
    ) == [["before", "after"]]


def test_tree_matching_preserves_order_and_ancestry():
    def build_tree(markup: str):
        return fold([parse_page(markup)])

    wrapper = induce_wrapper(
        [build_tree("<h2></h2><div><p></p><ul></ul></div><pre></pre>")]
    )
    assert (
        simple_tree_matching(
            build_tree("<pre></pre><div><ul></ul><p></p></div><h2></h2><p></p>"),
            wrapper,
        )[0]
        == 3
    )
    assert (
        simple_tree_matching(
            build_tree("<h2></h2><div><p></p></div><pre></pre>"), wrapper
        )[0]
        == 5
    )


def test_preserves_all_text_in_very_deep_and_very_wide_pages():
    deep = "<div>" * 5_000 + "bottom"
    wide = "<article>" + "".join(f"<p>p{n}<h2>h{n}</h2>" for n in range(5_000))
    assert [
        len(blocks) for blocks in extract_articles([deep, wide, f"&#{'9' * 5_000};"])
    ] == [1, 10_000, 1]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP_FRAGMENTS))))
def test_arbitrary_markup_does_not_raise(pages):
    assert len(extract_articles([" ".join(page) for page in pages])) == len(pages)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    duplicate_row = (4, "http://a.test/", "<p>twice")
    rows = [
        (1, None, "<p>no host"),
        (2, "http://b.test", None),
        (None, "x", ""),
        duplicate_row,
        duplicate_row,
    ]
    rows.append((5, "", long_text))
    result = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA))
    ).select("page_id", "text")
    assert_same_rows(
        result,
        [
            (1, "no host"),
            (2, ""),
            (None, ""),
            (4, "twice"),
            (4, "twice"),
            (5, long_text),
        ],
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).count() == 0


def test_large_host_is_processed_in_batches(spark):
    rows = [
        (page, f"https://Big.test/{page}", unmarked_layout(page)) for page in range(200)
    ]
    result = extract_main_text(table(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "blocks"
    )
    assert_same_rows(result, [(page, article(page)) for page in range(200)])


def plain_layout(page: int) -> str:
    """Render the article at the same DOM paths as `unmarked_layout`, but with a different template."""
    title, *body = article(page)
    return (
        f"<div>Courier</div><div><h1>{title}</h1><div><p>{'<p>'.join(body)}</div></div>"
    )


@pytest.mark.parametrize("usual_layout", [marked_layout, plain_layout])
def test_removes_boilerplate_from_rare_layout_on_large_host(spark, usual_layout):
    layouts = [unmarked_layout] * 12 + [usual_layout] * 600
    rows = [
        (page, f"https://big.test/{page}", layout(page))
        for page, layout in enumerate(layouts)
    ]
    result = extract_main_text(table(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "blocks"
    )
    assert_same_rows(result, [(page, article(page)) for page in range(len(rows))])


def make_near_duplicate_page(
    variant: int, headline: str = prose(-2, 6)
) -> tuple[str, list[str]]:
    """Return a page's HTML and expected text blocks. Only the last paragraph depends on `variant`."""
    body = [
        prose(-3, 60),
        prose(-4, 60),
        f"{prose(-5, 20)} edit{variant} {prose(-6, 20)}",
    ]
    heading = prose(-7, 4)
    items = [prose(-8, 7), prose(-9, 7)]
    content = f"<h1>{headline}</h1><p>{'<p>'.join(body)}<h2>{heading}</h2><ul><li>{'<li>'.join(items)}</ul>"
    return f"<article>{content}</article>", [headline, *body, heading, *items]


@pytest.mark.parametrize("copies", [2, 3, 300])
@pytest.mark.parametrize("edited_headline", [False, True])
def test_preserves_full_articles_when_all_pages_are_near_duplicates(
    copies, edited_headline
):
    pages = [
        make_near_duplicate_page(variant, f"{prose(-2, 6)} {variant * edited_headline}")
        for variant in range(copies)
    ]
    assert extract_articles([page for page, _ in pages]) == [
        blocks for _, blocks in pages
    ]


@pytest.mark.parametrize("copies, others", [(2, 30), (40, 80), (115, 5)])
def test_near_duplicates_keep_list_and_subheading_but_not_boilerplate(
    spark, copies, others
):
    pages = [make_near_duplicate_page(variant) for variant in range(copies)]
    for title, *body in map(article, range(others)):
        pages.append(
            (
                f"<article><h1>{title}</h1><p>{'<p>'.join(body)}</article>",
                [title, *body],
            )
        )
    pages_with_footer = [
        page.replace("</article>", "<p>Thank you for reading.</article>")
        for page, _ in pages
    ]
    rows = [
        (page_id, f"https://big.test/{page_id}", page)
        for page_id, page in enumerate(pages_with_footer)
    ]
    result = extract_main_text(table(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "blocks"
    )
    assert_same_rows(
        result, [(page_id, blocks) for page_id, (_, blocks) in enumerate(pages)]
    )


def test_query_returns_each_article_element(spark, large_dir):
    def build_expected_row(page_id: int, url: str, page: str) -> tuple:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page_id, url, text, len(text)

    pages = run_corpus_sql(large_dir, "SELECT page_id, url, html FROM pages")
    assert_same_rows(
        queries.page_main_text(spark, large_dir),
        [build_expected_row(*page) for page in pages],
    )
