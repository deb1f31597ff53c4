"""Tests for main text extraction across page layouts, using synthetic HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.html_extraction import extract_main_text, extract_page_text
from lotwatch.llm.queries import page_texts, read_table
from tests.llm.support import assert_passes_columns_through, make_random_text
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    "A title",
    make_random_text(1, 60),
    "Short.",
    make_random_text(2, 90),
    make_random_text(3, 40),
]
PARTS = {
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "first": f"<p>{BLOCKS[1]}</p>\n<p>{BLOCKS[2]}</p>",
    "second": f"<p>{BLOCKS[3]}</p>\n<p>{BLOCKS[4]}</p>",
    "bare": "<br><br>".join(BLOCKS),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{make_random_text(n, 2)}</a>' for n in range(9))
    + "</ul>",
    "note": make_random_text(4, 15),
    "talk": f'<div><a href="/u">someone</a><p>{make_random_text(5, 300)}</p></div>' * 3,
}
PAGE_TEMPLATES = [
    "<header><h1>Site</h1>{links}</header><main><article>{title}{first}<aside>{note}</aside>"
    "{second}</article><section id=comments><article>{talk}</article></section></main>"
    "<footer>{note}</footer>",
    '<div class="top-menu">{links}</div><div class="page with-sidebar"><div>{title}{first}'
    '<div class="adSlot">{note}</div>{second}</div><div id="sidebar"><p>{note}</p></div></div>',
    "<div>{links}</div><div>{note}</div><div><div>{title}{first}<div>{links}</div>{second}</div>"
    '<div>{links}<p>{note}</p></div></div><div>{note} <a href="/">Imprint</a></div>',
    "<table><tr><td>{links}<td>{title}{first}{second}<tr><td>{note}</table>",
    "<div>{links}</div><div>{bare}</div><div>{links}</div>",
    "<div>{links}</div><div>{title}<section>{first}</section><section>{second}</section></div>",
    "<article><header>{title}</header><div>{first}</div><div>{second}</div><form>{note}</form>",
    "<form><div>{links}</div><div>{title}{first}{second}<button>Send</button></div></form>",
    '<title>{note}</title><script>var t = "</p>";</script>{title}{first}<!-- <p>old</p> -->{second}'
    '<p hidden>{note}</p><div style="display: none">{note}</div><noscript>{note}</noscript>',
    "<div>{links}</div><div>{title}{first}{second}</div><div>{talk}</div>",
    "<h1>Site</h1><article>{title}{first}{second}</article>{talk}",
    "<div>{links}</div><div>{title}{first}{second}</div><div>{note}</div>",
]


@pytest.mark.parametrize("design", PAGE_TEMPLATES)
def test_extracts_article_text(design):
    assert extract_page_text(design.format(**PARTS)).split("\n") == BLOCKS


@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"])
@pytest.mark.parametrize(
    "story",
    [
        "<div>{}{}{}{}{}{}</div><div>{}{}</div>",
        "<div>{}</div><div>{}{}{}{}{}{}</div><div>{}</div>",
        "<div><div>{}{}{}{}{}{}</div></div><div><div>{}{}</div></div>",
        "<div><div>{}{}{}{}{}{}</div></div><div><div>{}{}{}</div>{links}<div>{}{}</div></div>",
    ],
)
def test_extracts_full_article_split_unevenly_across_divs(story, paragraph):
    blocks = [
        make_random_text(seed, 60)[:299] + "." for seed in range(story.count("{}"))
    ]
    page = (
        f"<div>{{links}}</div><div>{story}<aside><p>{{note}}</p></aside></div>{{links}}"
    )
    assert (
        extract_page_text(page.format(*map(paragraph.format, blocks), **PARTS)).split(
            "\n"
        )
        == blocks
    )


@pytest.mark.parametrize("depth", [1, 2000])
def test_preserves_headings_and_paragraphs_between_article_sections(depth):
    lead, *body = (make_random_text(seed, 50 * depth) for seed in range(9))
    section = "<div>" * depth + "<h2>More</h2><div><p>{}<p>{}</div>" + "</div>" * depth
    page = (
        "{links}" * depth
        + "<p>{}</p><div><div>"
        + "<p>{}" * 6
        + "</div></div>"
        + section
    )
    lines = extract_page_text(page.format(lead, *body, **PARTS)).split("\n")
    assert lines == [lead, *body[:6], "More", *body[6:]]


def test_sections_with_linked_headings_are_not_treated_as_comments():
    section = '<div class=part><h2><a href="#top">Part</a></h2><p>{}</p></div>'
    page = "<div class=part>{title}{first}</div>".format(**PARTS)
    page += "".join(map(section.format, BLOCKS[3:]))
    assert extract_page_text(page).split("\n") == [
        *BLOCKS[:3],
        "Part",
        BLOCKS[3],
        "Part",
        BLOCKS[4],
    ]


@pytest.mark.parametrize(
    "footer",
    [
        "<div><a>Imprint</a>",
        "<div><a>Imprint</a> 2024",
        "<div class=end><a>Top</a><p>Bye",
    ],
)
def test_article_with_byline_and_footer_links_is_not_treated_as_comment_thread(footer):
    page = "<div>{title}<p>Lead</p><p>Today</p></div><div><a>Author</a>{first}{second}</div>"
    assert "\n".join(BLOCKS[1:]) in extract_page_text(page.format(**PARTS) + footer)


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a\n\t<b>b</b><i>c</i>&nbsp;&amp;amp; &#x1F600; <a href=x>link</a> 1 < 2<p>&lt;p&gt;"
    assert extract_page_text(page) == "a bc &amp; 😀 link 1 < 2\n<p>"


def test_decodes_numeric_character_references_of_any_length():
    page = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000}; &#x{'0' * 5000}42; &#000128512;"
    assert extract_page_text(page) == "A \ufffd \ufffd B 😀"


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <div> </div> <li> <td> <nav> <h1> <svg/> <article> <![x <!-- &# < > "
            "</ <? word <script> </body> <br/>".split()
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(page):
    assert all(
        line == line.strip() and line for line in extract_page_text(page).splitlines()
    )


def test_handles_edge_case_deeply_nested_and_long_pages(spark):
    paragraphs = [make_random_text(seed, 20) for seed in range(10_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (2, "", ""),
        (None, "no markup", "no markup"),
        (3, f"<nav>{PARTS['links']}</nav><footer>{PARTS['note']}</footer>", ""),
        (4, "<div><b>" * 20_000 + "deep", "deep"),
        (5, "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = spark.createDataFrame(
        [(page_id, None, markup) for page_id, markup, _ in cases], PAGES_SCHEMA
    )
    actual = extract_main_text(pages).select("page_id", "text", "n_chars")
    assert_same_rows(actual, [(page_id, text, len(text)) for page_id, _, text in cases])


def test_empty_input_and_column_passthrough(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
    pages = spark.createDataFrame([(1, "u", "<p>x")], PAGES_SCHEMA)
    assert_passes_columns_through(extract_main_text, pages, ("text", "n_chars"))


def test_query_extracts_article_from_every_sample_page(spark, sample):
    expected = []
    for page in read_table(spark, sample, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, sample), expected)
