"""Tests for HTML text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm.html_text import extract_main_text, extract_page_text
from farehouse.llm.queries import page_texts, read_table
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpora import LONG_TEXT, sort_rows, generate_prose

FIRST = generate_prose(1)
SECOND = generate_prose(2)
OTHER = generate_prose(3)
LINKS = '<div><a href="/">Home</a> | <a href="/news">All the news</a></div>'
BORDERLINE = "This is a sentence of some length, but it is not long enough to be judged on its own."
HTML_FRAGMENTS = [
    *"<>/&\"'= a\n",
    "<a href>",
    *"<p> </p> <li> </a> <b> <article> <!-- <br> <svg>".split(),
]


def test_extracts_article_blocks_from_sample_pages(spark, data_root):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    data_dir = str(data_root / "sf0.1")
    expected_pages = [
        (page_id, url, extract_article_text(page_html))
        for page_id, url, page_html in rows(read_table(spark, data_dir, "pages"))
    ]
    assert rows(page_texts(spark, data_dir)) == [
        (*page, len(page[2])) for page in expected_pages
    ]


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([LINKS, FIRST, "Short.", SECOND, LINKS], [FIRST, "Short.", SECOND]),
        ([LINKS, "Short.", FIRST, "Short.", LINKS], [FIRST]),
        ([FIRST, BORDERLINE, LINKS, BORDERLINE, LINKS], [FIRST, BORDERLINE]),
        ([FIRST, "cheap shoes bags watches " * 20, SECOND], [FIRST, SECOND]),
        ([FIRST, f'<a href="/more">{OTHER}</a> more'], [FIRST]),
        ([LINKS, "<h2>Title</h2>", FIRST], ["Title", FIRST]),
    ],
    ids=[
        "short between good",
        "short beside bad",
        "borderline",
        "no stop words",
        "mostly link",
        "heading",
    ],
)
def test_classifies_non_semantic_blocks_by_text_and_context(blocks, kept):
    assert (
        extract_page_text("".join(f"<div>{block}</div>" for block in blocks)).split(
            "\n"
        )
        == kept
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize(
    "furniture",
    [
        "<header><p>{}</p></header>",
        "<aside>{}</aside>",
        "<footer>{}</footer>",
        '<div class="cookie-notice">{}</div>',
        "<div id=sidebar><p>{}</div>",
        '<section class="comments"><article><p>{}</p></article></section>',
        '<div class="ad slot">{}</div>',
        "<form><label>{}</label><input></form>",
        '<script>let text = "</p>{}";</script>',
        "<style>/* {} */</style>",
        "<!-- <p>{}</p> -->",
        '<p style="display: none">{}</p>',
    ],
)
def test_removes_boilerplate_even_when_it_contains_prose(wrapper, furniture):
    boilerplate = furniture.format(OTHER)
    page = f"<body>{boilerplate}<{wrapper}><h1>Title</h1><p>{FIRST}</p>{boilerplate}<p>{SECOND}</p><p>End.</p></{wrapper}>{boilerplate}"
    assert extract_page_text(page).split("\n") == ["Title", FIRST, SECOND, "End."]


@pytest.mark.parametrize(
    ("opening", "closing"), [("<div>", "</div>"), ("<table><tr><td>", "</table>")]
)
def test_sample_pages_yield_same_text_without_semantic_markup(
    spark, data_root, opening, closing
):
    for (page,) in rows(read_table(spark, str(data_root / "sf0.01"), "pages"), "html"):
        non_semantic_html = re.sub(
            r'(?<=<)div class="ad"|(?<=[</])(nav|footer)(?=>)', "div", page
        )
        assert extract_page_text(
            non_semantic_html.replace("<article>", opening).replace(
                "</article>", closing
            )
        ) == extract_page_text(page)


def test_prefers_article_over_main_element_unless_it_is_a_teaser():
    title = "<h1>Title</h1>"
    teaser = "<article><p>Read on</p></article>"
    assert (
        extract_page_text(
            f"<main>{title}<article><p>{FIRST}</article><div>{OTHER}</div></main>"
        )
        == f"Title\n{FIRST}"
    )
    assert (
        extract_page_text(f"<main>{title}<p>{FIRST}</p>{teaser}</main>")
        == f"Title\n{FIRST}"
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = '<article><P title="a>b"> caf&eacute;&nbsp;&#x1F695;\n <b>bo</b>ld<br>&amp;lt; 1 < 2 <li>one<li>two'
    assert extract_page_text(page) == "café 🚕 bold &lt; 1 < 2\none\ntwo"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_non_empty_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>x<hr>", "<a ", "<!--", "&#" + "9" * 50, '<p a="', "<script>", "</x>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start < 5


def test_preserves_edge_case_rows(spark):
    expected_texts = {
        None: "",
        "": "",
        LINKS: "",
        "bare words": "bare words",
        f"<p>{LONG_TEXT}": LONG_TEXT,
    }
    records = [
        (page_id, page_html) for page_id in (None, 1, 1) for page_html in expected_texts
    ]
    result_df = extract_main_text(
        make_df(spark, records, {"page_id": "bigint", "html": "string"})
    )
    assert rows(result_df) == sort_rows(
        (page_id, expected_texts[page_html]) for page_id, page_html in records
    )
