"""Tests for main content extraction from synthetic pages, with and without semantic markup."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from threadtally.llm.html_extraction import (
    composite_density,
    extract_text,
    extract_main_text,
)

FIRST, SECOND, THIRD, OTHER = (
    generate_text(seed, 60, per_line=60) for seed in range(4)
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>No.</p><p>{SECOND}</p>"
EXPECTED_TEXT = f"Title\n\n{FIRST}\n\nNo.\n\n{SECOND}"
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))

LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": (
        "<!DOCTYPE html><html><head><title>a <b> c</title><style>p{}</style>"
        "<script>let p = '</p>' < 1;</script></head><body><header><h1>Site</h1></header>"
        f"<nav>{LINKS}</nav><!-- <p>old</p> --><article>{ARTICLE_HTML}</article>"
        f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer></body></html>"
    ),
    "named": (
        f"<div class='cookie-notice'>{OTHER}</div><div class='layout has-sidebar'><div>{ARTICLE_HTML}"
        f"<div class=adBox>{OTHER}</div></div><div id=comments>{f'<p>{OTHER}' * 9}</div></div>"
    ),
    "unnamed": (
        f"<div><ul>{LINKS}</ul></div><div>We use small files.</div><div><div>{ARTICLE_HTML}</div></div>"
        f"<div>{'<div><a href=u>ann</a><span>Nice one</span><a href=r>reply</a></div>' * 6}</div>"
        "<p>All rights reserved</p>"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Since 1999</table>",
    "wrapped": f"<form><div class='sidebar-wrap'>{ARTICLE_HTML}</div><button>Send</button></form>",
    "noisy": (
        f"<article>{ARTICLE_HTML}<p hidden>x</p><p style='display: none'>y</p><ul>{LINKS}</ul>"
        f"<form><p>{OTHER}</p></form><article class=comment><p>{OTHER}</p></article></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_links_reduce_text_density():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 20, 4, 2, 0.25) == pytest.approx(
        25 * math.log(10, base)
    )
    assert (
        composite_density(100, 100, 4, 4, 0.25) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_extracts_split_article_in_document_order():
    page = f"<div><p>{THIRD}<p>{OTHER}</div><div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div>"
    assert extract_main_text(page) == f"{THIRD}\n\n{OTHER}\n\n{EXPECTED_TEXT}"


def test_keeps_short_blocks_around_densest_element():
    page = f"<ul>{LINKS}</ul><div><h2>Two</h2><ol><li>{FIRST}<li>{SECOND}</ol><p>End.</p></div>"
    assert extract_main_text(page) == f"Two\n\n{FIRST}\n\n{SECOND}\n\nEnd."


@pytest.mark.parametrize("region", ["article", "main"])
def test_prefers_semantic_element_over_longer_sibling_text(region):
    page = f"<div><p>{OTHER}<p>{THIRD}</div><{region}><h1>Title</h1><p>Brief.</p></{region}>"
    assert extract_main_text(page) == "Title\n\nBrief."


def test_drops_teasers_and_fine_print_next_to_content_with_heading():
    page = f"<div><div>{ARTICLE_HTML}</div><article><p>Read on</p></article><p>Since 1999</p></div>"
    assert extract_main_text(page) == EXPECTED_TEXT


def test_keeps_comments_in_highlighted_code():
    code = "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>"
    assert (
        extract_main_text(f"<div>{ARTICLE_HTML}{code}</div>")
        == f"{EXPECTED_TEXT}\n\nx = 1 # one"
    )


def test_heading_id_does_not_mark_boilerplate():
    headings = "<h2 id='related-work'>Related work</h2><h2 class='comments-title'>9 replies</h2>"
    assert (
        extract_main_text(f"<div>{ARTICLE_HTML}{headings}</div>")
        == f"{EXPECTED_TEXT}\n\nRelated work"
    )


@pytest.mark.parametrize(
    "name", ["commentlist", "disqus_thread", "respond", "adsbygoogle"]
)
def test_blog_class_names_mark_boilerplate(name):
    assert (
        extract_main_text(
            f"<div>{ARTICLE_HTML}<div class='{name}'>{f'<p>{OTHER}' * 9}</div></div>"
        )
        == EXPECTED_TEXT
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<P title='a>b'> caf&eacute; &amp;lt; 1 < 2\n\t<b>bo</b>ld<br>&#x1F642;<p><b>open<p>next"
    assert extract_main_text(page) == "café &lt; 1 < 2 bold 🙂\n\nopen\n\nnext"


@given(
    st.lists(
        st.sampled_from([*"<>/'\"= &#;!-", "p", "a", "div", "script", "<li>", "</p>"])
    )
)
def test_malformed_html_returns_normalized_text(fragments):
    blocks = extract_main_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("plain <a href='", "plain"),
        ("&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{FIRST}" * 5_000, "\n\n".join([FIRST] * 5_000)),
        *[(ARTICLE_HTML, EXPECTED_TEXT)] * 2,
    ]
    pages = with_conflicting_columns(
        create_df(spark, "html STRING, text INT", [(page, 1) for page, _ in cases])
    )
    assert_same_rows(collect_tuples(extract_text(pages).select("html", "text")), cases)
