"""All pages here, and the reader comments on them, are made up for the tests."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from fitmill.llm.main_text import composite_density, extract_article, with_main_text
from fitmill.llm.page_tree import Node
from tests.llm.texts import make_random_text
from tests.support import assert_rows

TITLE = "The title"
LINES = [
    make_random_text(1, 70),
    "Short.",
    make_random_text(2, 40),
    make_random_text(3, 90),
]
HEADING = f"<h1>{TITLE}</h1>"
FIRST_HALF, SECOND_HALF = (
    "".join(f"<p>{p}</p>" for p in half) for half in (LINES[:2], LINES[2:])
)
STORY = FIRST_HALF + SECOND_HALF
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{i}>{make_random_text(i, 2)}</a>" for i in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><a href=/u>reader</a><p>{make_random_text(i, 150)}</p></div>"
    for i in range(9)
)
POSTS = "".join(
    f"<article><p>{make_random_text(i, 150)}</p></article>" for i in range(2)
)
MENU = f"<div>{LINKS}</div>"
NOTE = f"<div>{make_random_text(9, 20)}</div>"
FRAGMENTS = "<p> </p> <h1> <a> <td> <li> </div> <div> <![ <! <? <svg/> &# < > x".split()

LAYOUTS = {
    "declared": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div class="cookie-bar">{NOTE}
        </div><main><article><header>{HEADING}<p class=byline>By a writer</p></header>{FIRST_HALF}
        <div class="adSlot">{NOTE}</div><script>var p = "<p>x</p>"</script><!-- remark -->
        <p style="display: none">hidden</p>{SECOND_HALF}<form>{NOTE}</form></article>
        <section id=comments>{COMMENTS}</section></main><aside>{NOTE}</aside><footer>{NOTE}""",
    "undeclared": f"{MENU}{NOTE}<div><div>{HEADING}{STORY}</div>{MENU}</div>{NOTE}",
    "undeclared remarks": f"{MENU}<div>{HEADING}{STORY}</div><div><h2>Said</h2>{COMMENTS}</div>",
    "remarks inside": f"{MENU}<div>{HEADING}{STORY}<div><h2>Said</h2>{COMMENTS}</div></div>",
    "long notice": f"<div><p>{make_random_text(8, 300)}</p></div><article>{HEADING}{STORY}</article>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADING}{STORY}<td>{NOTE}{LINKS}<tr><td>{NOTE}</table>",
    "line breaks": f"{MENU}<div>{HEADING}{'<br><br>'.join(LINES)}</div>{NOTE}",
    "unclosed": f"<title>Tab</title>{MENU}<div>{HEADING}<p><b>" + "<br><p>".join(LINES),
    "title apart": f"{MENU}<div>{HEADING}<div>{STORY}</div></div>{NOTE}",
    "title in header": f"{MENU}<article><header><h2>{TITLE}</h2></header>{STORY}</article>",
    "two parts": f"<div>{HEADING}{FIRST_HALF}</div>{MENU}<div>{SECOND_HALF}</div>{NOTE}",
    "sections": f"{NOTE}<div>{HEADING}<section>{FIRST_HALF}</section><section>{SECOND_HALF}",
    "wrapped": f"<form><div class=has-sidebar><div>{HEADING}{STORY}{LINKS}</div>{NOTE}</form>",
    "mostly menus": f"<div>{MENU * 150}<div>{HEADING}{STORY}</div></div>",
    "described": f"""<div class=with-sidebar><article class="post hasComments tag-cookies">
        <h2>{TITLE}</h2>{STORY}</article><div class="sidebar has-border">{NOTE}</div></div>""",
    "heading anchor": f"{MENU}<article><h2 id=related-work>{TITLE}</h2>{STORY}</article>",
    "posts inside": f"<article>{HEADING}{STORY}<section><h2>Said</h2>{POSTS}</section></article>",
    "posts beside": f"<main><article>{HEADING}{STORY}</article>{POSTS}</main>",
    "teaser first": f"<article><h1>Next</h1>{NOTE}</article><article>{HEADING}{STORY}</article>",
    "title before article": f"{MENU}<main>{HEADING}<article>{STORY}</article></main>{NOTE}",
    "deep": "<div>" * 5000 + HEADING + STORY,
}


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == [TITLE, *LINES]


@pytest.mark.parametrize("heading", [HEADING, f"<h2>{TITLE}</h2>"])
def test_short_teaser_in_article_tag_does_not_replace_main_text(heading):
    lines = [make_random_text(i, 60) for i in range(20)]
    page = f"<div>{heading}{to_html_paragraphs(lines)}</div><article><h1>Next</h1><p>One line</p></article>"
    assert extract_article(page).split("\n") == [TITLE, *lines]


def test_long_teaser_in_article_tag_does_not_replace_main_text():
    page = f"<div>{HEADING}{STORY}</div><article><h1>Next</h1><p>{make_random_text(7, 150)}</p></article>"
    assert extract_article(page).split("\n")[:5] == [TITLE, *LINES]


@pytest.mark.parametrize("between", ["", MENU], ids=["adjacent", "apart"])
@pytest.mark.parametrize("lead_lines", [0, 1, 5, 10, 14])
def test_keeps_body_when_article_tag_holds_only_title_and_lead(lead_lines, between):
    lines = [make_random_text(i, 60) for i in range(20)]
    lead = to_html_paragraphs(lines[:lead_lines])
    body = to_html_paragraphs(lines[lead_lines:])
    page = f"{MENU}<article>{HEADING}{lead}</article>{between}<div>{body}</div>{NOTE}"
    assert extract_article(page).split("\n") == [TITLE, *lines]


def test_keeps_short_paragraphs_after_dense_lead():
    lead = make_random_text(99, 200)
    lines = [make_random_text(i, 15) for i in range(20)]
    page = f"<article>{HEADING}<p>{lead}</p></article><div>{to_html_paragraphs(lines)}</div>"
    assert extract_article(page).split("\n") == [TITLE, lead, *lines]


def test_handles_inline_markup_entities_and_whitespace():
    page = "<p> One\n\t<i>two</i>three <a href=x>four</a>&nbsp;&amp;lt; &#x1F600; 1 < 2</p><p> </p>"
    assert extract_article(page) == "One twothree four &lt; 😀 1 < 2"


def test_keeps_comments_in_highlighted_code():
    page = "<p>Run this.</p><pre><code>x = 1 <span class=comment># the start</span></code></pre>"
    assert extract_article(page) == "Run this.\nx = 1 # the start"


def test_menu_only_page_without_nav_tags_has_no_article():
    assert extract_article(MENU * 3) == ""


def test_composite_density_matches_published_formula():
    node = Node("div", {}, None, chars=200, link_chars=40, tags=10, link_tags=2)
    base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    assert composite_density(node, 0.25) == approx(
        20 * math.log(5 * 5) / math.log(base)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_article("".join(fragments))


def test_with_main_text_preserves_all_rows(frame):
    long_page = "<p>many words</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, "bare"),
        (4, "bare"),
        (None, long_page),
    ]
    schema = "page_id long, html string, text int"
    result = with_main_text(frame(schema, [(*row, 0) for row in rows])).drop("html")
    expected_texts = ["", "", "", "bare", "bare", "\n".join(["many words"] * 20_000)]
    assert_rows(
        result, [(page_id, text) for (page_id, _), text in zip(rows, expected_texts)]
    )
    assert with_main_text(frame(schema, [])).isEmpty()
