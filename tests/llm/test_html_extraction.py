"""Tests for article extraction and boilerplate removal across layouts. All pages are synthetic."""

import html
import re

import pytest

from meterspark.llm.html_extraction import extract_articles, extract_main_text
from meterspark.llm.queries import page_articles
from tests.llm.support import pages, prose, stored_rows
from tests.support import collect_sorted_tuples

ONE, TWO, NOISE = (prose(seed, 30).replace(" ", ", ", 3) for seed in range(3))
BODY_HTML = (
    f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><p>{TWO}</p><ul><li>a<li>b</ul><p>End."
)
ARTICLE_TEXT = f"Title {ONE} Part {TWO} a b End."
LINKS_HTML = "".join(f'<li><a href="/{n}">{NOISE}</a></li>' for n in range(8))
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<aside><p>{NOISE}</aside></main><footer><p>{NOISE}</footer>",
    "labelled": f'<div id="cookieNotice"><p>{NOISE}</div><div class="post">{BODY_HTML}</div>'
    f'<div class="left-sidebar"><p>{NOISE}</div>',
    "unlabelled": f"<div><ul>{LINKS_HTML}</ul></div><div>{BODY_HTML}</div><div>All rights reserved</div>",
    "longer comments": f'<div>{BODY_HTML}</div><div id="comments">'
    f'{f"<article><p>{NOISE}</article>" * 9}</div>',
    "inner furniture": f'<article><div class="ad">{NOISE}</div>{BODY_HTML}<form><p>{NOISE}</form>'
    f'<div hidden>{NOISE}</div><p style="display: none">{NOISE}</p><ul><li><a href=x>More</a></ul>',
    "wrapped": f'<form><div class="sidebar-right"><div>{BODY_HTML}</div><nav>x</nav></div></form>',
    "described": f'<div class="post tag-social">{BODY_HTML}</div><aside>{NOISE * 9}</aside>',
    "table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}</table>",
    "siblings": f'<div><h1>Title</h1><div><p>{ONE}</div><div class="ad">x</div><h2>Part</h2>'
    f"<div><p>{TWO}<ul><li>a<li>b</ul><p>End.</div></div>",
    "sections": f"<article><header><h1>Title</h1><p>By someone</header><section><p>{ONE}</section>"
    f"<section><h2>Part</h2><p>{TWO}</section><section><ul><li>a<li>b</ul>End.</section></article>",
    "unlabelled comments": f"<div>{BODY_HTML}</div><div><h3>9 Comments</h3>"
    f'{f"<div><h4>Someone</h4><p>{NOISE}</div>" * 9}</div>',
    "appended comments": f"<article>{BODY_HTML}<h2>Comments (1)</h2><p>{NOISE}<h2>Leave a reply</h2>",
    "unlabelled notices": f"<p>{NOISE}</p><div>{BODY_HTML}</div><p>&copy; {NOISE}",
    "teasers": f'<div class="story">{BODY_HTML}</div><div>{f"<article><p>{NOISE}</article>" * 9}</div>',
    "nested replies": f'<article>{BODY_HTML}<section>{f"<article><p>{NOISE}</article>" * 9}</section>',
    "wrapped siblings": f"<div><div><div><h1>Title</h1><p>{ONE}</div></div>"
    f"{'<div>' * 4}<h2>Part</h2><p>{TWO}<ul><li>a<li>b</ul><p>End.",
    "scripts": f"<title>x</title><SCRIPT>a = '</p><div>'</SCRIPT><style>p {{}}</style>"
    f'<!-- <p>{NOISE} --><div title="a > b">{BODY_HTML}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "frame",
    [
        '<body class="header-fixed"><div>{}</div>',
        "<form><nav>menu</nav><div>{}</div></form>",
        '<div class="layout sidebar-right"><article>{}</article><aside>more</aside></div>',
        '<a href="#a">Skip</a><div id="content-sidebar-wrap"><div>{}</div><p class="sidebar">more',
        '<article class="post comments-open">{}</article>',
    ],
)
def test_keeps_article_without_headline_inside_boilerplate_wrapper(frame):
    assert (
        extract_main_text(frame.format(f"<p>{ONE}</p><p>{TWO}</p>")) == f"{ONE} {TWO}"
    )


@pytest.mark.parametrize(
    "source",
    [
        f'<div class="cookie"><p>{NOISE}</p><footer>OK</footer></div>',
        f"<form><p>{NOISE}</p><button>Send</button></form>",
        f'<div id="comments"><article><p>{NOISE}</p><footer>Someone</footer></article></div>',
        f'<article></article><div class="sidebar"><nav>menu</nav><p>{NOISE}</div>',
        "<header><h1>The name of the site</h1></header><article></article>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(source):
    assert extract_main_text(source) == ""


def test_decodes_very_long_numeric_character_references():
    assert extract_main_text(f"<p>&#{'9' * 5000};&#{'0' * 5000}65;") == "\ufffdA"


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c<br>d &amp;lt; &#x1F600;&eacute; 1 < 2</p>",
            "a bc d &lt; 😀é 1 < 2",
        ),
        ("just text", "just text"),
        ("<p>a<span hidden>x<span>y</span>z</span>b <ins class=ad>x</ins>c", "ab c"),
        ("<p>a<span hidden>never closed<p>b <i hidden/>c", "a b c"),
        ('<pre>a <span class="comment"># b</span></pre>', "a # b"),
        ("<h2>Comments</h2><p>a<h2>Loops</h2><p>b", "Comments a Loops b"),
        ('<p>a<h2 id="social-impact">Social impact</h2><p>b', "a Social impact b"),
        (
            "<header><h1>The name of the site</h1></header><div><p>Brief.</div>",
            "Brief.",
        ),
        ("<nav>only a menu</nav>", ""),
        ("</div></p>kept<script>never closed", "kept"),
        ("kept<a href='never closed", "kept"),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(source, text):
    assert extract_main_text(source) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<ul><li>", "<b", "<!--", "</p>", '<a b="', "<blockquote>x"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_main_text(f"<article>start {piece * 50_000}").startswith("start")


def test_extracts_full_text_for_every_row(spark):
    long_html = f"<p>{ONE}</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>😀"),
        (3, "u", "<p>😀"),
        (None, "v", long_html),
    ]
    long_text = " ".join([ONE] * 20_000)
    assert collect_sorted_tuples(extract_articles(pages(spark, rows))) == [
        *[(1, None, "", 0), (2, "u", "", 0), (3, "u", "😀", 1), (3, "u", "😀", 1)],
        (None, "v", long_text, len(long_text)),
    ]
    assert extract_articles(pages(spark, [])).count() == 0


def test_strips_byte_order_mark(spark):
    assert extract_articles(pages(spark, [(1, "u", "\ufeff<p>a")])).first().text == "a"


def test_sample_text_matches_article_elements(spark, sample_dir):
    def extract_article_with_regex(source):
        inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    rows = stored_rows(sample_dir, "pages", "page_id", "html")
    articles_df = page_articles(spark, sample_dir).select("page_id", "text")
    assert collect_sorted_tuples(articles_df) == sorted(
        (page_id, extract_article_with_regex(source)) for page_id, source in rows
    )
