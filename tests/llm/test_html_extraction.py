"""Tests that extraction returns the full article and no boilerplate, with or without semantic markup."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrywatch.llm.html_extraction import extract_main_text, extract_page_text
from ferrywatch.llm.queries import page_main_text
from tests.llm.corpora import generate_text, read_sample_table, with_conflicting_columns
from tests.support import collect_sorted_rows, sample_dir


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(rng, 6)}, {generate_text(rng, 7)}." for _ in range(count)
    )


ARTICLE = [
    "The headline",
    generate_sentences(1, 5),
    "A subheading",
    generate_sentences(2, 4),
    "first point",
    "second point",
    "Yes.",
    generate_sentences(3, 3),
]
HEADLINE = f"<h1>{ARTICLE[0]}</h1>"
BODY = (
    "<p>{}</p><h2 id='related-work'>{}</h2><p>{}<ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote><p>{}</p>"
).format(*ARTICLE[1:])
MENU = "<ul>" + "<li><a href='/x'>Somewhere else, far away.</a></li>" * 30 + "</ul>"
NOTICE = generate_sentences(4, 1)
REMARK = generate_sentences(5, 6)
TAG_SOUP = r"</?(p|div|li|td|tr|a|b|h1|header|article|form|script)( class=(ad|header))?/?>|x\. |<|&"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav>"
    f"<main><article><header>{HEADLINE}<p>By me</p></header>{BODY}"
    f"<footer>{NOTICE}</footer></article>"
    f"<section id='comments'>{f'<article><p>{REMARK}</article>' * 9}</section></main>"
    f"<aside><p>{REMARK}</aside><form><p>{NOTICE}<input><button>Send</button></form>",
    "named": f"<body class='has-sidebar'><div id='site-header'>{NOTICE}</div><div class='content-sidebar-wrap'>"
    f"<div class='post tag-social'>{HEADLINE}<div class='adSlot'>{NOTICE}</div>{BODY}"
    f"<p class='cookie-notice'>{NOTICE}</p></div>"
    f"<div class='sidebar'><p>{NOTICE}</p></div></div><div style='display: none'>{REMARK}</div>",
    "anonymous": f"<div class='a'>{MENU}</div><div class='b'><p>{NOTICE}</div><div class='c'><div class='d'>{HEADLINE}"
    f"<div class='e'>{BODY}</div></div>"
    f"<div class='f'>{f'<div class=g><b>Ann</b><p>{REMARK}</p></div>' * 12}</div></div>"
    f"<div class='h'>{NOTICE}</div>",
    "bare divs": f"<div>{MENU}</div><div><p>{NOTICE}</p></div><div>{HEADLINE}{BODY}</div><div><p>{NOTICE}</p></div>",
    "numbered": f"<div id='c0'><div class='c1'><p>{NOTICE}</div><div class='c2'>{HEADLINE}{BODY}</div>"
    f"<div class='c3'><h3>Said</h3>{f'<div class=c4><p>{REMARK}</p></div>' * 5}</div></div>",
    "table": f"<table><tr><td colspan=2>{NOTICE}<tr><td>{MENU}<td>{HEADLINE}{BODY}<tr><td>{NOTICE}</table>",
    "one form": f"<form><div class='menu'>{MENU}</div><div>{HEADLINE}{BODY}</div></form>",
    "teasers": f"<article>{HEADLINE}{BODY}</article>"
    + f"<article><h2><a href=x>More</a></h2><p>{NOTICE}</article>" * 4,
    "much discussed": f"<div class='with-comments'>{HEADLINE}{BODY}</div><div id=replies>{REMARK * 20}</div>",
    "blog": f"<div id=page><div class=header><h1>Site</h1></div><div class=post><div class=post-header>{HEADLINE}"
    f"By me</div><div class=post-body>{BODY}</div></div></div>",
    "nested articles": f"<article>{HEADLINE}{BODY}<section><article><p>{REMARK}</article></section></article>",
    "only remarks are articles": f"<div>{HEADLINE}{BODY}</div>"
    + f"<article><p>{REMARK}</article>" * 3,
    "nothing else": HEADLINE + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<!doctype html><title>A title</title>{LAYOUTS[layout]}"
        ).split("\n")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a &amp;amp; b&nbsp;&#233;&#x41;&lt;p&gt;\n\t c </p>",
            "a &amp; b éA<p> c",
        ),
        (
            "<P TITLE='a > b'>in<B>line</B> <a href=x>a</a><br>next 1 < 2</P>",
            "inline a next 1 < 2",
        ),
        (
            "<p>a<script>'</p><p>b'</script><style>p{}</style><!-- <p>c --><svg><text>d</text></svg></p>",
            "a",
        ),
        (
            "</div></p><p><b>never closed<p>second</b> part</i>",
            "never closed\nsecond part",
        ),
        ("<font><p>one</font> block</p>", "one block"),
        ("<p>cut off<a href='", "cut off"),
        pytest.param(f"<p>a&#{'9' * 5_000};b", "a\ufffdb", id="endless reference"),
        ("no markup at all", "no markup at all"),
        (f"<nav>{MENU}</nav><footer>{NOTICE}</footer>", ""),
    ],
)
def test_parsing_matches_browser_behavior(markup, text):
    assert extract_page_text(markup) == text


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.from_regex(TAG_SOUP, fullmatch=True)))
def test_malformed_html_yields_trimmed_non_empty_lines(parts):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(parts)).splitlines()
    )


def test_query_output_matches_article_element_text(spark):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read_sample_table("pages")
    ]

    assert collect_sorted_rows(page_main_text(spark, sample_dir("sf0.01"))) == expected


def test_preserves_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(3, "u", "<p>𝄞")] * 2,
        (4, "u", "<div>" * 20_000 + "deep"),
        (None, "u", "<p>ab" * 99_999),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )

    actual = collect_sorted_rows(
        extract_main_text(pages_df.selectExpr("*", "'clash' AS text")),
        "page_id",
        "url",
        "n_chars",
    )

    assert actual == [
        (1, None, 0),
        (2, "u", 0),
        (3, "u", 1),
        (3, "u", 1),
        (4, "u", 4),
        (None, "u", 299_996),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
