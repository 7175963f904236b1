"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries
from cupel.llm.main_text import composite_density, extract_main_text, main_text_of
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import frame, generate_text

FIRST, SECOND, THIRD, OTHER = (generate_text(seed, 60) for seed in range(4))
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = f"Title {FIRST} Short. {SECOND} {THIRD}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<title>Tab</title><header><h1>Site</h1></header><nav>{LINKS}</nav>
        <article class="with-comments"><header><h1>Title</h1></header><aside>{OTHER}</aside>
        {BODY}<footer>By us</footer>
        </article><section id="comments">{f"<article><p>{OTHER}</p></article>" * 30}</section>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice">{OTHER}</div>
        <div class="post"><div class="post-header"><h1>Title</h1></div><div class="text">{BODY}
        <div class="ad-slot">{OTHER}</div><form><p>{OTHER}</p></form></div></div></div>""",
    "nameless": f"""<div>{LINKS}</div><div><div><h1>Title</h1>{BODY}{LINKS}</div>
        <div><p>{OTHER}</p>{LINKS}</div></div><div>{OTHER}</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><b>Title</b><br>{FIRST}<br>Short.<br>{SECOND}<br>{THIRD}
        <tr><td><a href="/">Home</a> Imprint</table>""",
    "split": f"""<div>{LINKS}</div><div><h1>Title</h1>
        <div class="t"><p>{FIRST}</p><p>Short.</p></div>
        <div class="x">Buy <a href="/">this</a></div>
        <div class="t"><p>{SECOND}<p>{THIRD}</div></div>""",
    "flagged": f"""<div class="has-sidebar noAds"><div><h2>Title</h2>{BODY}</div>
        <div class="sidebar no-print">{OTHER}</div></div>""",
    "wrapped": f'<div class="sidebar-left"><div><h1>Title</h1>{BODY}</div></div>',
    "form": f"""<form><nav>{LINKS}</nav><div><h2>Title</h2>{BODY}</div>
        <footer>{OTHER}</footer></form>""",
    "flat": f"<h1>Title</h1>{LINKS}{BODY}<p hidden>{OTHER}</p><script>w('<p>x</p>')</script>",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text_of(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;b&nbsp;&#x1F621;\n\t&lt;p&gt; </p>", "a&b 😡 <p>"),
        (
            "<p>un<b>break<i>able</b></i><br>next<p><b>open<p>last",
            "unbreakable next open last",
        ),
        (
            '<article><p><a href="/">Only a link</a></p><ul><li>a<li>b</ul>',
            "Only a link a b",
        ),
        (f'<div class="ad">{OTHER}</div><article><h1>Hi</h1></article>', "Hi"),
        (f"<nav>{LINKS}</nav><article></article><footer>{OTHER}</footer>", ""),
        ("<article><p hidden>secret<p>one<ul><li hidden>secret<li>two</ul>", "one two"),
        ("<p>one <noscript><p>secret</p></noscript>two", "one two"),
        ("no markup<!-- <p>hidden</p> -->", "no markup"),
        ("<![<x>a<![endif]> R&D", "a R&D"),
        ('<p>cut off <a href="/somewh', "cut off"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_handles_html_edge_cases(page, text):
    assert main_text_of(page) == text


def test_links_and_tags_reduce_text_density():
    baseline = composite_density(400, 4, 0, 0, 0.2)
    assert baseline > composite_density(400, 40, 0, 0, 0.2)
    assert (
        baseline
        > composite_density(400, 4, 200, 2, 0.2)
        > composite_density(400, 4, 400, 4, 0.2)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TAGS) | st.sampled_from(["x", "some words", "<![", "&"]))
)
def test_malformed_html_gives_whitespace_normalized_text(fragments):
    text = main_text_of("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    pages = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "<div>" * 20_000 + "deep"),
        (3, f"<p>{long_text}"),
    ]
    pages_df = corpus.with_conflicting_columns(
        frame(spark, "page_id bigint, html string", pages), "text"
    )
    rows = collect_rows(extract_main_text(pages_df))
    assert [row["text"] for row in rows] == ["", "", "", "deep", long_text]
    assert corpus.conflicting_columns_preserved(rows)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_realistic_pages(spark, medium_tables):
    rows_by_id = {
        row["page_id"]: row
        for row in collect_rows(queries.page_main_text(spark, medium_tables))
    }
    for page in corpus.run_corpus_sql("FROM pages", medium_tables):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_id.pop(page["page_id"]) == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
    assert not rows_by_id
