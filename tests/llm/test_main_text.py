"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolake.llm import queries
from promolake.llm.main_text import find_dense_lines, with_main_text
from promolake.session import create_local_dataframe
from tests.helpers import assert_same_rows, read_input_rows

TITLE = "The harbour reopens"
FIRST_PARAGRAPH = " ".join(
    [
        "After three months of repairs the harbour opened again, and the first ferry left at dawn."
    ]
    * 2
)
SHORT_PARAGRAPH = "It was full."
LAST_PARAGRAPH = "The council expects that the new wall will last for fifty years, although the storms are getting worse."
ARTICLE = "\n\n".join([TITLE, FIRST_PARAGRAPH, SHORT_PARAGRAPH, LAST_PARAGRAPH])

HEADING = f"<h1>{TITLE}</h1>"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p>"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "Contact")
    )
    + "</ul>"
)
BOILERPLATE_TEXT = (
    "This sentence is no part of the article, however long and well written it may be. "
)
COMMENTS_HTML = f'<div><a href="/u">reader</a><p>{BOILERPLATE_TEXT * 3}</p></div>' * 6

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header>{HEADING}</header>{BODY}
        <footer>{BOILERPLATE_TEXT}</footer><section id="comments"><article><p>{BOILERPLATE_TEXT * 9}</p></article></section></article>
        <aside><p>{BOILERPLATE_TEXT * 9}</p></aside></main><form><p>{BOILERPLATE_TEXT}</p></form><footer>{BOILERPLATE_TEXT}</footer>""",
    "classes": f"""<div class="cookieBanner">{BOILERPLATE_TEXT * 4}</div><div class="page has-sidebar"><div class="post">{HEADING}
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{SHORT_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p></div>
        <div id="side_bar" role="complementary"><p>{BOILERPLATE_TEXT * 9}</p></div></div>""",
    "anonymous": f"""<div>{MENU}</div><div>{BOILERPLATE_TEXT}</div><div><div>{HEADING}{BODY}</div><div>{COMMENTS_HTML}</div>
        <div><h3>More</h3>{MENU}<p>{BOILERPLATE_TEXT}</p></div></div><div>{BOILERPLATE_TEXT}</div>""",
    "title_apart": f'<div>{MENU}</div><div>{HEADING}<div class="x">{BODY}</div></div><div>{BOILERPLATE_TEXT}</div>',
    "title_before_article": f"<nav>{MENU}</nav>{HEADING}<article>{BODY}</article><div>{BOILERPLATE_TEXT}</div>",
    "sections": f"""<div>{MENU}</div><div><section>{HEADING}<p>{FIRST_PARAGRAPH}</p></section><div>{MENU}</div>
        <section><h2>{SHORT_PARAGRAPH}</h2><p>{LAST_PARAGRAPH}</p></section></div><div>{BOILERPLATE_TEXT}</div>""",
    "table": f"""<table><tr><td>{MENU}<td>{HEADING}{FIRST_PARAGRAPH}<br><br>{SHORT_PARAGRAPH}<br>\n<br>{LAST_PARAGRAPH}</tr>
        <tr><td>{BOILERPLATE_TEXT}</table>""",
    "flat": f"{MENU}{HEADING}{BODY}{MENU}<div>All rights reserved.</div>",
    "divs_for_paragraphs": f"<div>{MENU}</div><div>{HEADING}{BODY.replace('p>', 'div>')}</div><div>{BOILERPLATE_TEXT}</div>",
    "wrapped_in_a_form": f"<form><div>{MENU}</div><div>{HEADING}{BODY}</div></form>",
    "unclosed": f"<div>{MENU}</div><div>{HEADING}<p><b>{FIRST_PARAGRAPH}<p>{SHORT_PARAGRAPH}</i></span><p>{LAST_PARAGRAPH}",
    "unseen": f"""<title>{BOILERPLATE_TEXT}</title><style>p {{ margin: 0 }}</style><div>{HEADING}<!-- <p>{BOILERPLATE_TEXT}</p> -->
        <script>write("</p><p>{BOILERPLATE_TEXT}")</script><p hidden>{BOILERPLATE_TEXT}</p><![if x]><noscript>{BOILERPLATE_TEXT}</noscript>{BODY}
        <div style="display: none"><p>{BOILERPLATE_TEXT}</p></div><button>Share</button></div>""",
    "comments_inside": f"<div>{MENU}</div><div>{HEADING}{BODY}<div>{COMMENTS_HTML}</div></div><div>{BOILERPLATE_TEXT}</div>",
    "comments_as_articles": f"<div>{HEADING}{BODY}</div>"
    + f"<article><b>reader</b><p>{BOILERPLATE_TEXT * 30}</p></article>" * 2,
    "lead_apart": f"""<div><div class="entry-header">{HEADING}</div><p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p>
        <div><p>{LAST_PARAGRAPH}</p>{MENU}</div></div><div>{BOILERPLATE_TEXT}</div>""",
    "teasers": f"""<main><article>{HEADING}{BODY}</article><div><article><h2><a href="/t">Next</a></h2>
        <p>{BOILERPLATE_TEXT}</p></article></div></main>""",
    "inline_extras": f"""<article>{HEADING}<span class="sr-only">Skip</span><p>{FIRST_PARAGRAPH} <span class="ad">Buy</span></p>
        <ins class="adsbygoogle">{BOILERPLATE_TEXT}</ins><p><span id="Advertising">{SHORT_PARAGRAPH}</span></p><p>{LAST_PARAGRAPH}</p>
        <label>Your address</label><input><div class="tags"><a href="/a">a</a>, <a href="/b">b</a></div></article>""",
    "custom_elements": f"""<cookie-banner>{BOILERPLATE_TEXT * 5}</cookie-banner><div>{HEADING}<p>{FIRST_PARAGRAPH}</p>
        <amp-ad>{BOILERPLATE_TEXT}</amp-ad><p>It <rich-text>was</rich-text> full.</p><p>{LAST_PARAGRAPH}</p></div>""",
    "describing_class": f"""<div class="post comments-enabled">{HEADING}{BODY}</div>
        <div class="commentlist"><p>{BOILERPLATE_TEXT * 9}</p></div>""",
    "wrapped_without_h1": f"""<div class="layout sidebar-left"><div class="sidebar">{MENU}</div>
        <div><h2>{TITLE}</h2>{BODY}</div></div>""",
    "one_long_comment": f"""<main><article>{HEADING}{BODY}</article><section><h3>1 comment</h3>
        <div><b>reader</b><p>{BOILERPLATE_TEXT * 30}</p><p>{BOILERPLATE_TEXT * 30}</p></div></section></main>""",
    "title_in_a_header": f"<header>{MENU}</header><div><header>{HEADING}</header>{BODY}</div>",
    "headed_extras": f"<div>{HEADING}{BODY}<h3>Read more</h3>{MENU}<div><h3>6 comments</h3>{COMMENTS_HTML}</div></div>",
    "self_linked_headings": f"""<article><div class="part"><h2><a href="#a">{TITLE}</a></h2><p>{FIRST_PARAGRAPH}</p></div>
        <div class="part"><h2><a href="#b">{SHORT_PARAGRAPH}</a></h2><p>{LAST_PARAGRAPH}</p></div></article>""",
    "unclosed_link": f'<a href="/">Home <a href="/news">News</a><div>{HEADING}{BODY}</div>',
    "unopened_paragraphs": f"<div>{HEADING}{FIRST_PARAGRAPH}</p>{SHORT_PARAGRAPH}</p>{LAST_PARAGRAPH}</div>",
    "endless_tag": f"<div>{HEADING}{BODY}" + "<a " * 100_000,
    "endless_comment": f"<div>{HEADING}{BODY}" + "<!-- >" * 100_000,
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = create_local_dataframe(
        spark, list(LAYOUTS.items()), "layout string, html string"
    )
    return dict(with_main_text(pages).select("layout", "text").collect())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_each_layout(extracted, layout):
    assert extracted[layout] == ARTICLE


def test_extracts_sample_pages_with_and_without_semantic_tags(spark, medium_dir):
    expected = []
    for page in read_input_rows(queries.PAGES, medium_dir):
        blocks = re.search("(?s)<article>(.*)</article>", page["html"])[1].split("<p>")
        text = "\n\n".join(
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_text(spark, medium_dir), expected)

    non_semantic_html = F.regexp_replace(
        "html", '(?<=[</])(article|nav|footer|div class="ad")>', "div>"
    )
    pages = queries.PAGES.read(spark, medium_dir).withColumn("html", non_semantic_html)
    actual = dict(with_main_text(pages).select("page_id", "text").collect())
    assert np.mean([actual[page_id] == text for page_id, _, text, _ in expected]) > 0.97


def test_smoothing_keeps_short_line_between_dense_lines_and_drops_isolated_line():
    ratios = np.array([0, 0, 0, 9, 0, 0, 0, 0, 300, 2, 200, 50_000])
    assert np.flatnonzero(
        find_dense_lines(ratios, np.exp(-np.arange(-3, 4) ** 2 / 2))
    ).tolist() == [8, 9, 10, 11]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        *[("\ufeffplain text", "plain text")] * 2,
        (
            "<p> a&amp;b &lt;i&gt;\n&#233;&#x1F600;&nbsp; x<b>y</b><br>z &amp;lt;</p>",
            "a&b <i> é😀 xy z &lt;",
        ),
        (f"<p>a &#{'9' * 5000}; b</p>", "a \ufffd b"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{LAST_PARAGRAPH}" * 20_000, "\n\n".join([LAST_PARAGRAPH] * 20_000)),
        (
            "<div class=a><p>one</p><p>two</p></div><div class=b><p>six</p><p>ten</p></div>",
            "one\n\ntwo",
        ),
    ]
    pages = create_local_dataframe(
        spark, [(source, "old") for source, _ in rows], "html string, text string"
    )
    assert_same_rows(with_main_text(pages), rows)
    assert with_main_text(pages.limit(0)).isEmpty()
