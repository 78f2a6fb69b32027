"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sellerhouse.llm import queries
from sellerhouse.llm.corpus import TABLE_SCHEMAS
from sellerhouse.llm.main_text import (
    extract_main_text,
    extract_article,
    select_top_paths,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text, read_stored_rows
from tests.support import assert_rows, frame

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
SEMANTIC_HTML = """<!DOCTYPE html><html><head><title>Site</title><script>x="</p>"</script></head>
<body class="has-sidebar"><header><p>Welcome to the site</p></header><nav><ul>{menu}</ul></nav>
<div class="cookie-notice">We use cookies on this site.</div>
<main><article class="post post-{n} tag-social">{article}<div class="ad-slot">Buy now</div>
<form><p>Subscribe</p><button>Go</button></form><ul>{menu}</ul>
<section id="comments"><article class="comment-body"><p>{other}</p></article></section>
</article></main><aside><p>{other}</p></aside><footer>&copy; Site</footer></body></html>"""
NON_SEMANTIC_HTML = """<body><div class="a"><div class="m">{menu}</div><div class="c c-{n}">{article}</div>
<div class="s"><p>{other}</p></div></div>"""
WRAPPED_HTML = """<form><div class="content-sidebar-wrap"><table><tr><td class="leftNav">{other}
<td class="storyBody">{article}</table></div></form>"""


def page(template, page_id, paragraph_words, boilerplate_words):
    paragraphs = [
        generate_text(paragraph_words, 2 * page_id),
        generate_text(paragraph_words, 2 * page_id + 1),
    ]
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    markup = template.format(
        menu=MENU,
        n=page_id,
        article=article,
        other=generate_text(boilerplate_words, 999),
    )
    return markup, " ".join(paragraphs).strip()


def pages(spark, rows):
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "paths", "text"]
    }
    return (
        frame(spark, TABLE_SCHEMAS["pages"], rows)
        .withColumns(extra_columns)
        .repartition(3)
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<h1>T</h1><p><b>a<br>b<p>c<i>d</i>\n e&nbsp;f</p>g", "T a b cd e f g"),
        (
            "<p>&lt;p&gt; &amp;amp; &#x1F600; &euro &#" + "9" * 5000,
            "<p> &amp; 😀 &euro �",
        ),
        ('<P title="a>b">x<!-- <p>no --> 1 < 2 <SCRIPT>"<p>"</SCRIPT >y', "x 1 < 2 y"),
        (
            '<p>a <a href="/x">link</a> b<p><a href="/y">all link</a>',
            "a link b all link",
        ),
        (
            "<p>a<span hidden>x</span> b<p style='display: none'>y<p>c<svg><text>z</svg>",
            "a b c",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a b c d e"),
        (
            "<section><p>first part</section><section><p>second</section>",
            "first part second",
        ),
        ("</div></b><b><p>a</b>b<p>c<!-- never closed <p>d", "ab c"),
    ],
)
def test_handles_block_elements_entities_and_malformed_html(markup, text):
    assert extract_article(f"<article>{markup}")[0] == text


@pytest.mark.parametrize("template", [SEMANTIC_HTML, NON_SEMANTIC_HTML, WRAPPED_HTML])
def test_extracts_article_from_single_page(template):
    markup, text = page(template, 1, 80, 20)
    assert extract_article(markup)[0] == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" a&", "<p", "<div>", "</div>", "<li>", "<a href>", "<td>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text, _ = extract_article("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a x='", "<", "<!--", "<p>", "</b>", "<a "]
)
def test_parses_deeply_nested_and_unclosed_markup_in_linear_time(unit):
    assert extract_article("<p>text</p>" + unit * 100_000)[0].startswith("text")


def test_host_level_paths_override_incorrect_page_level_paths(spark):
    word_counts = [(80, 20)] * 12 + [(4, 200), (0, 50)]
    generated_pages = [
        page(NON_SEMANTIC_HTML, n, *counts) for n, counts in enumerate(word_counts)
    ]
    assert all(
        extract_article(markup)[0] != text for markup, text in generated_pages[-2:]
    )
    # Add a second template on the same host. Its long comments must not be extracted either.
    generated_pages += [page(SEMANTIC_HTML, n, 20, 300) for n in range(3)]
    urls = ["https://news.example.org/", "HTTP://me@News.Example.org:80?"]
    input_df = pages(
        spark,
        [(n, urls[n % 2], markup) for n, (markup, _) in enumerate(generated_pages)],
    )
    expected_paths = (
        "body div.a div.c.c-#\nbody main article.post.post-#\nbody div.a div.s"
    )
    assert_rows(select_top_paths(input_df), [("news.example.org", expected_paths)])
    result_df = extract_main_text(input_df).select("page_id", "text")
    assert_rows(result_df, [(n, text) for n, (_, text) in enumerate(generated_pages)])


def test_handles_edge_cases_and_empty_input(spark):
    markup, text = page(SEMANTIC_HTML, 1, 20_000, 10)
    rows = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (
            3,
            "http://a.example/",
            "<nav>only a menu</nav><footer>and a footer</footer>",
            "",
        ),
        (None, None, "no markup at all", "no markup at all"),
        *[(4, "", markup, text)] * 2,
    ]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert_rows(result_df.drop("path"), [(*row[:2], row[3]) for row in rows])
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracted_text_matches_article_element_on_sample(spark, sample):
    expected = []
    for page_id, url, markup in read_stored_rows(
        sample, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_articles(spark, sample), expected)
