"""Test main-text extraction on synthetic sites, malformed HTML and the stored pages."""

import html
import re

import pytest

from streamwatch.llm.html_text import extract_main_text, extract_page_text
from streamwatch.llm.queries import page_texts
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages):
    rows = [(page_id, url, markup) for page_id, (url, markup) in enumerate(pages)]
    results = collect_by_id(
        extract_main_text(make_documents_df(spark, rows, PAGES_SCHEMA)), "page_id"
    )
    return [results[page_id].text for page_id in range(len(pages))]


MARKUP_CASES = {
    "<p>a &amp; b&nbsp;&#233;&#x1F600; &lt;i&gt; &amp;amp;": "a & b é😀 <i> &amp;",
    "<p>un<b>bro</b>ken<br>line<p><b>open<p>next</p>\n\t tail": "unbroken line open next tail",
    '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no -->yes': "yes",
    '<P TITLE="a > b">1 < 2</P></div></p>3': "1 < 2 3",
    "<ul><li>one<li class=ad>no<li>two</ul><table><td>a<td>b</table>": "one two a b",
    "<title>no</title><nav><p>no</nav><p>yes<footer>no": "yes",
    "<div>no</div><article>yes<div id='comments'><article>no</article></div></article>": "yes",
    "<header><h1>no</h1></header><article><header><h1>Yes</h1>me</header>so be it": "Yes so be it",
    "<form><div class='with-sidebar'><h1>Yes</h1>all of it<aside>no</aside>": "Yes all of it",
    "<main>yes<form>no</form><p hidden>no<div role=navigation>no</div></main>no": "yes",
    "<div><a href=x>no</a> | <a>more links</a></div><p>yes and <a>yes</a> too": "yes and yes too",
    "<p class='shadow reader'>yes<script>never closed<p>no": "yes",
    "<div class=cookieBanner>no</div><pre>x <span class=comment># yes</span></pre>": "x # yes",
    "<article><div class=post-header><h1>A</h1>me</div><h2 class=header>B</h2>text": "A B text",
    "yes<p title='cut off": "yes",
    "<article><h1>Yes</h1>yes</article><section><article>no</article></section>": "Yes yes",
    "<div>no</div><div><div><h1>Yes</h1></div><p>the story</div><div><p>no</div>": "Yes the story",
    "<div><h1>Yes</h1><p>lead</div><div><p>and a longer body</div>": "Yes lead and a longer body",
}


@pytest.mark.parametrize(("markup", "text"), MARKUP_CASES.items())
def test_parses_markup_like_a_browser(markup, text):
    assert extract_page_text(markup) == text


def test_long_deeply_nested_pages_are_not_truncated():
    assert extract_page_text("<div><b>x " * 50_000 + "</i>" * 50_000) == " ".join(
        "x" * 50_000
    )
    assert extract_page_text("<article><header><h1>x" * 20_000) == " ".join(
        "x" * 20_000
    )


def test_decodes_numeric_character_references_of_any_length():
    assert extract_page_text(f"&#{'0' * 9000}65;&#{'9' * 9000};") == "A\ufffd"


def test_removes_unmarked_boilerplate_per_host(spark):
    def make_page(i):
        return (
            f"<div class=c{i}><p>Welcome to our site</p><p>Visit {i % 2}</p></div>"
            f"<div><p><b>Note</b> {make_random_text(i, 20)}</p><p>All rights reserved</p></div>"
        )

    pages = [(f"https://user@A.example:8080/{i}", make_page(i)) for i in range(8)]
    pages += [
        ("a.example?page=8", make_page(8)),
        ("http://b.example/", make_page(9)),
        (None, make_page(9)),
    ]
    texts = extract_page_texts(spark, pages)
    assert texts[:9] == [f"Note {make_random_text(i, 20)}" for i in range(9)]
    assert texts[9:] == [extract_page_text(make_page(9))] * 2
    assert texts[9].startswith("Welcome")


def test_removes_article_blocks_only_if_on_nearly_every_page_of_host(spark):
    bodies = [
        make_random_text(i, 30) + "<p>A much quoted line" * (i % 2) for i in range(10)
    ]
    pages = [
        ("http://a.example/", f"<article><p>{body}<p>Follow us</article>")
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == [
        body.replace("<p>", " ") for body in bodies
    ]


def test_duplicate_and_near_duplicate_pages_are_not_boilerplate(spark):
    body = make_random_text(0, 50)
    duplicates = [("http://a.example/", f"<p>{body}")] * 9
    revisions = [
        ("http://b.example/", f"<article><p>{body}<p>v{n}</article>") for n in range(9)
    ]
    assert extract_page_texts(spark, duplicates + revisions) == [body] * 9 + [
        f"{body} v{n}" for n in range(9)
    ]


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    rows = [(None, None, None), (1, "", ""), (2, "::", "text"), (2, "::", "text")]
    results = (
        extract_main_text(make_documents_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert list(map(tuple, results)) == [
        (page_id, url, markup or "") for page_id, url, markup in rows
    ]
    assert extract_main_text(make_documents_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_article_text_from_stored_pages(spark, stored_dir):
    results = collect_by_id(page_texts(spark, stored_dir), "page_id")
    for page in read_records(stored_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert results[page["page_id"]][1:] == (page["url"], text, len(text))
