"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from genmix.llm.markup import read_page
from genmix.llm.page_text import best_container, main_text, text_under

SCHEMA = "page_id long, url string, html string, host string"
BESIDE = """<!DOCTYPE html><html class="no-js"><head><title>Site</title><style>p{}</style></head>
<body class="has-sidebar"><header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><form><label>Search</label><input></form>
%s
<div id="comments"><article class="comment-body"><p>First! A long reader comment that goes on and on and on.</p></article>
</div><aside>Popular now</aside><footer>&copy; 2024</footer><script>var a = "<p>no</p>";</script></body></html>"""


def read(html: str) -> str:
    page = read_page(html)
    return text_under(page, best_container(page))


@pytest.mark.parametrize(("html", "text"), [
    ("<article><header><h2>Title</h2></header><p>One  <b>two<br>three<p>Caf&eacute;\n&amp;amp;</article>",
     "Title\nOne two three\nCafé &amp;"),
    ('<div class="post-12 entry"><h2>Title</h2><p>Text</p><div class="share-bar">Share</div><ul><li>a<li>b</ul></div>',
     "Title\nText\na\nb"),
    ("<main><p>Text</p><!-- <p>no</p> --><div hidden>no</div><table><tr><td>a<td>b<tr><td>c</table> rest</main>",
     "Text\na b\nc\nrest"),
    ("<div><p>a < b and c <3</p><p style='display: none'>no</p><p title='>'>d</p></div>", "a < b and c <3\nd"),
])
def test_article_without_what_stands_beside_it(html, text):
    assert read(BESIDE % html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("no markup &lt;at all", "no markup <at all"), ("<p>cut off <a href=", "cut off"),
    ("<p>a<!-- open", "a"), ("<p>a<script>open", "a"), ("<nav>only a menu</nav>", ""),
    ("<form id='all'><p>Text of a page inside a form</p></form>", "Text of a page inside a form"),
])
def test_odd_pages(html, text):
    assert read(html) == text


def test_long_pages_take_time_in_proportion():
    begin = time.monotonic()
    assert read("<div>" * 50_000 + "x" + "</b></div>" * 50_000) == "x"
    assert read("<p>" + "<a " * 100_000) == ""
    assert len(read("<article>" + "<p>word &amp; word" * 50_000)) == 50_000 * 12 - 1
    assert time.monotonic() - begin < 20


def test_pages_follow_their_host(spark):
    def page(text, beside):
        return f'<body><div class="c{len(text)} wrap"><p>{text}</p></div><div class="box">{beside}</div></body>'

    long = "A whole article with many words in it. " * 5
    rows = [(i, f"http://Host.example/{i}", page(long + str(i), "<a href='/'>More here</a>"), "x") for i in range(6)]
    rows += [(6, "http://host.example/short", page("Brief.", "More text in the box than in the article."), "x"),
             (7, None, page("Alone.", ""), "x"), (8, "http://host.example/none", None, "x"), (8, "no url", "", "x")]
    found = sorted(map(tuple, main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()),
                   key=lambda r: (r[0], r[1] or ""))
    assert [r[2] for r in found[:6]] == [f"{long}{i}" for i in range(6)]
    assert found[6][2:] == ("Brief.", "body div.c.wrap")
    assert [r[2] for r in found[7:]] == ["Alone.", "", ""]
    assert not main_text(spark.createDataFrame([], SCHEMA)).collect()
