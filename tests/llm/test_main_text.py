"""Main text of pages whose markup is made up for the test."""

import pytest

from gamepulse.llm.main_text import extract_pages, main_text

LONG = "This sentence belongs to the article and is long enough to count as its text, with a comma or two."
NAV = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"

PAGES = {
    f"<body>{NAV}<article><h1>Title</h1><p>{LONG}<p><b>{LONG}<br>Next &amp; &eacute;&#233;</article><footer>&copy; x</footer>":
        ["Title", LONG, LONG, "Next & éé"],
    f"<div class='site-header'>Shop</div><div id=content><h1>T</h1><p>{LONG}</p><p>short</p><ul><li>one<li>two</ul></div>"
    f"<div class=\"side sidebar\"><p>{LONG}</p></div><div id='comments'><p>{LONG} {LONG}</p></div>":
        ["T", LONG, "short", "one", "two"],
    f"<article><div class=ad><p>{LONG}</p></div><section><p>{LONG}</p></section><section><p>{LONG}\n  again</p></section>"
    f"<form><p>Mail <input></p></form><!-- <p>gone</p> --><script>var a='</p>';</script></article>":
        [LONG, f"{LONG} again"],
    f"<table><tr><td>{NAV}<td><p>{LONG}<p>a < b and 1 <2</table>": [LONG, "a < b and 1 <2"],
    "just words\nhere": ["just words here"],
}


@pytest.mark.parametrize("page", PAGES)
def test_article_only(page):
    assert main_text(page).split("\n\n") == PAGES[page]


def test_odd_pages(spark):
    rows = [(1, None, "u"), (2, "", None), (3, "<p", "u"), (4, "<b" + " x" * 50000, "u"), (5, "<div>" * 30000 + "deep", "u"),
            (5, "</p></div>text", "u"), (None, "<p>x</p>", "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted((r.id or 0, r.text) for r in extract_pages(pages).collect())
    assert found[:4] == [(0, "x"), (1, ""), (2, ""), (3, "<p")] and found[-2:] == [(5, "deep"), (5, "text")]
    assert extract_pages(pages.limit(0)).count() == 0
