"""Main text of web pages: layouts that the weights were not learned from, broken markup, odd rows.

All pages are made up for the tests.
"""

from __future__ import annotations

import time

import pytest

from pacekeeper.llm import main_text as M

# Main text in square brackets.
HELD_OUT = [
    """<!DOCTYPE html><html><head><title>Owl</title><style>p{color:red}</style><script>if(1<2)"<p>no</p>"</script></head>
    <body class="single"><nav class="primary"><a>Birds</a><a>Trees</a></nav><div class="ad-slot ad">Eat more cheese today</div>
    <article id="post-7"><h1>[Owls]</h1><p>[They fly at <b>ni</b>ght &amp; sleep by day.]</p><div class="ad"><p>Cheap lamps here
    now</p></div><p>[The end.]</p></article><footer>&copy; Owl fans of the whole wide world</footer></body></html>""",
    """<div class="container"><header><h1>Town paper</h1></header><main><h1>[Flood]</h1><p>[The river rose.]</p>
    <ul><li>[Two cellars]</li><li>[One garage]</li></ul><p>[It fell again.]</p><aside>Buy boots</aside>
    <section class="comments"><h2>Readers say</h2><p>Our cellar was full of water and fish.</p></section></main>
    <div class="cookie-banner"><p>This site stores cookies on your device.</p></div></div>""",
    """<table><tr><td>[Old page]</td></tr><tr><td>[with tables]</td></tr></table>""",
    """<div id="sidebar"><ul><li><a>A</a></li><li><a>B</a></li></ul></div><div class="post-body"><p>[First.<p>Second.<p>Third.]
    </div><div class="comments"><div class="comment"><p>Nice words.</p></div></div>
    <form class="newsletter"><p>Mail me</p><select><option>daily</option></select></form>""",
    """<article><p>[Cut off in the mid</p><p>dle of a sen]""",
]


def expected(page):
    parts, rest = [], page
    while "[" in rest:
        text, rest = rest.split("[", 1)[1].split("]", 1)
        for tag in ("<b>", "</b>"):
            text = text.replace(tag, "")
        for tag in ("<p>", "</p>"):
            text = text.replace(tag, " ")
        parts.append(" ".join(text.replace("&amp;", "&").split()))
    return " ".join(parts)


@pytest.mark.parametrize("page", HELD_OUT)
def test_layouts_not_learned_from(page):
    assert M.main_text(page.replace("[", "").replace("]", ""), M.learned_weights()) == expected(page)


def test_article_elements_of_all_pages(spark, data_root):
    """The pages of the test tables put their main text in one article element."""
    import html
    import re
    rows = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "html")
    got = {r.page_id: r.text for r in M.extract_main_text(rows).collect()}
    for page_id, page in rows.collect():
        article = re.sub("</?b>", "", re.search("<article>(.*)</article>", page, re.S)[1])
        assert got[page_id] == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_best_region_equals_all_regions():
    import random
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        start, end = M.best_region(scores)
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *sums])


def test_markup_details():
    read = lambda page: M.main_text(page, M.learned_weights())
    assert read("<p>a &lt;b&gt; &#233;&nbsp;&#x4e2d; 1 < 2 <br>x<i>y</i>z</p><p>&amp;amp;</p>") == "a <b> é 中 1 < 2 xyz &amp;"
    assert read('<p title="a > b" hidden>kept</p><!-- <p>gone</p> --><script>"</p>"</script>') == "kept"
    assert read("<script>never closed <p>gone</p>") == "" == read("") == read("<nav><a>Only</a></nav>")
    assert read("</p></div>stray ends<p>stay</p></b>") == "stray ends stay"


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<script>", '<a b="', "<", "</", "<p>", "<div class=x>", "</p>", "&", "<b>a", "<!"])
def test_broken_pages_take_linear_time(piece):
    start = time.perf_counter()
    M.main_text(piece * 200_000, M.learned_weights())
    assert time.perf_counter() - start < 15


def test_odd_rows(spark):
    rows = [(1, "u", "<p>one</p>", "clash", 3), (1, None, None, None, None), (None, "u", "", None, None), (1, "u", "<p>one</p>", "clash", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars long")
    got = M.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.text, r.n_chars) for r in got.collect()) == [("", 0), ("", 0), ("one", 3), ("one", 3)]
    assert M.extract_main_text(pages.limit(0)).count() == 0
