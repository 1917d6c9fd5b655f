"""The main text of pages: made-up pages with known articles, and the tables."""

import re
from html import unescape

from pyspark.sql import functions as F

from blotter.llm import queries
from blotter.llm.main_text import extract, main_text
from tests.conftest import sf_dir

LONG = "A sentence, of some length, that reads like the text of an article, and goes on for a while."


def test_article_without_the_furniture_around_and_in_it():
    """The page is made up for the test."""
    page = f"""<!doctype html><html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar">
      <div id="header"><h1>The Daily</h1><p>{LONG}</p></div><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="wrap sidebar-right"><main><article class="post"><header><h1>Fish &amp; chips</h1><p>By A. Writer</p></header>
      <p>{LONG}<p>Short.<h2>More</h2><ul><li>One<li>Two <a href=x>with a link</a></ul><div class="share-buttons">Share!</div>
      <table><tr><td>a<td>b</table><form><label>Mail</label></form><script>var x = "</p>";</script>
      <blockquote>Said  \n they<br>all</blockquote><div class="comment-list"><p>{LONG}</p><p>{LONG}</p></div>
      <footer>Tags</footer></article></main><aside><p>{LONG} {LONG}</p></aside></div>
      <div class="cookie-notice">{LONG}</div><footer>Imprint</footer></body></html>"""
    assert extract(page) == f"Fish & chips {LONG} Short. More One Two with a link a b Said they all"


def test_best_container_and_its_siblings_on_a_page_of_plain_boxes():
    links = "".join(f"<li><a href={i}>Another page {i}</a>" for i in range(6))
    page = f"""<body><div><div><ul>{links}</ul></div><h2>Headline</h2><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>
      <div><p>{LONG}</p></div><div><a href=x>Next</a></div></div><div><ul>{links}</ul></div></body>"""
    assert extract(page) == " ".join(["Headline"] + [LONG] * 4)
    # A name that looks like furniture on the box around everything.
    assert extract(f"<div class=widget><article><p>{LONG}</p><div class=ad>Buy</div></article></div>") == LONG


def test_odd_pages():
    assert extract(None) == extract("") == extract("<p> \n </p>") == extract("<nav>Home</nav>") == ""
    assert extract("plain") == "plain" and extract("a<b>b</b>c<p>&lt;d&#233;<!-- e --></i>") == "abc <dé"
    assert extract("<div>x" * 20_000).split() == ["x"] * 20_000
    assert extract("<p>x <b>" * 20_000).split() == ["x"] * 20_000


def article_of(html: str | None) -> str:
    """The text of the only article, on pages where a pattern can find it."""
    inner = re.search("<article>(.*?)</article>", html or "", re.DOTALL)
    return " ".join(unescape(re.sub("<[^>]+>", "", re.sub("</?(p|h1|br)>", " ", inner[1]))).split()) if inner else ""


def test_pages_of_the_tables(spark):
    for name in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{sf_dir(name)}/pages.parquet").collect()
        got = queries.page_texts(spark, sf_dir(name)).collect()
        assert sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in got) == sorted(
            (p.page_id, p.url or "", text, len(text)) for p in pages for text in [article_of(p.html)])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "html string, text string")
    assert empty.select(main_text(F.col("html"))).collect() == []
