"""Main text of web pages made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from apotheca.llm.main_text import extract_main_text, page_parts, region

SCHEMA = "page_id long, url string, html string, Text string"

AROUND = """<!DOCTYPE html><html><head><title>No &lt;p&gt;</title><style>p{{}}</style><script>var t = "</p><article>no</article>";</script></head>
<BODY class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li>More</ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><div role="search">Find</div>
{main}
<aside>Aside</aside><div id=sidebar><p>Side</p></div><div class="ad-slot-3">Buy</div><form><p>Name<textarea>no</textarea></form>
<section class="comments"><article class="comment"><p>First!</p></article></section><footer><p>&copy; Site</footer></body></html>"""


def test_only_the_article_is_left(spark):
    article = """<article class="post-17 comments-open"><header><h2>A &amp; B</h2></header><p><b>One
      two&nbsp;&#233;<br>three<p class=lead>Four <a href="/x?a>b">five</a>.</p><ul><li>six<li>seven</ul><script>no()</script>
      <table><tr><td>8<td>a < b</table><div class="share-buttons">Share</div><blockquote>“nine”</blockquote></article>"""
    rows = [(1, "http://a.example/1", AROUND.format(main=article)), (2, "http://A.example/2", None), (3, None, ""), (4, "no url", "plain &lt;text&gt; only"), (5, "http://b.example/", "<p>cut <b>off</b> he<di"), (1, "http://a.example/1", AROUND.format(main=article))]
    pages = spark.createDataFrame([(*r, "old") for r in rows], SCHEMA)
    found = extract_main_text(pages, into="text")
    assert found.columns == ["page_id", "url", "html", "text"] and found.count() == 6
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1].split("\n\n") == ["A & B", "One two é three", "Four five.", "six", "seven", "8", "a < b", "“nine”"]
    assert (texts[2], texts[3], texts[4], texts[5]) == ("", "", "plain <text> only", "cut off he")
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pages_of_a_host_agree_on_the_container(spark):
    # no tag or class tells the notice, the teaser list and the article apart
    page = "<body><div class=t>Title {n}</div><div class=x>The shop is closed on Monday</div><div class=b{n}><p>Body {n} of the text</p><p>{long}</p></div><div class=l><a href=/1>Other story {n}</a></div></body>"
    rows = [(n, f"https://c.example/{n}", page.format(n=n, long=f"more {n} " * (n % 3 * 20)), "") for n in range(30)]
    rows += [(99, "https://c.example/odd", "<body><center>Another layout</center></body>", "")]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    for n in range(30):
        assert texts[n].split("\n\n")[:2] == [f"Title {n}", f"Body {n} of the text"]
        assert "closed" not in texts[n] and "Other story" not in texts[n]
    assert texts[99] == "Another layout"


def test_odd_markup_is_read_in_linear_time():
    for page in ("<a" * 100_000, "<div>" * 50_000 + "deep", '<a ="' * 50_000 + ">", "<!--" * 100_000, "</div>" * 100_000, "<script>" * 50_000, "<" * 200_000 + ">"):
        page_parts(page)
    assert [p.text for p in page_parts("<div>" * 300 + "deep" + "</div>" * 300 + "after")] == ["deep", "after"]
    assert region("body.a/main/div/article.post-#/div") == "body.a/main/div/article.post-#" and region("body/div") == "body/div"
