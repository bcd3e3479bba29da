"""Main text of made-up pages: semantic containers, templates by host, and broken markup."""

from __future__ import annotations

from ordersync.llm.main_text import extract_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld.<br>Next<p>Last&nbsp;one {n}<div class="comments"><p>Nice!</div></article>
<aside>More</aside><footer>&copy; site</footer></body></html>"""


def texts(spark, rows):
    frame = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id bigint, url string, html string, text string")
    return [r.text for r in sorted(extract_main_text(frame).collect())]


def test_article_without_its_surroundings(spark):
    broken = "<nav><ul><li>Menu<article><p>Body <i>text"
    rows = [("http://a.example/1", PAGE.replace("{n}", "1")), (None, broken), ("odd", None), ("http://a.example/2", ""), ("http://b.example", "plain < 5 text")]
    assert texts(spark, rows) == ["Head & line First bold. Next Last one 1", "Body text", "", "", "plain < 5 text"]


def test_what_all_pages_of_a_host_share_is_template(spark):
    page = "<body><div id=x1>Our great site</div><div id=x2><p>Story {n} of many</p><p>Seen twice</p></div><div id=x3>Made with care</div></body>"
    rows = [(f"https://c.example/{n}", page.replace("{n}", str(n)).replace("Seen twice", "Seen twice" if n < 2 else f"Only {n}")) for n in range(12)]
    assert texts(spark, rows) == [f"Story {n} of many " + ("Seen twice" if n < 2 else f"Only {n}") for n in range(12)]


def test_copies_and_shared_paragraphs_stay_whole(spark):
    article = "<body><div id=top>Site</div><article><p>Shared start</p><p>Story {}</p></article></body>"
    plain = "<body><div><p>One text</p><p>on every page</p></div></body>"
    for n in (9, 10):
        rows = [(f"http://d.example/{k}", article.format(1)) for k in range(n)]
        rows += [(f"http://e.example/{k}", article.format(k)) for k in range(n)] + [(f"http://f.example/{k}", plain) for k in range(n)]
        expected = ["Shared start Story 1"] * n + [f"Shared start Story {k}" for k in range(n)] + ["One text on every page"] * n
        assert texts(spark, rows) == expected


def test_names_of_containers_exclude_no_article(spark):
    page = "<body><nav>Menu</nav><div class='{}'><div class=sidebar>Links</div><{}><p>Story</p><div class=comments>Nice</div></{}></div></body>"
    cases = [("content no-sidebar", "article"), ("page has-left-sidebar", "div"), ("search-page", "article"), ("share", "main"), ("sidebar", "div")]
    teasers = "<body><article>Story</article><div class=comments><article>Nice</article></div></body>"
    rows = [(None, page.format(name, tag, tag)) for name, tag in cases] + [(None, teasers)]
    assert texts(spark, rows) == ["Story"] * 4 + ["", "Story"]


def test_no_pages(spark):
    frame = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert extract_main_text(frame).count() == 0
