"""Main texts and verdicts for small invented pages."""

from __future__ import annotations

import math

from starmart.llm import html_text
from starmart.llm.html_text import TagCosts, extract_main_text, learn_costs, main_text
from starmart.llm.url_filter import best_split, filter_urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]

# Invented page: running text among the usual surroundings.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu one</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy this now and save a lot</div>
<article><h1>A  title</h1><p>First &amp; <b>bo</b>ld&nbsp;text<br>goes on.</p><style>p{}</style><p title="a>b">Of.</p>
<div class="comments"><p>Reader says hello</p></div><p><i>Last</i> one</article><footer>&copy; someone, with many words in it</footer></body></html>"""


def test_main_text(spark):
    odd = ["", None, "no markup at all", "<p>open", "<", "<<<>>>", "<nav>only menu</nav>", "<p " * 2000, "x<!-- never closed"]
    rows = [(i, "u", h, "x") for i, h in enumerate([PAGE, PAGE, *odd])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[0] == found[1] == "A title\n\nFirst & bold text goes on.\n\nOf.\n\nLast one"
    assert [found[i] for i in range(2, 9)] == ["", "", "no markup at all", "open", "<", "<<<>>>", ""]
    assert found[10] == "x"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_pages_without_marks_use_the_weights():
    weights = {"<p": 0.001, "</p": 0.001, "<li": 3.0, "</li": 3.0, "<ul": 3.0, "</ul": 3.0, "<div": 1.0, "</div": 1.0}
    html = "<ul><li>Home</li><li>About us</li></ul><div><p>Some longer text that tells a story.</p><p>End.</p></div><ul><li>Terms</li></ul>"
    assert main_text(html, weights) == "Some longer text that tells a story.\n\nEnd."


def test_left_out_elements_cost_nothing():
    # Invented page: a list of links between two short halves of an article.
    weights = dict.fromkeys(["<li", "</li", "<a", "</a", "<ul", "</ul"], 9.7) | dict.fromkeys(["<p", "</p", "<aside", "<span", "<div", "</div", "<nav"], 0.001)
    links = "<aside><ul>" + '<li><a href="/x">More</a></li>' * 5 + "</ul></aside>"
    first, second = "The first half has a few words.", "The second half has a few words more."
    assert main_text(f"<p>{first}</p>{links}<p>{second}</p>", weights) == f"{first}\n\n{second}"
    assert main_text('one<span class="ad"><p>Buy</p></span>two', weights) == "one two"
    assert main_text("<div><p>one two three<nav>menu</div>four", weights) == "one two three\n\nfour"


def test_costs_cover_every_tag(spark, tmp_path, monkeypatch):
    # Invented pages with more tag names than one file takes: x-N stands outside the main text, y-N inside.
    monkeypatch.setattr(html_text, "TAGS_PER_FILE", 100)
    pages = [(f"<x-{k}></x-{k}><main><y-{k}>word</y-{k}></main>",) for k in range(600)] + [(None,), ("<z>unmarked</z>",)]
    files = learn_costs(spark.createDataFrame(pages, "html string"), str(tmp_path))
    costs = TagCosts(str(tmp_path), files)
    assert len(files) > 1
    # 1800 tags inside (with </main) and 1800 outside (with <main), each name once.
    assert all(abs(costs.get(f"<x-{k}", 0.0) - math.log(1.5 / 0.5)) < 0.01 for k in range(600))
    assert {costs.get(f"</y-{k}", 0.0) for k in range(600)} == {html_text.LEAST_TAG}
    assert costs.get("<z", 7.0) == 7.0
    assert learn_costs(spark.createDataFrame([], "html string"), str(tmp_path)) == []


def test_names_are_split_by_frequency():
    counts = {"free": 50, "bets": 20, "fr": 1, "ee": 1, "be": 30, "ts": 1}
    name = "freebetsq"
    known = {(i, len(w)): n for w, n in counts.items() for i in range(len(name)) if name.startswith(w, i)}
    assert best_split(name, known, 1000) == ["free", "bets", "q"]


def test_rules_and_words(spark):
    text = "<p>" + "free casino bets garden flower news about the house " * 5 + "</p>"
    urls = {
        0: None,
        1: "no scheme/en/",
        2: "http://WWW.Example.com/en/x?q=1",
        3: "https://a.example.com/en/x#f",
        4: "https://a.example.com/de/",
        5: "https://notexample.com/en/",
        6: "http://x.net/es/1",
        7: "http://x.com?no=path",
        8: "http://freecasino.example.org/a",
        9: "http://gardennews.example.org/a",
    }
    urls |= {k: f"http://freecasino{k}.example.org/bets" if k % 5 == 0 else f"http://flowernews{k}.example.org/house" for k in range(10, 60)}
    urls[60] = "http://freebets.example.org/free"
    pages = spark.createDataFrame([(k, u, text, "x") for k, u in urls.items()], "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert len(rows) == len(urls)
    found = {k: (rows[k].host, rows[k].path, rows[k].rule, rows[k].verdict) for k in range(10)}
    assert found == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("a.example.com", "/en/x", "example.com/en/", "block"),
        4: ("a.example.com", "/de/", "com/", "allow"),
        5: ("notexample.com", "/en/", "com/", "allow"),
        6: ("x.net", "/es/1", "net/es/", "block"),
        7: ("x.com", "", None, "allow"),
        8: ("freecasino.example.org", "/a", None, "block"),
        9: ("gardennews.example.org", "/a", None, "allow"),
    }
    assert rows[60].verdict == "block"
    assert filter_urls(pages.limit(0), RULES).count() == 0
