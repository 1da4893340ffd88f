"""Page text, URL rules, connected components and vector search on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.html_text import extract_text, page_lines, shared_lines
from orderlens.llm.top_k import quantise, top_k
from orderlens.llm.url_filter import UrlRule, judge_urls

PAGES = "page_id long, url string, html string, text int"


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = shared_lines(a, b)
        assert len(found) == best[-1][-1] and found == sorted(found)
        places = iter(b)
        assert all(a[k] in places for k in found)


def test_page_text(spark):
    template = "<body><p>Site name</p><p>{}</p><p>All rights reserved</p>"
    article = (
        '<head><title>T</title></head><nav><a>Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1>'
        "<p>one\n two<br>three<script>var t='</p>'</script><p>four</article><footer>&copy; x</footer"
    )
    rows = [(k, f"http://a.org/news/{k}", template.format(f"Story {k}"), 0) for k in range(5)]
    rows += [(10, "http://b.org/", article, 0), (11, None, None, 0), (12, "x", "", 0), (13, "http://c.org/1", "plain &lt;text", 0), rows[0]]
    found = defaultdict(set)
    for r in extract_text(spark.createDataFrame(rows, PAGES)).collect():
        found[r["page_id"]].add((r["text"], r["n_chars"]))
    assert all(found[k] == {(f"Story {k}", 7)} for k in range(5))
    assert found[10] == {("A & B\none two three\nfour", 24)} and found[11] == found[12] == {("", 0)} and found[13] == {("plain <text", 11)}
    assert page_lines("<p>cut <b>off</b> her<") == [("cut off her<", False)]
    assert extract_text(spark.createDataFrame([], PAGES)).count() == 0


STORY = ["The river rose over its banks last night and closed the old bridge.", "Engineers will look at the pillars as soon as the water has gone down again."]
OTHER = ["A baker from the harbour quarter has won the national prize for rye bread.", "The jury praised the crust, and the patience that went into the dough."]


def texts_of(spark, pages):
    rows = [(k, url, html, 0) for k, (url, html) in enumerate(pages)]
    return [r["text"].split("\n") for r in extract_text(spark.createDataFrame(rows, PAGES)).orderBy("page_id").collect()]


def test_article_elements_only_check_the_comparison(spark):
    page = "<div>Daily paper</div><div>{}</div><div>{}</div><article>Read next: ten bridges</article><article class='comment'>Nice!</article>"
    marked = "<div>Daily paper</div><article><p>{}<p>{}<p>A line that both articles quote</article>"
    pages = [("http://a.org/1", page.format(*STORY)), ("http://a.org/2", page.format(*OTHER))]
    pages += [("http://b.org/1", marked.format(*STORY)), ("http://b.org/2", marked.format(*OTHER))]
    quote = ["A line that both articles quote"]
    assert texts_of(spark, pages) == [STORY, OTHER, STORY + quote, OTHER + quote]


def test_copies_are_compared_with_a_different_article(spark):
    page = "<div>Daily paper</div><div>{}</div><div>{}</div><div>{}</div><div>Write to us</div>"
    pages = [(f"http://a.org/flood?copy={k}", page.format("1 May", *STORY)) for k in range(30)]
    pages += [(f"http://a.org/flood/{k}", page.format(f"{k} June", *STORY)) for k in range(30)]
    pages += [("http://a.org/zoo", page.format("2 May", *OTHER))]
    found = texts_of(spark, pages)
    assert all(text[-2:] == STORY and len(text) == 3 for text in found[:60]) and found[60] == ["2 May", *OTHER]
    assert texts_of(spark, pages[30:32])[0] == ["Daily paper", "0 June", *STORY, "Write to us"]


def test_only_whole_names_and_their_elements_are_left_out():
    def text(page):
        return [line for line, _ in page_lines(page)]

    assert text('<div class="layout has-sidebar"><p>a</div><section id="related-work">b</section><h2 id="social">c</h2>') == ["a", "b", "c"]
    assert text('<div class="share"><h1>a</h1>b</div><div class="site-footer">x</div>') == ["a", "b"]
    assert text("<head><title>x</title><p>a") == ["a"] and text('<p class="notice">x<p>a<div>b</div>') == ["a", "b"]
    assert text('<ul><li class="ad">x<ul><li>x</ul><li>a</ul>b') == ["a", "b"]
    assert text('<table><tr><td class="sidebar">x<td>a<tr><td>b</table>') == ["a", "b"]


def test_block_decisions_reach_aliases(spark):
    canonical = '<link href="http://bad.net/es/1" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url=/fr/2">'
    rows = [
        (1, "https://WWW.Sub.net/es/9?q#f", "", 0),
        (2, "http://mirror.org/a", canonical, 0),
        (3, "http://x.net/old", refresh, 0),
        (4, "http://both.org/b", canonical.replace("/1", "/7") + '<meta http-equiv="refresh" content="1;url=http://ok.com/">', 0),
        (5, "no address", None, 0),
        (6, None, None, 0),
        (7, "http://free.org", "", 0),
    ]
    rules = [UrlRule("net", "/es/", "block"), UrlRule("net", "/fr/", "block"), UrlRule("com", "/", "allow")]
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert found[1] == ("www.sub.net", "/es/9", "net/es/", "block")
    assert found[2] == ("mirror.org", "/a", None, "block") and found[3][2:] == (None, "block")
    assert found[4][2:] == (None, "allow") and found[7] == ("free.org", "", None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow")


def test_aliases_are_found_through_every_form_of_link(spark):
    targets = ["//bad.net/es/a", "../es/a", "b", "./../../es/./x/../a", "?p=1&amp;q=2", "http://bad.net/es/c?p=1&amp;q=2", "#top"]
    rows = [(k, f"http://bad.net/en/{k}", f'<link rel="canonical" href="{target}">', 0) for k, target in enumerate(targets)]
    rows += [(10, "http://c.org/x?p=1&q=2", '<link rel="canonical" href="http://bad.net/es/q">', 0)]
    rows += [(11, "http://d.org/y", '<meta http-equiv="refresh" content="0; url=//c.org/x?p=1&amp;q=2">', 0)]
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, PAGES), [UrlRule("bad.net", "/es/", "block")]).collect()}
    assert found == dict(enumerate(["block", "block", "allow", "block", "allow", "block", "allow"])) | {10: "block", 11: "block"}


def test_only_named_aliases_of_a_page_are_blocked(spark):
    """Made-up pages of one script: a link of the first one names a blocked page."""
    rows = [(k, f"http://shop.org/view.php?id={k}", '<link rel="canonical" href="http://bad.net/es/1">' if k == 1 else "", 0) for k in (1, 2, 3)]
    rows += [(4, "https://www.shop.org/view.php?id=1#top", "", 0)]
    rules = [UrlRule("bad.net", "/es/", "block")]
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow", 4: "block"}


def test_a_clear_article_is_the_whole_text(spark):
    page = "<div>Daily paper</div><article><p>{}<p>{}</article><section class='replies'><p>Nice!</section><div>Last words {}</div>"
    pages = [("http://a.org/1", page.format(*STORY, 1)), ("http://a.org/2", page.format(*OTHER, 2)), ("http://b.org/1", page.format(*STORY, 3))]
    assert texts_of(spark, pages) == [STORY, OTHER, STORY]


def test_components_equal_union_find(spark):
    draw = random.Random(9)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(230)] + [(k, k + 1) for k in range(1000, 1060)] + [(5, 5), (None, 4)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {x: root(x) for x in parent}


def test_top_k_equals_brute_force(spark):
    draws = np.random.default_rng(2)
    vectors = [(k, draws.normal(size=20).tolist()) for k in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [float("nan")] * 20), (303, [None] * 20), (304, [1.0, 2.0])]
    table = spark.createDataFrame(vectors, "vec_id long, v array<float>").select("vec_id", quantise(F.col("v")).alias("vector"))
    whole = {k: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for k, v in vectors[:301]}
    got = defaultdict(list)
    # Room for three queries at a time, so that several portions are sent.
    for r in top_k(table, table.filter("vec_id % 50 = 0"), 5, portion=60).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 301, 50))
    for q, best in got.items():
        scores = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        assert best == [(k, -s) for s, k in scores]
    assert top_k(table.limit(0), table.limit(0)).count() == 0
