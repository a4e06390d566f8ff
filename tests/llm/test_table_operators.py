"""Mixing, sharding, search, pages and URLs, against brute force over small made-up rows."""

import fnmatch
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroute.llm.html_text import extract_text, main_text
from careroute.llm.mixing import fit_budget, mix_sources
from careroute.llm.queries import SITE_RULES
from careroute.llm.sharding import shard_documents
from careroute.llm.topk import top_k
from careroute.llm.url_rules import GlobAutomaton, judge_urls

DOCS = "doc_id long, text string, source string, shard string, target string"


@pytest.fixture(scope="module")
def docs(spark):
    """A third of the rows are copies of one text; some have no text, id or source."""
    rng = np.random.default_rng(5)
    rows = [(i, "word " * int(rng.integers(0, 90)), f"s{i % 4}", "x", "y") for i in range(600)]
    rows += [(i, "same text here", "s1", "x", "y") for i in range(600, 900)]
    return spark.createDataFrame(rows + [(900, None, None, "x", "y"), (901, "a b c", None, "x", "y"), (None, "a b", "s2", "x", "y")], DOCS)


def test_budget_is_met_exactly_where_it_can_be():
    taken = fit_budget(np.array([7, 11, 13]), np.array([50, 50, 50]), 1001)
    assert (taken * [7, 11, 13]).sum() == 1001 and taken.max() <= 50
    assert fit_budget(np.array([10]), np.array([3]), 25).tolist() == [2]
    assert fit_budget(np.array([10]), np.array([3]), 99).tolist() == [3]
    assert fit_budget(np.array([40_000, 60_000]), np.array([1, 1]), 40_000).tolist() == [1, 0]


def test_rare_lengths_keep_their_share():
    lengths = np.arange(100, 1100)
    taken = fit_budget(lengths, np.ones(1000, np.int64), int(lengths.sum()) // 2)
    assert (taken * lengths).sum() == int(lengths.sum()) // 2
    assert all(0.4 < part.mean() < 0.6 for part in np.split(taken, 5))


def test_mix_meets_its_targets(docs):
    mixed = mix_sources(docs.withColumn("_size", F.lit("clash")))
    assert mixed.where("_size != 'clash'").isEmpty()
    assert mixed.count() == docs.count() and mixed.where("repeats not between 0 and 3").isEmpty()
    by = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert len(by) == 5 and all(abs(r["taken"] - r["target"]) <= 3 for r in by)
    assert all(r["target"] <= 3 * r["size"] for r in by)
    assert sum(r["target"] for r in by) == pytest.approx(sum(r["size"] for r in by))


def test_shards_are_equal_and_gapless(docs):
    rows = shard_documents(docs, shards=6).collect()
    assert len(rows) == docs.count()
    held = {s: [r for r in rows if r["shard"] == s] for s in range(6)}
    assert all(sorted(r["slot"] for r in h) == list(range(len(h))) for h in held.values())
    sizes = [sum(r["size"] for r in h) for h in held.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (700, 8))
    vectors[300:600] = vectors[300]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    got = top_k(table, F.col("vec_id") % 100 == 0, k=5, query_block=3, shard_rows=100).collect()
    want = set()
    for q in range(0, 700, 100):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -score)) if i != q][:5]
        want |= {(q, r + 1, int(i), int(score[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><script>if (a < b) x = "</p>";</script></head><body>
      <header><p>Site name</p></header><nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Fish &amp; <i>chips</i></h1></header><p>First
        part.<p class="has-sidebar">Sh.</p><aside>More news</aside><form><label>Mail</label></form>
      <p>Last <b>part</b>.</p></article><section id="comments"><p>Nice article, thank you all so much!</p></section>
      <footer>&copy; us</footer>"""  # a made-up page
    assert main_text(page) == "Fish & chips\n\nFirst part.\n\nSh.\n\nLast part."
    assert main_text("<p>" + "long text " * 20 + "</p><p>end</p>").endswith("text\n\nend")
    assert [main_text(t) for t in (None, "", "<nav>menu</nav>", "a<br>b", "<p x='1>y</p>")][:4] == ["", "", "", "a b"]


@pytest.mark.parametrize(("page", "want"), [
    ('<p class="ad">Buy now<p>Article<p>More', "Article\n\nMore"),
    ('<ul><li class="nav-item">Home<ul><li>Sub</ul>Also<li class="nav-item">About</ul><p>Article', "Article"),
    ('<div><p class="ad">Buy now</div>Article', "Article"),
    ('<table><tr class="ad"><td>Buy<td>now<tr><td class="promo">Cheap<td>Article</table>End', "Article\n\nEnd"),
    ('<dl><dt class="ad">Buy<dd>Article</dl>End', "Article\n\nEnd"),
    ('<span class="ad">Buy <span>it</span> now</span>Article', "Article"),
    ('<article>Text<p class="ad">Buy</article><p>Outside', "Text"),
])
def test_furniture_ends_where_its_end_tag_is_left_out(page, want):
    """Made-up pages."""
    assert main_text(page) == want


def test_short_lines_beside_furniture_are_kept():
    """A made-up page without main or article elements."""
    long, three = "word " * 299 + "word", "<li>a<li>b<li>c"
    page = f"<h1>Title</h1><ul class='share'>{three}</ul><p>{long}<p>{long}<p>{long}<ul class='ad'>{three}</ul><p>The end."
    assert main_text(page) == "\n\n".join(["Title", long, long, long, "The end."])


LONG = "A long paragraph of the article. " * 12


@pytest.mark.parametrize(("page", "want"), [
    (f'<div class="content-with-sidebar"><h1>Title</h1><p>{LONG}</div>', ["Title", LONG]),
    (f'<div id="search-results"><p>{LONG}<p>{LONG}</div>', [LONG, LONG]),
    (f'<div class="layout-sidebar-right"><p>{LONG}<div class="sidebar">Beside</div></div>', [LONG]),
    (f'<form id="page"><div class="menu">Home</div><p>{LONG}</form>', [LONG]),
    (f'<p>{LONG}<div class="user-comments-list">{f"<p>{LONG}" * 9}</div>', [LONG]),
    (f'<div><a href="/">Home</a> <a href="/a">About</a> | <a href="/n">News</a></div><h1>Title</h1><p>{LONG}<p>End.', ["Title", LONG, "End."]),
    (f'<ul><li><a>Home</a><li><a>About</a><li><a>News</a></ul><h2>Title</h2><p>See <a>this</a>.<p>{LONG}', ["Title", "See this.", LONG]),
    (f'<p>Monday<p>Log in<p>12 degrees<p>Mild<h1>Title</h1><p>{LONG}<p>{LONG}<p>End.<p>Top<p>Print<p>Map', ["Title", LONG, LONG, "End.", "Top"]),
    (f'<img alt="a > b"><p title=\'x > y\'>{LONG}<p class="5 > 4">End', [LONG, "End"]),
])
def test_article_is_found_by_its_text(page, want):
    """Made-up pages: containers with misleading names, menus without a name, and short lines around."""
    assert main_text(page) == "\n\n".join(t.strip() for t in want)


@pytest.mark.parametrize("part", ["<div>", "<a ", '<a x="', "<div></span></x>", "<div class=menu>", "<!--", "<script>x", "<p><table><x></p>", "x<y "])
def test_broken_markup_takes_linear_time(part):
    began = time.time()
    main_text(part * (1_000_000 // len(part)))
    assert time.time() - began < 5


def test_url_rules(spark):
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"), "https://www.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "x://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"), "http://a.org/fr/1#t": ("a.org", "/fr/1", "org/fr/", "allow"),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"), "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http://best-casino.com/": ("best-casino.com", "/", None, "block"),
    }
    got = judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string"), SITE_RULES).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == urls


def test_automaton_matches_fnmatch():
    rng = np.random.default_rng(2)
    globs = ["".join(rng.choice(list("ab*"), 9)).replace("**", "*") for _ in range(40)]
    texts = ["", *("".join(rng.choice(list("ab"), rng.integers(1, 12))) for _ in range(200))]
    want = [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    assert GlobAutomaton(globs).match(texts).tolist() == want


def as_pattern(glob):
    """The glob as a regular expression."""
    return re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.split(r"(\*\*|\*)", glob)), re.DOTALL)


def test_thousands_of_globs_with_both_wildcards():
    rng = np.random.default_rng(4)
    pieces = ["a", "b", "ab", "/", "*", "**", "é"]
    globs = list({re.sub(r"\*{3,}", "**", "".join(rng.choice(pieces, rng.integers(1, 9)))) for _ in range(3000)})
    texts = ["", *("".join(rng.choice(list("ab/é"), rng.integers(1, 14))) for _ in range(150))]
    automaton = GlobAutomaton(globs)
    automaton.block_words = 40 * len(automaton.start)  # several blocks
    patterns = [as_pattern(g) for g in globs]
    assert automaton.match(texts).tolist() == [[p.fullmatch(t) is not None for p in patterns] for t in texts]


def test_urls_without_rules_or_spam_globs(spark):
    urls = spark.createDataFrame([("http://my-casino.com/",), ("http://news.com/a/buy-viagra-now",), ("http://news.com/casino-fire",)], "url string")
    assert [r["verdict"] for r in judge_urls(urls, []).collect()] == ["block", "block", "allow"]
    assert [r["verdict"] for r in judge_urls(urls, [], spam=[]).collect()] == ["allow"] * 3


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert mix_sources(none).count() == shard_documents(none, 4).count() == 0
    assert extract_text(none, "text").count() == judge_urls(none, SITE_RULES, url="text").count() == 0
    assert top_k(spark.createDataFrame([], "vec_id long, vector array<bigint>"), F.lit(True)).count() == 0
