"""Operators on web pages and vectors, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
from pyspark.sql import functions as F

from gemline.llm.exact_search import exact_top_k
from gemline.llm.main_text import _chances, extract_main_text
from gemline.llm.neighbour_search import nearest_neighbours
from gemline.llm.page_tree import parse_page
from gemline.llm.url_filter import Rule, judge_urls

VECTORS = "vec_id long, embedding array<double>"


def _vectors(spark, n: int = 700):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(n, 8)).round(2)
    vectors[5:9] = vectors[4]
    odd = [(n, None), (n + 1, []), (n + 2, [math.nan] * 8), (n + 3, [None] * 8), (n + 4, [math.inf] * 8), (n + 5, [1.0, 2.0])]
    return vectors, spark.createDataFrame([*enumerate(vectors.tolist()), *odd], VECTORS)


def _best(scores: np.ndarray, query: int, k: int) -> list[int]:
    order = [int(i) for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query]
    return order[:k]


def test_exact_search_equals_brute_force(spark):
    vectors, rows = _vectors(spark)
    whole = np.floor(64 * vectors).astype(int)
    found = exact_top_k(rows, F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    for query in range(0, len(vectors), 20):
        mine = [(r["vec_id"], r["score"]) for r in found if r["query_id"] == query]
        scores = whole @ whole[query]
        assert mine == [(i, scores[i]) for i in _best(scores, query, 7)]
    assert exact_top_k(rows.limit(0), F.col("id") % 20 == 0).collect() == []


def test_nearest_neighbours_find_nine_in_ten(spark):
    vectors, rows = _vectors(spark)
    found = nearest_neighbours(rows, F.col("id") % 20 == 0).collect()
    hits = total = 0
    for query in range(0, len(vectors), 20):
        wanted = _best(vectors @ vectors[query], query, 20)
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(wanted))
        total += len(wanted)
    assert hits >= 0.9 * total
    assert nearest_neighbours(rows.limit(0), F.col("id") % 20 == 0).collect() == []


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    page = """<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We like
    biscuits, and so do you.</p></div><div class="content"><h1>A&amp;B</h1><p>First  <b>part</b>.<p>Second part.</div>
    <div class="sidebar"><p>Read this instead, it is much longer than the text.</p></div><script>x("<p>")</script>
    <div class="comments"><p>I do not agree with this at all.</p></div><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0), (4, "just text", 0)], "id int, html string, n_chars int")
    found = {r["id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    assert found == {1: ("A&B\nFirst part.\nSecond part.", 28), 2: ("", 0), 3: ("", 0), 4: ("just text", 9)}


def test_longest_rule_decides_and_the_model_judges_the_rest(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/")]
    urls = ["http://A.Example.NET/en/1?q#f", "https://b.net/x", "https://notnet/x", "http://online-casino.example.com/", "no url", None]
    rows = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(urls)], "id int, url string, rule string")
    found = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(rows, rules).collect()}
    assert found == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("b.net", "/x", "net/", "block"),
        2: ("notnet", "/x", None, "allow"),
        3: ("online-casino.example.com", "/", None, "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
    }


def test_tags_that_never_end_take_no_time():
    attributes = " a='b' c=\"d>\" e" * 1000
    pages = [f"<p>text<div{attributes}", f"<p>text<script{attributes}", "<p>text" + "<a " * 100_000, "<p>text<b c=\"" + "= ' " * 100_001]
    start = time.process_time()
    assert [parse_page(page)[1] for page in pages] == [[(1, "text")]] * 4
    assert time.process_time() - start < 2
    assert parse_page("<p title='a>b' x\"y>in</p \">out")[1] == [(1, "in"), (0, "out")]


def test_chances_equal_a_sum_over_all_ways_to_keep_blocks():
    odds, parents, potentials = [0.5, 3.0, 0.2, 1.5, 4.0], [-1, 0, 0, 1, 1], [[0.9, 0.1], [0.3, 0.7]]
    total, kept = 0.0, [0.0] * 5
    for way in itertools.product((0, 1), repeat=5):
        weight = math.prod(o if on else 1 for o, on in zip(odds, way, strict=True))
        weight *= math.prod(potentials[way[p]][on] for p, on in zip(parents, way, strict=True) if p >= 0)
        total += weight
        kept = [k + weight * on for k, on in zip(kept, way, strict=True)]
    assert np.allclose(_chances(odds, parents, potentials), [k / total for k in kept])


def test_main_text_of_an_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "html string")).collect() == []


def test_url_filter_on_urls_that_it_has_not_learned(spark):
    # Made-up hosts for the test, with columns named like those that the model adds.
    unwanted = ["http://bet365casino.example/", "https://best-poker-bonus.example.com/play", "http://viagra-pills.example/buy", "https://free-sex-porn.example/"]
    wanted = ["https://county-archive.example/records", "https://www.maths-teachers.example.org/", "https://bicycle-repair.example.com/help", "http://lakeside-school.example/"]
    rows = [(url, k < 4, 0.5, "mine") for k, url in enumerate([*unwanted, *wanted])]
    judged = judge_urls(spark.createDataFrame(rows, "url string, bad boolean, probability double, _host string"), [])
    assert [(r["verdict"] == "block", r["probability"], r["_host"]) for r in judged.collect()] == [(row[1], 0.5, "mine") for row in rows]
    assert judge_urls(judged.filter("false"), []).collect() == []
