"""Rank correlation, fetch plans and links in HTML against plain Python versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from linkrank.operators.order import inversions, rank_correlation
from linkrank.operators.recrawl import plan_fetches
from linkrank.plans.page_html import rank_html
from linkrank.sources.html import link_targets, resolve


def plain_tau(points):
    sign = lambda d: (d > 0) - (d < 0)
    total = in_x = in_y = 0
    for i, (a, b) in enumerate(points):
        for c, d in points[:i]:
            total += sign(a - c) * sign(b - d)
            in_x += a != c
            in_y += b != d
    return total / math.sqrt(in_x * in_y) if in_x and in_y else None


def test_inversions():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 3, 17, 64, 200):
        for top in (2, 10, 10**12):
            values = rng.integers(0, top, size)
            assert inversions(values) == sum(values[i] > values[j] for j in range(size) for i in range(j))


def test_rank_correlation_with_ties_over_many_blocks(spark):
    rng = random.Random(3)
    groups = {
        1: [(rng.randrange(5), rng.randrange(200)) for _ in range(300)],
        2: [(rng.random(), rng.random()) for _ in range(250)],
        3: [(i, -i) for i in range(100)],
        4: [(1, i) for i in range(50)],
        5: [(2, 3)],
    }
    rows = [(g, i, float(x), float(y)) for g, points in groups.items() for i, (x, y) in enumerate(points)]
    table = spark.createDataFrame(rows, "group long, id long, x double, y double")
    for block in (16, 1 << 20):
        found = {r.group: (r.n, r.tau) for r in rank_correlation(table, block).collect()}
        for g, points in groups.items():
            assert found[g] == (len(points), pytest.approx(plain_tau(points), abs=1e-12) if plain_tau(points) is not None else None)


def fresh(f, c):
    return f / c * -math.expm1(-c / f) if f else 0.0


def test_fetch_plan_is_as_good_as_step_by_step(spark):
    rng = random.Random(8)
    pages = [(i, rng.randrange(1, 60), rng.paretovariate(1) / 1000) for i in range(80)]
    pages += [(100, 5, None), (101, 5, 0.0)]
    table = spark.createDataFrame(pages, "page_id long, changes long, value double")
    total, steps = 400, 20_000
    plan = {r.page_id: r.planned_fetches for r in plan_fetches(table, total).collect()}
    assert len(plan) == len(pages) and min(plan.values()) >= 0 and plan[100] == plan[101] == 0
    assert total * (1 - 1e-6) < sum(plan.values()) <= total * (1 + 1e-6)
    # Give away small portions, each where it helps most.
    valued = pages[:80]
    given, part = [0] * 80, total / steps
    gain = lambda i: valued[i][2] * (fresh((given[i] + 1) * part, valued[i][1]) - fresh(given[i] * part, valued[i][1]))
    gains = [gain(i) for i in range(80)]
    for _ in range(steps):
        best = max(range(80), key=gains.__getitem__)
        given[best] += 1
        gains[best] = gain(best)
    best_value = sum(v * fresh(n * part, c) for (_, c, v), n in zip(valued, given))
    assert sum(v * fresh(plan[i], c) for i, c, v in valued) >= best_value * 0.9999
    assert {r.planned_fetches for r in plan_fetches(table, 0).collect()} == {0.0}
    assert plan_fetches(table.limit(0), total).count() == 0


@pytest.mark.parametrize(
    "reference, expected",
    [
        # The examples of RFC 3986, section 5.4, without fragments.
        ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"),
        ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q"),
        ("g#s", "http://a/b/c/g"), (";x", "http://a/b/c/;x"), ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"),
        ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"),
        ("../../g", "http://a/g"), ("../../../g", "http://a/g"), ("/./g", "http://a/g"), ("/../g", "http://a/g"),
        ("g.", "http://a/b/c/g."), ("..g", "http://a/b/c/..g"), ("./g/.", "http://a/b/c/g/"), ("g/../h", "http://a/b/c/h"),
        ("g;x=1/../y", "http://a/b/c/y"), ("g?y/../x", "http://a/b/c/g?y/../x"), ("http:g", "http:g"),
    ],
)
def test_resolve(reference, expected):
    assert resolve("http://a/b/c/d;p?q", reference) == expected


def test_links_in_html():
    links = lambda html: link_targets("http://h.example/d/p#top", html)
    assert links('<A class=x HREF=" one\n">1</A><a href=two/>2<a href>3</a><a name=n>') == ["http://h.example/d/one", "http://h.example/d/two/", "http://h.example/d/p"]
    assert links('<!-- <a href=no> --!><a href=yes><!--><a href=also><!-- <a href=open>') == ["http://h.example/d/yes", "http://h.example/d/also"]
    assert links('<script>"<a href=no>"</script ><title><a href=no></title><a title=">" href="?a=1&amp;b=2&copy=3&lt">') == ["http://h.example/d/p?a=1&b=2&copy=3<"]
    assert links('<a href=x><base target=t><base href="/r/"><base href="/s/"><a href="mailto:a@b.example">') == ["http://h.example/r/x"]
    assert links('<a href=a href=b></a href=c><abbr href=d><a href="open') == ["http://h.example/d/a"]
    assert links("") == links("< a href=x>") == []


def test_rank_of_html_pages(spark):
    rows = [
        ("http://a.example/#x", '<a href="b">b</a><a href="b#2">b</a><a href="/">self</a>'),
        ("http://a.example/", "<a href=c>"),
        ("http://a.example/b", None),
        (None, "<a href=http://no.example/>"),
    ]
    table = spark.createDataFrame(rows, "url string, html string")
    found = {r.url.rsplit("/", 1)[1]: (r.in_links, r["rank"]) for r in rank_html(spark, table).collect()}
    rank = dict.fromkeys(["", "b", "c"], 1 / 3)
    for _ in range(10):
        lost = (rank["b"] + rank["c"]) / 3
        rank = dict.fromkeys(rank, 0.15 / 3 + 0.85 * (lost + rank[""] / 3))
    assert found == {k: (1, pytest.approx(v)) for k, v in rank.items()}
    assert rank_html(spark, table.limit(0)).count() == 0
