"""Graph structure against plain Python on small random graphs, long cycles and hubs."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from linkrank.operators import  strong, temporal
from linkrank.sources import fs

draw = random.Random(3)


def random_graph(pages, links):
    edges = [(draw.randrange(pages), draw.randrange(pages)) for _ in range(links)]
    return edges + edges[:3]


GRAPHS = [random_graph(60, 45) + [(60, 61), (61, 60)], random_graph(60, 90), [], [(1, 1), (2, 3)]]


def frames(spark, edges, pages=70):
    return spark.createDataFrame(edges, "src BIGINT, dst BIGINT"), spark.range(pages)


def distances(edges, start):
    """Links from the start to each page that it reaches."""
    ahead = defaultdict(set)
    for a, b in edges:
        ahead[a].add(b)
    found, queue = {start: 0}, deque([start])
    while queue:
        a = queue.popleft()
        for b in ahead[a] - found.keys():
            found[b] = found[a] + 1
            queue.append(b)
    return found


def plain_bow_tie(edges, pages):
    to = {p: set(distances(edges, p)) for p in range(pages)}
    component = {p: min(q for q in to[p] if p in to[q]) for p in to}
    sizes = defaultdict(int)
    for c in component.values():
        sizes[c] += 1
    core = min(sizes, key=lambda c: (-sizes[c], c))
    near = set(distances(edges + [(b, a) for a, b in edges], core))

    def region(p):
        if component[p] == core:
            return "core"
        return "in" if core in to[p] else "out" if p in to[core] else "tendril" if p in near else "disconnected"

    return {(p, component[p], region(p)) for p in to}


@pytest.mark.parametrize("edges", GRAPHS)
def test_bow_tie(spark, edges):
    assert {tuple(r) for r in strong.bow_tie(*frames(spark, edges)).collect()} == plain_bow_tie(edges, 70)


def test_colouring_alone_gives_the_same_components(spark):
    edges, pages = frames(spark, GRAPHS[1])
    found = {tuple(r) for r in strong.strong_components(edges, worthwhile=2).collect()}
    assert found == {tuple(r) for r in strong.strong_components(edges).collect()}


def test_long_cycle_is_one_component(spark):
    n = 200
    edges, _ = frames(spark, [(i, (i + 1) % n) for i in range(n)] + [(n - 1, n), (n, n + 1)])
    found = {r.id: r.component for r in strong.strong_components(edges).collect()}
    assert found == {**dict.fromkeys(range(n), 0), n: n, n + 1: n + 1}


def plain_modularity(edges, of):
    pairs = {(min(e), max(e)) for e in edges if e[0] != e[1]}
    degree = defaultdict(int)
    for pair in pairs:
        for p in pair:
            degree[of[p]] += 1
    return sum(of[a] == of[b] for a, b in pairs) / len(pairs) - sum((d / 2 / len(pairs)) ** 2 for d in degree.values())


def test_earliest_arrivals(spark):
    day = lambda d: dt.datetime(2026, 6, 1) + dt.timedelta(days=d)
    spells = [(1, 2, 5, None), (2, 3, 3, 7), (2, 4, 3, 5)]
    for _ in range(120):
        a, b, since = draw.randrange(10, 40), draw.randrange(10, 40), draw.randrange(60)
        spells.append((a, b, since, draw.choice([None, since + draw.randrange(1, 20)])))
    want = {1: 0, 10: 0}
    while True:
        before = dict(want)
        for a, b, since, until in spells:
            if a in want and (until is None or max(want[a], since) < until):
                want[b] = min(want.get(b, 999), max(want[a], since))
        if want == before:
            break
    rows = [(a, b, day(s), None if u is None else day(u)) for a, b, s, u in spells]
    frame = spark.createDataFrame(rows, "src BIGINT, dst BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP")
    starts = spark.createDataFrame([(1,), (10,)], "id BIGINT")
    found = {r.id: r.reached_at for r in temporal.earliest_arrivals(frame, starts, day(0)).collect()}
    assert found == {p: day(d) for p, d in want.items()}
    assert 4 not in found and found[3] == day(5)
    assert temporal.earliest_arrivals(frame, starts.limit(0), day(0)).count() == 0
