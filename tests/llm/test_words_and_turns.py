"""Collocations, text probabilities and conversation trees against plain Python on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.llm import collocations, prefix_tree

draw = random.Random(11)
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
#: Made up for the test. The last columns clash with names that the operators use.
SCHEMA = "doc_id long, text string, lang string, n long, key string, row string"
WORDS = ["".join(draw.choices("abcdeé", k=draw.randint(1, 5))) for _ in range(60)]


def some_texts():
    parts = [*WORDS, "New York", "new york City", "x\x01", "É"]
    found = ["".join(draw.choice(parts) + draw.choice([" ", " ", " ", "  ", ", ", "\n", "\t"]) for _ in range(draw.randint(1, 80))) for _ in range(120)]
    return [None, "", " \n ", ".", "one", "w" * 5000, *found, found[0], found[0]]


ROWS = [(i, text, draw.choice(["en", "de", None]), 1, "x", "y") for i, text in enumerate(some_texts())]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def plain_collocations(least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in ROWS:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3, 4):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        found = {p for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * c[p] >= 80 * c[p[i : i + k]]}
        rows = []
        for p in found - inner:
            score, _, left, right = min((2000000 * c[p] // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -c[p], " ".join(p).encode(), left, right))
        for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top]):
            yield lang, i + 1, p.decode(), -a, left, right, total[lang], -score


def test_collocations(docs):
    found = {tuple(r) for r in collocations.collocations(docs, top=25, least=2).collect()}
    assert found == set(plain_collocations(2, 25)) and len(found) == 75


def test_tiles_and_coordinates_count_alike():
    keys = np.random.default_rng(1).permutation(np.arange(1, 400, dtype=np.uint64))
    text = keys[np.random.default_rng(2).zipf(1.3, 9000) % len(keys)]
    counts = collocations.PairCounts(keys[:300])
    counts.add(text, np.arange(len(text) - 1))
    assert counts.tiles and counts.size
    found = Counter()
    for batch in (counts.coordinates(), *counts.dense_tiles()):
        for row in batch.to_pylist():
            found[row["left"], row["right"]] += row["n"]
    assert found == Counter(zip(text[:-1].tolist(), text[1:].tolist()))


def test_subtree_sums():
    for n in (1, 2, 7, 60, 300):
        parent = np.array([draw.randrange(-1, i) if draw.random() < 0.5 else i - 1 for i in range(n)])
        values = np.random.default_rng(n).integers(0, 1 << 55, (n, 2))
        want = values.copy()
        for i in range(n - 1, 0, -1):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
        assert np.array_equal(prefix_tree.subtree_sums(parent, values), want)


#: Made-up chat turns: branches, copies, a long one, odd turn numbers, and rows without a conversation.
TURNS = [(c, t, draw.choice(["user", None]), draw.choice(["hi", "é", None])) for c in range(40) for t in range(c % 7)]
TURNS += [(c, t, "user", "same") for c in (50, 51, 52) for t in range(3)] + [(60, t, "user", str(t % 3)) for t in range(300)] + [(61, t, "user", str(t % 3)) for t in range(200)]
TURNS += [(70, None, "user", "first"), (70, -5, "user", "second"), (None, 0, "user", "lost")]


@pytest.mark.parametrize("size", [1 << 12, 5])
def test_prefix_tree(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_tree, "COMPONENT", size)
    said = defaultdict(list)
    for c, t, role, text in TURNS:
        said[c].append((t is not None, t or 0, role or "", text or ""))
    del said[None]
    said[99] = []
    said = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in said.items()}
    members, ahead = defaultdict(list), defaultdict(set)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[said[c][:d]].append(c)
            if d:
                ahead[said[c][: d - 1]].add(said[c][:d])
    want, sums = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums[node] = (sum(sums[x][0] for x in ahead[node]) or 1, own + sum(sums[x][1] for x in ahead[node]))
        ends = ",".join(str(c) for c in members[node] if said[c] == node)
        want.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(ahead[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x")).withColumn("part", F.lit(1))
    extra = spark.createDataFrame([(99,), (3,)], "conv_id long")
    found = prefix_tree.prefix_tree(turns, extra).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0
