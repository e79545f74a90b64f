"""Document operators against brute force on small made-up rows."""

import hashlib
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkrank.llm import licenses, mixing, near_duplicates, packing, pretokens, quality, repeated_text, token_counts

#: Made up for the test. The last columns clash with names that the operators use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, spans string"
draw = random.Random(5)
WORDS = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]


def words(n):
    return " ".join(draw.choices(WORDS, k=n))


def texts():
    base, passage = words(120).split(), words(60)
    found = [None, "", " \n ", "one", "two words", "One\nTWO", "aaaa" * 400, words(6000), "é" * 150, "é" * 150]
    found += [" ".join(base), " ".join(base), " ".join(base).upper()]
    for edits in (1, 2, 4, 6, 8, 12) * 3:
        copy = list(base)
        for _ in range(edits):
            copy[draw.randrange(len(copy))] = draw.choice(WORDS)
        found.append(" ".join(copy))
    found += [words(40) + " " + passage + " " + words(30) for _ in range(12)]
    return found + [words(draw.randint(3, 90)) for _ in range(30)]


TEXTS = texts()


def frame(spark, some):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, 1, "x") for i, t in enumerate(some)], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_near_duplicates(docs, empty):
    sets = []
    for t in TEXTS:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and top(i) != top(j):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(TEXTS))] == [(len(s), top(i), top(i) == i) for i, s in enumerate(sets)]
    kept = near_duplicates.distinct_documents(docs)
    assert kept.columns == docs.columns and kept.count() == sum(top(i) == i for i in range(len(TEXTS)))
    assert near_duplicates.near_duplicates(empty).count() == 0


def repeated(data, length=200):
    seen = defaultdict(int)
    for x in data:
        for i in range(len(x) - length + 1):
            seen[x[i : i + length]] += 1
    for x in data:
        cut = np.zeros(len(x), bool)
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                cut[i : i + length] = True
        yield cut


@pytest.mark.parametrize("shard", [repeated_text.SHARD, 4])
def test_repeated_text(docs, empty, shard, monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD", shard)
    data = [(t or "").encode() for t in TEXTS]
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in repeated_text.repeated_spans(docs).collect()}
    for i, cut in enumerate(repeated(data)):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], cut, [0]]).astype(int)))
        assert got[i] == list(map(tuple, edges.reshape(-1, 2).tolist()))
    if shard == 4:
        return
    left = {r.doc_id: r.text for r in repeated_text.unrepeated_documents(docs).collect()}
    assert left[0] is None and left[3] == "one" and 10 not in left
    assert repeated_text.repeated_spans(empty).count() == 0


def test_suffix_classes():
    data = np.frombuffer(b"abcabcabcxabcabc" * 20, np.uint8)
    places, ranks = repeated_text.equal_suffixes(data, 12)
    classes = defaultdict(set)
    for p, r in zip(places, ranks):
        if p + 12 <= len(data):
            classes[r].add(bytes(data[p : p + 12]))
    assert all(len(c) == 1 for c in classes.values()) and len(set().union(*classes.values())) == len(classes)


def test_more_text_than_one_sort_can_hold(spark, monkeypatch):
    with pytest.raises(ValueError):
        repeated_text.equal_suffixes(np.zeros((1 << repeated_text.BITS) + 1, np.uint8), 200)
    monkeypatch.setattr(repeated_text, "SHARD", 8192)
    rng = np.random.default_rng(1)
    rows = []
    for anchor, count in ((1, 400), (2, 400), (3, 400), (4, 400), (5, 5500)):
        made = [rng.bytes(352) for _ in range(count)]
        made[-1] = rng.bytes(100) + made[0][100:]  # 252 equal bytes, so 53 equal strings
        rows += [(anchor, i, 152, part) for i, part in enumerate(made)]
    parts = spark.createDataFrame(rows, "anchor long, around long, left long, part binary")
    found = sorted(tuple(r) for r in repeated_text._compared(parts.coalesce(1)).collect())
    assert found == [(a, i, 0, 52) for a, n in ((1, 400), (2, 400), (3, 400), (4, 400), (5, 5500)) for i in (0, n - 1)]


def test_pieces_give_the_tokenizers_ids():
    path, whole = tokenizer("byte_bpe_50k.json")
    word_path, by_word = tokenizer("word_bpe_49k.json")
    ids, pieces = pretokens.PieceIds(path), pretokens.PieceIds(word_path)
    signs = [*"ab AB'sé\n\t ..!12 ß", "  ", " \n", "'re", "€", "İ", "Σ", "́", "\xa0", "\x1c", "\x85", "\x0b", "<|endoftext|>", "<|"]
    for _ in range(3000):
        text = "".join(draw.choices(signs[: draw.choice([14, len(signs)])], k=draw.randint(0, 25)))
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert sum(len(pieces.ids(w)) for w in pretokens.word_pieces(text)) == len(by_word.encode(text, add_special_tokens=False).ids)


def test_token_counts(docs, empty, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT", 20)
    path, by_word = tokenizer("word_bpe_49k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(by_word.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
    assert token_counts.token_counts(empty, path).count() == 0


@pytest.mark.parametrize("segments,loss", [(256, 1024), (3, 300)])
def test_packing(docs, empty, segments, loss):
    path, whole = tokenizer("byte_bpe_50k.json")
    rows = packing.pack(docs, path, segments=segments, loss_tokens=loss).collect()
    ids, places = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(ids[r.doc_id]) and r.length * 4 == len(r.ids)
        ids[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in ids.items()} == {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
    for parts in places.values():
        parts.sort()
        assert len(parts) <= segments and sum(n for _, n in parts) <= min(1024, loss)
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
    sizes = [sum(n for _, n in parts) for parts in places.values()]
    assert segments == 3 or all(n & (n - 1) == 0 for n in sizes)
    assert packing.pack(empty, path).count() == 0


def test_licences(spark, empty):
    notice = licenses.NOTICES[2][1].split()
    notice[3] = "spread"
    some = [None, "", "Under the MIT-License, under the mit license!", "mit license under the", "x " + " ".join(notice), "CC BY-NC 4.0 and Apache License, version 2", words(50)]
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.licence_notices(frame(spark, some)).orderBy("doc_id").collect()]
    assert got[:4] == [(0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (8, 2, 0, 4, "mit", "mit"), (4, 0, None, None, "", "")]
    assert got[4][1:] == (0, None, None, "", "gpl")
    assert got[5] == (10, 2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc") and got[6][1] == 0
    assert licenses.licence_notices(empty).count() == 0


def test_source_mix(spark, docs, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 3)], "doc_id long, quality int")
    first, again = ({r.doc_id: r for r in mixing.mix(mixing.sized_documents(docs, labels)).collect()} for _ in range(2))
    assert first == again and len(first) == len(TEXTS)
    total = sum(r.size for r in first.values())
    assert sum({r.source: r.target for r in first.values()}.values()) == pytest.approx(1.5 * total)
    for source in {r.source for r in first.values()}:
        own = [r for r in first.values() if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    mixed = mixing.mixed_documents(docs, labels)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in first.values())
    assert mixing.mix(mixing.sized_documents(empty, labels)).count() == 0


def test_source_targets_reshare_the_excess():
    got = mixing.source_targets({"a": 10, "b": 100, None: 100})
    assert got["a"] == 20 and got["b"] == pytest.approx(295 * 2 / 3) and got[None] == pytest.approx(295 / 3)


def test_repeated_rows_leave_one_text(spark):
    # Made up for the test: rows that came twice, copies without an id, and two texts under one id.
    text = [words(80) for _ in range(5)]
    rows = [(1, text[0]), (1, text[0]), (2, text[1]), (2, text[2]), (None, text[3]), (None, text[3]), (None, text[4]), (7, text[4]), (8, None), (8, None)]
    distinct = near_duplicates.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    key = lambda r: (r[0] or 0, r[1] or "")
    expected = sorted([(1, text[0]), (2, text[1]), (2, text[2]), (None, text[3]), (7, text[4]), (8, None), (8, None)], key=key)
    assert sorted(map(tuple, distinct.collect()), key=key) == expected
    left = repeated_text.unrepeated_documents(distinct.where("doc_id is not null"))
    assert sorted(map(tuple, left.collect()), key=key) == [r for r in expected if r[0]]


def test_quality_model(spark, data_dir, docs, empty):
    tables = [spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels")]
    held_out = "pmod(xxhash64(doc_id), 4) = 0"
    judged = quality.judged(tables[0], tables[1].where(f"not {held_out}")).join(tables[1].where(held_out), "doc_id")
    rows = judged.select("quality", "toxic", "kept").collect()
    clean, junk = ([r.kept for r in rows if r.quality == q and not r.toxic] for q in (1, 0))
    assert np.mean(clean) >= 0.97 and np.mean(junk) <= 0.3
    none = tables[1].limit(0)
    assert quality.good_documents(docs, none).count() == len(TEXTS)
    assert quality.good_documents(empty, tables[1]).count() == 0


def test_quality_scores_by_probabilities_that_sum_to_one(docs, monkeypatch):
    monkeypatch.setattr(quality, "FREQUENT_WORDS", 100)  # pairs with any other word are joined with its counts
    monkeypatch.setattr(quality, "FREQUENT", 1600)  # all others are looked up in the shards
    model, gains = quality.fit(docs)
    gain = {r.key % (1 << 64): r.gain for r in gains.collect()}
    assert 0 < len(model.keys) <= 1600 < len(gain)
    one = lambda word: quality.word_hashes(word)
    key = lambda before, after: int(quality.pair_keys(before, after)[0])
    end = np.zeros(1, np.uint64)
    seen = sorted({w for t in TEXTS if len((t or "").split()) > 1 for w in t.split()})

    def log(before, word):
        """Of a word after another one, or after none."""
        alone = gain.get(int(one(word)[0]), 0) + gain.get(key(one(word), end), 0)
        left = -gain.get(key(one(before), end), 0) + gain.get(key(one(before), one(word)), 0) if before else 0
        return model.unseen + alone + left

    for before in [None, "neverseen", *seen[::40]]:
        assert np.exp2([log(before, w) for w in [*seen, "unseen"]]).sum() == pytest.approx(1, abs=1e-4)
    found = {r.doc_id: r for r in quality.text_bits(docs, model, gains).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        bits = -sum(log(a, b) for a, b in zip([None, *words], words))
        assert found[i].words == len(words) and found[i].bits == pytest.approx(bits, rel=1e-4, abs=1e-3)


def test_quality_knows_rare_words_beside_many_others(spark):
    # Made up for the test: a small language whose words all are rarer than 70,000 words of another one.
    many = " ".join(f"w{i}" for i in range(70_000))
    rare = " ".join(f"r{i}" for i in range(50))
    junk = " ".join(f"x{i}" for i in range(50))
    schema = "doc_id long, lang string, text string"
    model, gains = quality.fit(spark.createDataFrame([(1, "a", many), (2, "a", many), (3, "b", rare)], schema))
    bits = {r.doc_id: r.bits for r in quality.text_bits(spark.createDataFrame([(1, "b", rare), (2, "b", junk)], schema), model, gains).collect()}
    assert bits[1] < bits[2] / 2


def test_hashes_tell_texts_apart():
    assert hashlib.sha256(near_duplicates.shingle_hashes("a b c d e").tobytes()) != hashlib.sha256(near_duplicates.shingle_hashes("a b c d f").tobytes())


def test_quality_reads_few_texts_at_a_time():
    texts = [" ".join(f"w{i * j % 9973}" for j in range(40_000)) for i in range(1, 41)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    total = sum(pa.compute.sum(part.column("n")).as_py() for part in quality.neighbours([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 40 * 39_999
    assert peak < 40 << 20
