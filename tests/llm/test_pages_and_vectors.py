"""WARC archives and vector searches on small made-up rows."""

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import warc
from linkrank.llm.collision_search import approximate_neighbours
from linkrank.llm.exact_search import top_inner_products

#: Made up for the test: repeated, empty, null and short payloads.
PAGES = [(3, "http://a/ b", "x" * 150), (1, None, "x" * 150), (2, "http://c", "é" * 60), (4, "http://d", None), (5, "http://e", ""), (6, "http://f", "short"), (7, "http://g", "short"), (8, "u", "WARC/1.1\r\n" * 20)]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = spark.createDataFrame([p + ("clash",) for p in PAGES], "page_id long, url string, html string, record_type string")
    warc.write_archives(pages, str(tmp_path / "w"), records_per_file=3)
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        row, payload = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.record_type == ("revisit" if page_id == 3 else "response")
        assert row.refers_to == ("<urn:page:1>" if page_id == 3 else None)
        assert page_id == 3 or bytes(row.payload) == payload


def test_empty_table_gives_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


@pytest.mark.parametrize("name", ["a.warc.gz", "a.warc"])
def test_archives_of_any_name_are_read(spark, tmp_path, name):
    parts = [warc.record_bytes(i, "u", b"payload %d" % i * 30, "0" * 64, None, "1970-01-01T00:00:00Z") for i in range(3)]
    parts = [gzip.compress(r) for r in parts] if name.endswith(".gz") else parts
    damaged = bytearray(b"".join(parts))
    at = len(parts[0]) + len(parts[1]) - 12
    damaged[at : at + 4] = b"\0\0\0\0"  # deliberately corrupted for the test
    (tmp_path / name).write_bytes(damaged)
    (tmp_path / "_SUCCESS").write_bytes(b"")
    rows = sorted(warc.read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.record_id for r in rows] == ["<urn:page:0>", None, "<urn:page:2>"]
    assert [r.record_type for r in rows] == ["response", "gap", "response"]


def archive_of_one_member(count):
    block = lambda i: b"".join(hashlib.sha256(b"%d %d" % (i, j)).digest() for j in range(40))
    return b"".join(warc.record_bytes(i, "u", block(i), "0" * 64, None, "1970-01-01T00:00:00Z") for i in range(count))


@pytest.mark.parametrize("count", [50, 200])
@pytest.mark.parametrize("cut", [1, 9, 3000])
def test_records_before_a_cut_are_kept(count, cut):
    records = archive_of_one_member(count)
    packed = gzip.compress(records)
    found = list(warc.salvage(packed[:-cut]))  # deliberately cut off for the test
    good = [x[2]["warc-record-id"] for x in found if x[2]]
    assert good == [f"<urn:page:{i}>" for i in range(len(good))] and len(good) >= count - 1 - cut // 1200
    assert all(x[2] for x in found[:-1]) and max(x[1] for x in found) <= len(packed) - cut


def test_only_checked_records_of_a_damaged_member_are_kept():
    records = archive_of_one_member(60)
    for data in (records, records.replace(b"WARC-Block-Digest", b"WARC-Block-Unknown")):
        packed = bytearray(gzip.compress(data) + gzip.compress(records[: records.index(b"WARC/1.1", 1)]))
        packed[40_000] ^= 0x55  # deliberately corrupted for the test
        found = list(warc.salvage(bytes(packed)))
        blocks = {x[3] for x in warc.salvage(records)}
        good = [x for x in found if x[2]]
        assert good[-1][1] == len(packed) and all(x[3] in blocks for x in good)
        assert len(good) >= 25 if data is records else len(good) == 1
        assert any(x[2] is None and x[0] <= 40_000 < x[1] for x in found)


def test_files_stay_small(spark, tmp_path):
    rows = [(i, "u", f"{i}" * 5000) for i in range(10, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "w"), file_bytes=60_000)
    sizes = [sum(len(x[3]) for x in warc.salvage(f.read_bytes())) for f in (tmp_path / "w").glob("part-*")]
    assert len(sizes) >= 6 and max(sizes) <= 60_000
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 30


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_goes_on_after_damage(packed):
    records = [warc.record_bytes(i, "u", b"payload %d" % i * 30, "0" * 64, None, "1970-01-01T00:00:00Z") for i in range(5)]
    parts = [gzip.compress(r) if packed else r for r in records]
    damaged = bytearray(b"".join(parts))
    at = len(parts[0]) + len(parts[1]) - 12
    damaged[at : at + 4] = b"\0\0\0\0"  # deliberately corrupted for the test
    damaged += parts[2][: len(parts[2]) // 2]
    found = list(warc.salvage(bytes(damaged)))
    good = [x[2]["warc-record-id"] for x in found if x[2]]
    assert good == [f"<urn:page:{i}>" for i in (0, 2, 3, 4)]
    gaps = [x[:2] for x in found if not x[2]]
    assert gaps == [(len(parts[0]), len(parts[0]) + len(parts[1])), (sum(map(len, parts)), len(damaged))]
    assert list(warc.salvage(b"")) == []


def expected(rows, queries, k):
    out = {}
    for q, v in queries:
        scores = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("search,kind", [(top_inner_products, "long"), (approximate_neighbours, "double")])
def test_searches_match_brute_force(spark, search, kind):
    draw = np.random.default_rng(1)
    rows = [(i, [int(x) for x in draw.integers(-9, 9, 12)]) for i in range(150)]
    rows += [(200 + i, rows[5][1]) for i in range(30)]  # ties
    rows = [(i, [float(x) for x in v] if kind == "double" else v) for i, v in rows]
    odd = [(900, None), (901, []), (902, [None, *rows[0][1][1:]])]
    vectors = spark.createDataFrame([r + (1.0,) for r in rows + odd], f"vec_id long, vec array<{kind}>, score double")
    found = search(vectors, vectors.where("vec_id % 20 = 0"), k=7, rows=64).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = expected(rows, [r for r in rows if r[0] % 20 == 0], 7)
    if kind == "long":
        assert got == want
    else:
        shared = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
        assert got.keys() == want.keys() and shared >= 0.9 * sum(map(len, want.values()))


def test_embedding_search_recall(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", F.col("embedding").alias("vec"))
    rows = [(r.vec_id, np.array(r.vec, float)) for r in table.collect()]
    want = expected(rows, [r for r in rows if r[0] % 20 == 0], 20)
    found = approximate_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    assert sum(r.vec_id in {i for i, _ in want[r.query_id]} for r in found) >= 0.9 * sum(map(len, want.values()))


def test_empty_searches(spark):
    empty = spark.createDataFrame([], "vec_id long, vec array<long>")
    assert top_inner_products(empty, empty).count() == 0
    assert approximate_neighbours(empty, empty).count() == 0
