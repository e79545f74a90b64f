"""PageRank loop: golden values, invariants, strategies, salting, restart."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank_blocks
from linkrank.operators.rank import in_place, rank_one_round, run_rank
from linkrank.operators.rounds import RoundStore

IRREGULAR = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 4), (5, 4)]
# Exact-fraction values for the irregular graph with pages 1..6.
GOLDEN = {
    1: {1: 0.119444444444, 2: 0.166666666667, 3: 0.308333333333, 4: 0.261111111111, 5: 0.072222222222, 6: 0.072222222222},
    2: {1: 0.159583333333, 2: 0.139907407407, 3: 0.335092592593, 4: 0.220972222222, 5: 0.072222222222, 6: 0.072222222222},
    10: {1: 0.160624281323, 2: 0.155771093139, 3: 0.338519160748, 4: 0.215637818714, 5: 0.064723823038, 6: 0.064723823038},
}
GOLDEN_D = {1: 0.333333333333, 2: 0.333333333333, 10: 0.280403456739}


def irregular(spark):
    edges = spark.createDataFrame(IRREGULAR, "src BIGINT, dst BIGINT")
    pages = spark.range(1, 7)
    return edges, pages


@pytest.mark.parametrize("t", [1, 2, 10])
@pytest.mark.parametrize("strategy,cap", [("shuffle", 1 << 20), ("broadcast", 1 << 20), ("shuffle", 1)])
def test_irregular_graph_golden(spark, state, t, strategy, cap):
    edges, pages = irregular(spark)
    res = run_rank(spark, edges, pages, iterations=t, strategy=strategy, salt_cap=cap, state_dir=state)
    got = {r.id: r.rank for r in res.ranks.collect()}
    assert got.keys() == GOLDEN[t].keys()
    for k, v in GOLDEN[t].items():
        assert got[k] == pytest.approx(v, abs=1e-12)
    trace = res.trace.orderBy("iteration").collect()
    assert [r.iteration for r in trace] == list(range(1, t + 1))
    assert trace[-1].dangling_mass == pytest.approx(GOLDEN_D[t], abs=1e-12)


def test_invariants_and_zero_is_a_page(spark, state):
    cycle = spark.createDataFrame([(0, 1), (1, 2), (2, 0)], "src BIGINT, dst BIGINT")
    res = run_rank(spark, cycle, iterations=10, state_dir=state)
    rows = res.ranks.collect()
    assert sorted(r.id for r in rows) == [0, 1, 2]
    assert all(r.rank == pytest.approx(1 / 3, abs=1e-15) for r in rows)
    assert all(r.dangling_mass == 0.0 for r in res.trace.collect())


def test_zero_rounds_and_empty_graph(spark, state):
    edges, pages = irregular(spark)
    res = run_rank(spark, edges, pages, iterations=0, state_dir=state)
    assert {round(r.rank, 15) for r in res.ranks.collect()} == {round(1 / 6, 15)}
    assert res.trace.count() == 0
    empty = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    assert run_rank(spark, empty, iterations=3, state_dir=state).ranks.count() == 0
    with pytest.raises(ValueError):
        run_rank(spark, edges, pages, iterations=-1, state_dir=state)


def test_sum_and_floor(spark, state):
    edges, pages = irregular(spark)
    ranks = run_rank(spark, edges, pages, iterations=7, state_dir=state).ranks
    total, low, n = ranks.agg(F.sum("rank"), F.min("rank"), F.count("*")).first()
    assert total == pytest.approx(1.0, abs=1e-12)
    assert low >= 0.15 / n - 1e-15


def test_restart_continues_after_last_round(spark, tmp_path):
    edges, pages = irregular(spark)
    state = str(tmp_path / "resume")
    # A stopped run: only four of ten rounds finished, under the same key.
    first = run_rank(spark, edges, pages, iterations=4, state_dir=state, run_key="k")
    assert first.store.last_round() == 4
    full = run_rank(spark, edges, pages, iterations=10, state_dir=state, run_key="k")
    assert full.store.last_round() == 10
    got = {r.id: r.rank for r in full.ranks.collect()}
    for k, v in GOLDEN[10].items():
        assert got[k] == pytest.approx(v, abs=1e-12)
    again = run_rank(spark, edges, pages, iterations=10, state_dir=state, run_key="k")
    assert sorted(again.ranks.collect()) == sorted(full.ranks.collect())


def test_interrupted_round_is_recomputed(spark, tmp_path):
    edges, pages = irregular(spark)
    state = str(tmp_path / "cut")
    run_rank(spark, edges, pages, iterations=2, state_dir=state, run_key="k")
    # Half-written round 3: data folder without its marker is ignored.
    store = RoundStore(spark, "k", state)
    spark.range(3).write.parquet(store.root + "/round-00003/partial")
    res = run_rank(spark, edges, pages, iterations=10, state_dir=state, run_key="k")
    got = {r.id: r.rank for r in res.ranks.collect()}
    assert got[3] == pytest.approx(GOLDEN[10][3], abs=1e-12)


def test_result_does_not_depend_on_duplicated_input_order_or_partitions(spark, state):
    edges, pages = irregular(spark)
    a = run_rank(spark, edges.repartition(7), pages, iterations=5, state_dir=state).ranks
    b = run_rank(spark, edges.orderBy(F.desc("src")).coalesce(1), pages, iterations=5, state_dir=state).ranks
    ra = {r.id: r.rank for r in a.collect()}
    rb = {r.id: r.rank for r in b.collect()}
    assert ra.keys() == rb.keys()
    for k in ra:
        assert ra[k] == pytest.approx(rb[k], abs=1e-15)


def test_one_round_matches_loop(spark, state):
    edges, pages = irregular(spark)
    one = {r.id: (r.incoming_mass, r.rank) for r in rank_one_round(spark, edges, pages).collect()}
    for k, v in GOLDEN[1].items():
        assert one[k][1] == pytest.approx(v, abs=1e-12)
    assert sum(m for m, _ in one.values()) == pytest.approx(1 - 2 / 6, abs=1e-12)


def test_sink_id_equals_dead_ends(spark, state):
    with_sink = spark.createDataFrame([(1, 2), (2, 0), (3, 1), (3, 0)], "src BIGINT, dst BIGINT")
    # Page 2's mass leaks to the sink; page 3 sends half to 1, half leaks.
    res = run_rank(spark, with_sink, iterations=6, sink_id=0, state_dir=state)
    ids = sorted(r.id for r in res.ranks.collect())
    assert ids == [1, 2, 3]
    total = res.ranks.agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-12)


def test_personalized_teleport(spark, state):
    edges, pages = irregular(spark)
    p = spark.createDataFrame([("t", 5, 1.0)], "topic STRING, id BIGINT, p DOUBLE")
    res = run_rank(spark, edges, pages, iterations=10, groups=["topic"], personalization=p, state_dir=state)
    got = {r.id: r.rank for r in res.ranks.collect()}
    # From seed 5 only 5 and its dead-end target 4 can be reached.
    assert set(got) == {4, 5}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_plans_use_the_chosen_join_and_no_python(spark, state):
    edges, pages = irregular(spark)
    res = run_rank(spark, edges, pages, iterations=1, state_dir=state)
    plan = res.ranks._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_rounds_do_not_sort_the_edges_again(spark):
    edges, _ = irregular(spark)
    cached = in_place(edges, 4, ["src"])
    joined = spark.range(1, 7).withColumnRenamed("id", "src").hint("merge").join(cached, "src")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    cached.unpersist()
    assert "SortMergeJoin" in plan
    assert not re.search(r"(Sort|Exchange) [^\n]*\n[^\n]*(InMemoryTableScan|TableCacheQueryStage)", plan)


def test_later_rounds_write_less_and_many_blocks_give_the_same_ranks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rank_blocks, "BLOCK", 3000)
    n, draw = 9000, np.random.default_rng(5)
    src, dst = draw.integers(0, n // 2, 40000), (draw.random(40000) ** 3 * n).astype(int)
    edges = spark.createDataFrame(list(zip(src.tolist(), dst.tolist())), "src BIGINT, dst BIGINT")
    out, want, change, rounds = np.bincount(src, minlength=n), np.full(n, 1 / n), 1, 0
    while change >= 1e-8:
        mass = np.bincount(dst, want[src] / out[src], n)
        new = 0.85 * (mass + want[out == 0].sum() / n) + 0.15 / n
        want, change, rounds = new, abs(new - want).sum(), rounds + 1
    found = run_rank(spark, edges, spark.range(n), iterations=100, tolerance=1e-8, salt_cap=5000, state_dir=str(tmp_path))
    assert found.rounds == rounds
    got = np.array([r.rank for r in found.ranks.orderBy("id").collect()])
    assert abs(got / want - 1).max() < 1e-9
    size = lambda t: sum(os.path.getsize(f.removeprefix("file://")) for f in found.store.load(f"round-{t:05d}").inputFiles())
    assert size(rounds) < 0.7 * size(1)
