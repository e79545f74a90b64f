"""Round steps as separate operators agree with the fused loop."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import steps
from linkrank.operators.rank import run_rank

EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 3), (3, 4), (5, 4)]


def test_steps_compose_to_the_loop(spark, state):
    edges = spark.createDataFrame(EDGES, "src BIGINT, dst BIGINT")
    pages = steps.vertices(edges, pages=spark.range(1, 7))
    n = pages.count()
    assert n == 6
    ranks = steps.initial_ranks(pages, n)
    for strategy in ("shuffle", "broadcast"):
        r = ranks
        for _ in range(3):
            r = steps.one_round(edges, pages, r, n, strategy=strategy)
        loop = run_rank(spark, edges, spark.range(1, 7), iterations=3, state_dir=state).ranks
        a = {x.id: x.rank for x in r.collect()}
        b = {x.id: x.rank for x in loop.collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert a[k] == pytest.approx(b[k], abs=1e-15)


def test_degrees_and_sink(spark):
    edges = spark.createDataFrame([(1, 2), (2, 0), (1, 0)], "src BIGINT, dst BIGINT")
    assert sorted(tuple(r) for r in steps.out_degrees(edges).collect()) == [(1, 2), (2, 1)]
    pages = steps.vertices(edges, sink_id=0)
    assert sorted(r.id for r in pages.collect()) == [1, 2]
    ranks = steps.initial_ranks(pages)
    # Page 1 sends half to the sink, page 2 all of it: D = 0.25 + 0.5.
    assert steps.dangling_mass(edges, ranks, sink_id=0) == pytest.approx(0.75)
    mass = steps.attach_mass(pages, steps.sum_contributions(steps.contributions(steps.with_out_degree(edges), ranks)))
    assert sorted(tuple(r) for r in mass.collect()) == [(1, 0.0), (2, 0.25)]


def test_broadcast_plan_only_when_asked(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = steps.with_out_degree(spark.createDataFrame(EDGES, "src BIGINT, dst BIGINT"))
        ranks = steps.initial_ranks(steps.vertices(edges), 5)
        shuffle = steps.contributions(edges, ranks)._jdf.queryExecution().executedPlan().toString()
        bcast = steps.contributions(edges, ranks, "broadcast")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in bcast
        assert "BroadcastHashJoin" not in shuffle
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
