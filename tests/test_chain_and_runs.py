"""Chain generators, the one-chain shortcut, run folders and their read-back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.operators.generate import chain_graph, replicate, single_chain
from linkrank.operators.rank import run_rank
from linkrank.plans import chain, rank_runs
from linkrank.sources import rank_files


def pairs(df):
    return sorted((r.src, r.dst) for r in df.collect())


def test_generators(spark):
    assert pairs(single_chain(spark, 1)) == [(1, 0)]
    assert pairs(single_chain(spark, 3)) == [(1, 2), (2, 3), (3, 0)]
    assert pairs(chain_graph(spark, 1)) == []
    assert pairs(chain_graph(spark, 2)) == [(1, 2), (3, 4)]
    assert pairs(chain_graph(spark, 3)) == [(1, 2), (2, 3), (4, 5), (5, 6), (7, 8), (8, 9)]
    assert chain_graph(spark, 100).count() == 9900
    with pytest.raises(ValueError):
        chain_graph(spark, 0)


def test_replicate_keeps_sink(spark):
    df = single_chain(spark, 2)
    got = pairs(replicate(df, ["src", "dst"], copies=3, stride=2, keep=(0,)))
    assert got == [(1, 2), (2, 0), (3, 4), (4, 0), (5, 6), (6, 0)]


@pytest.mark.parametrize(
    "k,t,positions,d",
    [
        (1, 3, [1.0], 1.0),
        (2, 1, [0.14375, 0.35625], 0.5),
        (2, 2, [0.18890625, 0.31109375], 0.7125),
        (3, 0, [1 / 9] * 3, 0.0),
        (3, 10, [0.061432566735, 0.113733063434, 0.158167703164], 0.473991883075),
    ],
)
def test_chain_shortcut_golden(spark, k, t, positions, d):
    ranks, d_last = chain.chain_rank(spark, k, t)
    got = {r.id: r.rank for r in ranks.collect()}
    assert len(got) == k * k
    for pid, rank in got.items():
        assert rank == pytest.approx(positions[(pid - 1) % k], abs=1e-12)
    assert d_last == pytest.approx(d, abs=1e-12)


def test_shortcut_equals_whole_graph_and_broadcast(spark, state):
    k, t = 4, 5
    short = {r.id: r.rank for r in chain.chain_rank(spark, k, t)[0].collect()}
    bcast = {r.id: r.rank for r in chain.chain_rank(spark, k, t, strategy="broadcast")[0].collect()}
    whole = run_rank(spark, chain_graph(spark, k), spark.range(1, k * k + 1), iterations=t, state_dir=state)
    full = {r.id: r.rank for r in whole.ranks.collect()}
    assert short.keys() == full.keys() == bcast.keys()
    for i in full:
        assert short[i] == pytest.approx(full[i], abs=1e-15)
        assert bcast[i] == pytest.approx(full[i], abs=1e-15)


def test_chain_run_writes_layout_and_refuses_listed_output(spark, tmp_path):
    out = str(tmp_path / "run")
    ranks = chain.run_chain_rank(spark, 3, 2, out)
    assert ranks.count() == 9
    lines = [r.value for r in spark.read.text(out + "/Iteration2/Dummy").collect()]
    assert len(lines) == 1 and lines[0].startswith("(0,") and lines[0].endswith(")")
    assert float(lines[0][3:-1]) == pytest.approx(0.427777777778, abs=1e-12)
    assert spark.read.text(out + "/Iteration2").count() == 9
    with pytest.raises(FileExistsError):
        chain.run_chain_rank(spark, 3, 2, out)
    listing = spark.createDataFrame([("/data/rankruns/x/Iteration2/part-00000",)], "path STRING")
    fresh = str(tmp_path / "other")
    with pytest.raises(FileExistsError):
        chain.run_chain_rank(spark, 3, 2, fresh, listing, "/data/rankruns/x")
    assert not (tmp_path / "other").exists()
    with pytest.raises(ValueError):
        chain.run_chain_rank(spark, 0, 2, str(tmp_path / "bad"))


def made_up_rank_files(spark):
    # Made-up saved run folders: one finished run, one stopped run.
    t = dt.datetime(2026, 7, 1)
    rows = [
        ("/data/rankruns/a/Iteration3/part-00000", "(1,0.25)\n  (2,7.5E-1)  \nbad line\n", t),
        ("/data/rankruns/a/Iteration3/part-00001", "(3,0.0)\n", t),
        ("/data/rankruns/a/Iteration3/_SUCCESS", "", t + dt.timedelta(seconds=5)),
        ("/data/rankruns/a/Iteration3/Dummy/part-00000", "(0,0.125)\n", t),
        ("/data/rankruns/b/Iteration1/part-00000", "(1,1.0)\n", t),
        ("/data/rankruns/b/Iteration1/_temporary/0/part-00001", "(2,0.", t + dt.timedelta(seconds=9)),
    ]
    return spark.createDataFrame(rows, "path STRING, content STRING, written_at TIMESTAMP")


def test_run_folders(spark):
    files = made_up_rank_files(spark)
    lines = sorted((r.run, r.iteration, r.id, r.rank) for r in rank_files.saved_rank_lines(files).collect())
    assert lines == [("a", 3, 1, 0.25), ("a", 3, 2, 0.75), ("a", 3, 3, 0.0)]
    summary = rank_runs.summarize_runs(files).collect()
    assert [(r.run, r.pages, r.rank_sum, r.dangling_mass) for r in summary] == [("a", 3, 1.0, 0.125)]
    stopped = rank_runs.find_incomplete_runs(files).collect()
    assert [(r.run, r.iteration, r.part_files, r.temporary_files) for r in stopped] == [("b", 1, 1, 1)]
    latest = sorted((r.id, r.rank) for r in rank_runs.latest_complete_ranks(files).collect())
    assert latest == [(1, 0.25), (2, 0.75), (3, 0.0)]
