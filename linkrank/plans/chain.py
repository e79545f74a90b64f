"""The chain-graph ranking and generator jobs on synthetic chain graphs.

``chain_rank`` ranks k chains of k pages by the one-chain shortcut: all
chains are alike, so one chain (k rows) is iterated with N = k^2 and its
dangling mass counted k times, then its ranks are copied to every chain.
``chain_graph_rank`` ranks the whole generated graph without the shortcut.

Run folders follow the run-folder layout: ``<out>/Iteration<T>/part-*`` with
``(id,rank)`` lines and ``<out>/Iteration<T>/Dummy`` with ``(0,D_T)``. A run
refuses to start when its folder is already listed in a file catalogue (such
as ``rank_dumps``) or exists on storage, and then writes nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.generate import ROWS_PER_PARTITION, chain_graph, replicate, single_chain
from linkrank.operators.rank import run_rank
from linkrank.sources import fs, tables
from linkrank.sources.text_io import write_dangling_mass, write_edges, write_ranks

RANK_RUN_ROOT = "/data/rankruns"
LINK_DUMP_ROOT = "/data/linkdumps"
SINK = 0


def _check(k: int, iterations: int) -> None:
    if int(k) < 1:
        raise ValueError("k must be >= 1")
    if int(iterations) < 0:
        raise ValueError("iterations must be >= 0")


def refuse_if_listed(listing: DataFrame | None, prefix: str) -> None:
    """Fail when a catalogued file lies under ``prefix`` (a folder name)."""
    if listing is None:
        return
    prefix = prefix.rstrip("/") + "/"
    hit = listing.where(F.col("path").startswith(prefix)).limit(1).count()
    if hit:
        raise FileExistsError(f"output already present under {prefix}")


def chain_rank(spark: SparkSession, k: int, iterations: int = 10, strategy: str = "shuffle"):
    """(ranks of all k^2 pages, D_T) by the one-chain shortcut."""
    _check(k, iterations)
    chain = single_chain(spark, k, SINK)
    result = run_rank(
        spark, chain, iterations=iterations, copies=k, sink_id=SINK, strategy=strategy, job=f"chain_{strategy}"
    )
    parts = max(1, math.ceil(k * k / ROWS_PER_PARTITION))
    ranks = replicate(result.ranks, ["id"], copies=k, stride=k, partitions=parts)
    trace = result.trace.collect()
    d_last = trace[-1]["dangling_mass"] if trace else 0.0
    return ranks, d_last


def write_rank_run(spark: SparkSession, ranks: DataFrame, d_last: float, out: str, iterations: int) -> None:
    """Write a run folder: rank lines first, then the dangling-mass file inside it."""
    folder = fs.join(out, f"Iteration{iterations}")
    if fs.exists(spark, folder):
        raise FileExistsError(f"output path already exists: {folder}")
    write_ranks(ranks, folder)
    write_dangling_mass(spark, d_last, fs.join(folder, "Dummy"))


def run_chain_rank(
    spark: SparkSession,
    k: int,
    iterations: int,
    out: str,
    listing: DataFrame | None = None,
    logical_out: str | None = None,
    strategy: str = "shuffle",
) -> DataFrame:
    """The chain ranking job: rank k chains, write the run folder, return (id, rank).

    ``listing`` is a catalogue of existing files (path column); the run fails,
    writing nothing, when it lists a file under ``<logical_out>/Iteration<T>/``.
    """
    _check(k, iterations)
    refuse_if_listed(listing, fs.join(logical_out or out, f"Iteration{iterations}"))
    ranks, d_last = chain_rank(spark, k, iterations, strategy)
    write_rank_run(spark, ranks, d_last, out, iterations)
    return ranks


def _default_out(spark: SparkSession, name: str) -> tuple[str, str]:
    logical = fs.join(RANK_RUN_ROOT, name)
    physical = fs.join(fs.fresh_folder(spark, "rankruns"), name)
    return logical, physical


def chain_rank_run(spark: SparkSession, base_dir: str, k: int = 100, iterations: int = 10) -> DataFrame:
    """The local workload: k = 100, ten rounds, shuffle plan."""
    logical, physical = _default_out(spark, f"chain-k{k}-t{iterations}")
    return run_chain_rank(spark, k, iterations, physical, tables.rank_dumps(spark, base_dir, ("path",)), logical)


def chain_rank_broadcast_run(spark: SparkSession, base_dir: str, k: int = 100, iterations: int = 10) -> DataFrame:
    """The second version of the job: the chain's links broadcast to every task."""
    logical, physical = _default_out(spark, f"chain-broadcast-k{k}-t{iterations}")
    return run_chain_rank(
        spark, k, iterations, physical, tables.rank_dumps(spark, base_dir, ("path",)), logical, strategy="broadcast"
    )


def run_chain_graph_write(spark: SparkSession, k: int, out: str, listing: DataFrame | None = None, logical_out: str | None = None) -> DataFrame:
    """Write all k(k-1) chain links as ``src,dst`` lines; return them."""
    if int(k) < 1:
        raise ValueError("k must be >= 1")
    refuse_if_listed(listing, logical_out or out)
    edges = chain_graph(spark, k)
    write_edges(edges, out)
    return edges


def chain_graph_write(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The chain generator for k = 100, written under a fresh folder."""
    name = f"chain-k{k}"
    logical = fs.join(LINK_DUMP_ROOT, name)
    physical = fs.join(fs.fresh_folder(spark, "linkdumps"), name)
    return run_chain_graph_write(spark, k, physical, tables.link_dumps(spark, base_dir, ("path",)), logical)


def run_chain_graph_rank(
    spark: SparkSession, k: int, iterations: int, out: str, listing: DataFrame | None = None, logical_out: str | None = None
) -> DataFrame:
    """PageRank of the whole chain graph (pages 1..k^2 passed explicitly)."""
    _check(k, iterations)
    refuse_if_listed(listing, fs.join(logical_out or out, f"Iteration{iterations}"))
    edges = chain_graph(spark, k)
    pages = spark.range(1, k * k + 1, numPartitions=max(1, math.ceil(k * k / ROWS_PER_PARTITION)))
    result = run_rank(spark, edges, pages, iterations=iterations, job="chain_graph_rank")
    trace = result.trace.collect()
    d_last = trace[-1]["dangling_mass"] if trace else 0.0
    write_rank_run(spark, result.ranks, d_last, out, iterations)
    return result.ranks


def chain_graph_rank(spark: SparkSession, base_dir: str, k: int = 1000, iterations: int = 10) -> DataFrame:
    """The throughput workload: one million pages, no shortcut."""
    logical, physical = _default_out(spark, f"chain-graph-k{k}-t{iterations}")
    return run_chain_graph_rank(spark, k, iterations, physical, tables.rank_dumps(spark, base_dir, ("path",)), logical)
