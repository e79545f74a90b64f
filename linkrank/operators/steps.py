"""The steps of one PageRank round as separate DataFrame operators.

``run_rank`` fuses these steps into its restartable loop; here each is on
its own, for building custom iterations or inspecting one step. Edges are
(src, dst) rows, a multiset; ranks are (id, rank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TELEPORT = 0.15


def vertices(edges: DataFrame, sink_id=None, pages: DataFrame | None = None) -> DataFrame:
    """id of every page: edge endpoints and explicit pages, never ``sink_id``."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    if pages is not None:
        ids = ids.unionByName(pages.select("id"))
    ids = ids.where(F.col("id").isNotNull())
    if sink_id is not None:
        ids = ids.where(F.col("id") != F.lit(sink_id))
    return ids.distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """src, out_degree: rows per source, repeated pairs and self-loops included."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def with_out_degree(edges: DataFrame) -> DataFrame:
    """Edges carrying their source's out-degree."""
    return edges.join(out_degrees(edges), "src")


def initial_ranks(pages: DataFrame, n: int | None = None) -> DataFrame:
    """id, rank = 1/N for every page."""
    count = n if n is not None else pages.count()
    return pages.select("id", F.lit(1.0 / count).alias("rank"))


def carried_ranks(pages: DataFrame, saved: DataFrame) -> DataFrame:
    """id, rank of every page to go on from saved ranks (id, rank).

    New pages start at 0, pages that are gone drop out, and the rest is scaled to
    sum 1; if nothing is left, all pages start alike.
    """
    kept = pages.select("id").join(saved, "id", "left").select("id", F.coalesce("rank", F.lit(0.0)).alias("rank"))
    stats = kept.agg(F.sum("rank").alias("total"), F.count(F.lit(1)).alias("n"))
    rank = F.when(F.col("total") > 0, F.col("rank") / F.col("total")).otherwise(F.lit(1.0) / F.col("n"))
    return kept.crossJoin(F.broadcast(stats)).select("id", rank.alias("rank"))


def contributions(edges: DataFrame, ranks: DataFrame, strategy: str = "shuffle") -> DataFrame:
    """dst, share = rank(src) / out_degree(src) for every edge row.

    ``edges`` must carry ``out_degree`` (see ``with_out_degree``). The
    broadcast strategy ships the edges to every task; use it only for edge
    tables known to be small.
    """
    side = F.broadcast(edges) if strategy == "broadcast" else edges
    joined = ranks.join(side, ranks["id"] == side["src"])
    return joined.select("dst", (F.col("rank") / F.col("out_degree")).alias("share"))


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """id, mass: shares summed per target (partial sums before the shuffle)."""
    return contribs.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("mass"))


def dangling_mass(edges: DataFrame, ranks: DataFrame, sink_id=None) -> float:
    """Rank held by pages without out-edges, plus what edges into ``sink_id`` carry."""
    dead = ranks.join(edges.select(F.col("src").alias("id")).distinct(), "id", "left_anti").agg(F.sum("rank")).first()[0]
    total = float(dead or 0.0)
    if sink_id is not None:
        to_sink = contributions(with_out_degree(edges), ranks).where(F.col("dst") == F.lit(sink_id))
        total += float(to_sink.agg(F.sum("share")).first()[0] or 0.0)
    return total


def attach_mass(pages: DataFrame, mass: DataFrame) -> DataFrame:
    """id, mass for every page; pages that received nothing get 0.0 and non-pages drop out."""
    return pages.select("id").join(mass, "id", "left").select("id", F.coalesce("mass", F.lit(0.0)).alias("mass"))


def update_ranks(incoming: DataFrame, dangling: float, n: int, teleport: float = TELEPORT) -> DataFrame:
    """id, rank = (1 - a) * (mass + D/N) + a/N."""
    a = float(teleport)
    return incoming.select(
        "id", (F.lit(1.0 - a) * (F.col("mass") + F.lit(dangling / n)) + F.lit(a / n)).alias("rank")
    )


def one_round(edges: DataFrame, pages: DataFrame, ranks: DataFrame, n: int, sink_id=None, strategy: str = "shuffle") -> DataFrame:
    """One round composed from the steps above."""
    weighted = with_out_degree(edges)
    real = weighted if sink_id is None else weighted.where(F.col("dst") != F.lit(sink_id))
    mass = sum_contributions(contributions(real, ranks, strategy))
    d = dangling_mass(edges, ranks, sink_id)
    return update_ranks(attach_mass(pages, mass), d, n)
