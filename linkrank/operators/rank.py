"""The PageRank round, as a restartable DataFrame loop.

One round, for every page v (optionally per group, such as a topic or a
snapshot)::

    m(v)  = sum over edges u->v of r(u) * share(u->v)       share = rows / outdeg(u)
    D     = copies * sum over pages u of r(u) * leak(u)     leak = 1 for dead ends
    r'(v) = (1 - a) * m(v) + ((1 - a) * D + a) * p(v)

``p`` is the teleport vector: 1/N for plain PageRank, or a seed distribution
for topic-sensitive and trust ranking. ``leak(u)`` is the part of u's rank
that no page receives: all of it for a page without out-edges, and the share
of edges into ``sink_id`` (a non-page target) otherwise.

With uniform teleports, rounds run on blocks of pages (``rank_blocks``).

Plan per round (with a teleport vector)
  * The weighted edge table is computed once, written, read back, hash
    partitioned and sorted on (src, salt) and cached, so that no round
    shuffles or sorts it again.
  * Only the rank vector (one row per page) is shuffled to meet it. A page
    whose out-degree exceeds ``salt_cap`` has its edges spread over several
    salt values and its rank row copied once per salt, so one hub never
    lands whole in one task.
  * Contributions are summed per target with partial aggregation first; a
    target receiving a huge share of all links costs one row per partition.
  * The new vector is written as the round's table; reading it back cuts
    the lineage and makes the job restartable.
The broadcast strategy ships the edge table to every task instead, after
checking its size, and falls back to the other plans when it is too large.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank_blocks import block_rounds
from linkrank.operators.rounds import RoundStore, in_place
from linkrank.sources import fs

log = logging.getLogger(__name__)

TELEPORT = 0.15
SALT_CAP = 1 << 22
BROADCAST_MAX_BYTES = 256 << 20
EDGE_ROW_BYTES = 48


@dataclass
class RankResult:
    ranks: DataFrame
    rounds: int
    store: RoundStore
    first: DataFrame
    copies: int
    grouped: bool
    dangling: list | None = None

    @property
    def trace(self) -> DataFrame | None:
        """iteration and dangling_mass of every round, from the stored rounds; None for ranks by group."""
        if self.dangling is not None and not self.grouped:
            return self.store.spark.createDataFrame(list(enumerate(self.dangling, 1)), "iteration INT, dangling_mass DOUBLE")
        return None if self.grouped else _trace(self.store, self.first, self.rounds, self.copies)


def _ids(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("id"))


def _links(edges: DataFrame, eg: list, sink_id) -> DataFrame:
    """Edges with known ends that don't leave the sink; _sink marks those into it."""
    e = edges.select(*eg, "src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if sink_id is None:
        return e.withColumn("_sink", F.lit(False))
    return e.where(F.col("src") != F.lit(sink_id)).withColumn("_sink", F.col("dst") == F.lit(sink_id))


def _page_table(e: DataFrame, pages: DataFrame | None, eg: list, sink_id, salt_cap: int) -> DataFrame:
    """leak, nsalt and outdeg of every page: endpoints plus explicit pages, never the sink."""
    out = e.groupBy(*eg, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdeg"), F.count_if("_sink").alias("sinkdeg"))
    ends = e.where(~F.col("_sink")).select(*eg, F.col("dst").alias("id")).unionByName(e.select(*eg, F.col("src").alias("id")))
    if pages is not None:
        ends = ends.unionByName(pages.select(*eg, "id").where(F.col("id").isNotNull()))
    if sink_id is not None:
        ends = ends.where(F.col("id") != F.lit(sink_id))
    leak = F.when(F.col("outdeg").isNull(), F.lit(1.0)).otherwise(F.col("sinkdeg") / F.col("outdeg"))
    nsalt = F.greatest(F.lit(1), F.coalesce(F.ceil((F.col("outdeg") - F.col("sinkdeg")) / F.lit(salt_cap)), F.lit(0)))
    return ends.distinct().join(out, [*eg, "id"], "left").select(*eg, "id", leak.alias("leak"), nsalt.cast("int").alias("nsalt"), "outdeg")


def _weighted(e: DataFrame, deg: DataFrame, eg: list) -> DataFrame:
    """src, salt, dst and w (share of the source's rank) of every distinct edge between pages."""
    real = e.where(~F.col("_sink")).groupBy(*eg, "src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    salt = F.when(F.col("nsalt") > 1, F.pmod(F.xxhash64("dst"), F.col("nsalt"))).otherwise(F.lit(0)).cast("int")
    of_source = deg.select(*eg, F.col("id").alias("src"), "outdeg", "nsalt")
    return real.join(of_source, [*eg, "src"]).select(*eg, "src", salt.alias("salt"), "dst", (F.col("rows") / F.col("outdeg")).alias("w"))


def run_rank(
    spark: SparkSession,
    edges: DataFrame,
    pages: DataFrame | None = None,
    *,
    iterations: int = 10,
    teleport: float = TELEPORT,
    groups=(),
    personalization: DataFrame | None = None,
    start: DataFrame | None = None,
    copies: int = 1,
    sink_id: int | None = None,
    strategy: str = "shuffle",
    salt_cap: int = SALT_CAP,
    tolerance: float | None = None,
    job: str = "rank",
    state_dir: str | None = None,
    run_key: str | None = None,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
) -> RankResult:
    """Run PageRank rounds; see the module docstring for the rule and the plan.

    edges: (groups present in it..., src, dst), a multiset; each row is one share.
    pages: optional (groups..., id) extra pages, e.g. a catalogue; every edge
        endpoint other than ``sink_id`` is a page anyway.
    personalization: (groups..., id, p) teleport weights summing to 1 per
        group; when given, only pages with a positive rank are kept.
    start: (groups..., id, rank) start vector; defaults to the teleport vector.
    copies: the graph stands for ``copies`` identical disjoint copies (N and D
        scale by it); used by the one-chain shortcut.
    tolerance: when set, stop once the L1 change of a round is below it;
        ``iterations`` is then the round limit.
    broadcast_max_bytes: the broadcast strategy uses the shuffle plan for edge
        tables above this size; the ranks are the same.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    if strategy not in ("shuffle", "broadcast"):
        raise ValueError("strategy must be 'shuffle' or 'broadcast'")
    groups = list(groups)
    edge_groups = [g for g in groups if g in edges.columns]
    if personalization is None and edge_groups != groups:
        raise ValueError("uniform teleport needs every group column on the edges")
    a = float(teleport)
    if run_key is None:
        parts = ["gains", job, iterations, a, groups, copies, sink_id, strategy, salt_cap, tolerance, fs.frame_fingerprint(edges)]
        for extra in (pages, personalization, start):
            parts.append(None if extra is None else fs.frame_fingerprint(extra))
        run_key = fs.fingerprint(*parts)
    store = RoundStore(spark, run_key, state_dir)
    parts_n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    # The input edges (often an aggregation over a large log) are computed
    # once and read back; the page and edge tables both derive from them.
    src_edges = store.save_or_load("input", lambda: edges.select(*edge_groups, "src", "dst"))
    links = _links(src_edges, edge_groups, sink_id)
    deg = store.save_or_load("pages", lambda: _page_table(links, pages, edge_groups, sink_id, salt_cap))

    use_broadcast = False
    if strategy == "broadcast":
        weighted = store.save_or_load("edges", lambda: _weighted(links, deg, edge_groups))
        size = weighted.count() * EDGE_ROW_BYTES
        limit = broadcast_max_bytes
        use_broadcast = size <= limit
        if not use_broadcast:
            log.warning("edge table of about %d bytes exceeds %d; using the shuffle plan", size, limit)
            store = RoundStore(spark, f"{run_key}-shuffle", state_dir)
    if personalization is None and not use_broadcast:
        ranks, t, dangling = block_rounds(
            store, links.where(~F.col("_sink")).drop("_sink"), deg, groups, start,
            iterations=iterations, teleport=a, copies=copies, cap=salt_cap, tolerance=tolerance,
        )
        return RankResult(ranks, t, store, ranks, copies, bool(groups), dangling)
    weighted = store.save_or_load("edges", lambda: _weighted(links, deg, edge_groups))

    # Teleport vector T(groups..., id, p, leak, nsalt).
    if personalization is None:
        counts = deg.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
        if groups:
            tele = deg.join(F.broadcast(counts), groups).withColumn("p", F.lit(1.0) / (F.col("n") * F.lit(copies))).drop("n")
        else:
            tele = deg.crossJoin(F.broadcast(counts)).withColumn("p", F.lit(1.0) / (F.col("n") * F.lit(copies))).drop("n")
    else:
        pv = personalization.select(*groups, "id", "p").where(F.col("p") > 0)
        tele = pv.join(deg, [*edge_groups, "id"], "left").select(
            *groups, "id", "p", F.coalesce("leak", F.lit(1.0)).alias("leak"), F.coalesce("nsalt", F.lit(1)).alias("nsalt")
        )
    tele = in_place(tele.select(*groups, "id", "p", "leak", "nsalt"), parts_n, [*groups, "id"])

    if use_broadcast:
        e_side = F.broadcast(weighted)
        join_keys = [*edge_groups, "src"]
    else:
        join_keys = [*edge_groups, "src", "salt"]
        e_side = in_place(weighted, parts_n, join_keys)

    # Round 0.
    if start is None:
        state0 = tele.select(*groups, "id", F.col("p").alias("rank"), "leak", "nsalt")
    else:
        s = start.select(*groups, "id", "rank")
        state0 = tele.join(s, [*groups, "id"], "left").select(
            *groups, "id", F.coalesce("rank", F.lit(0.0)).alias("rank"), "leak", "nsalt"
        )

    done = min(store.last_round(), iterations)
    converged = False
    if done > 0:
        state = store.load(f"round-{done:05d}")
        last = store.finished(f"round-{done:05d}")
        if tolerance is not None and last.get("change") is not None and last["change"] < tolerance:
            converged = True
    else:
        state = state0

    t = done
    while t < iterations and not converged:
        t += 1
        # D is a one-row aggregate of the previous ranks (per group when
        # grouped), joined into the same plan instead of a separate job.
        dmass = state.groupBy(*groups).agg((F.coalesce(F.sum(F.col("rank") * F.col("leak")), F.lit(0.0)) * F.lit(copies)).alias("D"))
        src_side = state.where(F.col("leak") < 1.0).select(*groups, F.col("id").alias("src"), "rank", "nsalt")
        if not use_broadcast:
            src_side = src_side.select(
                *groups, "src", "rank",
                F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt"),
            )
        contrib = src_side.join(e_side, join_keys).select(
            *groups, F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("share")
        )
        mass = contrib.groupBy(*groups, "id").agg(F.sum("share").alias("m"))
        if personalization is None:
            joined = tele.join(mass, [*groups, "id"], "left")  # every target is a page with teleport weight
        else:
            reached = deg.select(*edge_groups, "id", F.col("leak").alias("m_leak"), F.col("nsalt").alias("m_nsalt"))
            joined = tele.join(mass.join(reached, [*edge_groups, "id"], "left"), [*groups, "id"], "full")
            joined = joined.withColumns({c: F.coalesce(c, f"m_{c}") for c in ("leak", "nsalt")})
        if groups:
            # One row for each group: a shuffle by group would put all pages in a few tasks.
            joined = joined.join(F.broadcast(dmass), groups, "left").withColumn("D", F.coalesce("D", F.lit(0.0)))
        else:
            joined = joined.crossJoin(F.broadcast(dmass))
        new = joined.select(
            *groups,
            "id",
            (
                F.lit(1.0 - a) * F.coalesce("m", F.lit(0.0))
                + (F.lit(1.0 - a) * F.col("D") + F.lit(a)) * F.coalesce("p", F.lit(0.0))
            ).alias("rank"),
            "leak",
            "nsalt",
        )
        if tolerance is not None:
            saved = store.save(f"round-{t:05d}-data", new)
            change = (
                saved.alias("n")
                .join(state.alias("o"), [*groups, "id"], "full")
                .agg(F.sum(F.abs(F.coalesce(F.col("n.rank"), F.lit(0.0)) - F.coalesce(F.col("o.rank"), F.lit(0.0)))))
                .first()[0]
            )
            store.note(f"round-{t:05d}", f"round-{t:05d}-data", {"change": float(change or 0.0)})
            state = saved
            converged = (change or 0.0) < tolerance
        else:
            state = store.save(f"round-{t:05d}", new)

    if not use_broadcast:
        e_side.unpersist()
    tele.unpersist()
    ranks = state.select(*groups, "id", "rank")
    return RankResult(ranks, t, store, state0, copies, bool(groups))


def _trace(store: RoundStore, state0: DataFrame, rounds: int, copies: int) -> DataFrame:
    """iteration t, dangling mass D_t: the leaked rank of round t-1, read from stored rounds."""
    parts = []
    for t in range(1, rounds + 1):
        prev = state0 if t == 1 else store.load(f"round-{t - 1:05d}")
        parts.append(
            prev.agg((F.coalesce(F.sum(F.col("rank") * F.col("leak")), F.lit(0.0)) * F.lit(copies)).alias("dangling_mass"))
            .select(F.lit(t).cast("int").alias("iteration"), "dangling_mass")
        )
    if not parts:
        return store.spark.createDataFrame([], "iteration INT, dangling_mass DOUBLE")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rank_one_round(spark: SparkSession, edges: DataFrame, pages: DataFrame | None = None, teleport: float = TELEPORT):
    """One round from uniform ranks, kept in one plan: id, incoming_mass, rank.

    Used for inspection of the first step; no state is written.
    """
    links = _links(edges, [], None)
    deg = _page_table(links, pages, [], None, SALT_CAP)
    w = _weighted(links, deg, [])
    n = deg.count()
    if n == 0:
        return spark.createDataFrame([], "id BIGINT, incoming_mass DOUBLE, rank DOUBLE")
    d_value = deg.agg(F.sum("leak")).first()[0] / n
    contrib = w.select(F.col("dst").alias("id"), (F.col("w") / F.lit(n)).alias("share"))
    mass = contrib.groupBy("id").agg(F.sum("share").alias("incoming_mass"))
    a = float(teleport)
    out = deg.select("id").join(mass, "id", "left").select(
        "id",
        F.coalesce("incoming_mass", F.lit(0.0)).alias("incoming_mass"),
    )
    return out.withColumn(
        "rank", F.lit(1.0 - a) * (F.col("incoming_mass") + F.lit(d_value / n)) + F.lit(a / n)
    )
