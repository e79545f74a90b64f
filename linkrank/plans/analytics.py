"""Graph analytics on the live crawl graph beyond plain PageRank.

Topic-sensitive and trust ranking reuse the rank loop with a seed teleport
vector. HITS and hop distance are their own restartable loops: every round is
written under the checkpoint folder and read back, which keeps each round's plan
short and lets a stopped job go on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import links as L
from linkrank.operators.components import component_ids
from linkrank.operators.rank import in_place, run_rank
from linkrank.operators.rounds import RoundStore
from linkrank.plans.crawl_graph import catalog_ids, live_edges
from linkrank.sources import fs, tables

ITERATIONS = 10
HITS_ROUNDS = 20
PORTAL_URL = "https://portal.example/"


def personalized_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, PageRank whose teleport and dangling mass go to the topic's seeds.

    All topics run in one loop keyed by topic; only pages with a positive
    rank (those within reach of a seed) are carried.
    """
    seeds = (
        tables.seed_pages(spark, base_dir)
        .where(F.col("weight") > 0)
        .dropDuplicates(["page_id", "topic", "weight"])
        .groupBy("topic", F.col("page_id").alias("id"))
        .agg(F.sum("weight").alias("w"))
    )
    totals = seeds.groupBy("topic").agg(F.sum("w").alias("total"))
    p = seeds.join(totals, "topic").select("topic", "id", (F.col("w") / F.col("total")).alias("p"))
    edges = live_edges(spark, base_dir).select("src", "dst")
    result = run_rank(
        spark, edges, catalog_ids(spark, base_dir), iterations=ITERATIONS, groups=["topic"], personalization=p,
        job="topic_rank",
    )
    return result.ranks.where(F.col("rank") > 0).select("topic", F.col("id").alias("page_id"), "rank")


def trust_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank teleporting only to pages currently judged not spam."""
    verdicts = L.current_verdicts(tables.spam_labels(spark, base_dir, ("page_id", "is_spam", "labeled_at")))
    trusted = verdicts.where(~F.col("is_spam")).select(F.col("page_id").alias("id"))
    count = trusted.agg(F.count(F.lit(1)).alias("n"))
    p = trusted.crossJoin(F.broadcast(count)).select("id", (F.lit(1.0) / F.col("n")).alias("p"))
    edges = live_edges(spark, base_dir).select("src", "dst")
    result = run_rank(
        spark, edges, catalog_ids(spark, base_dir), iterations=ITERATIONS, personalization=p, job="trust_rank"
    )
    return result.ranks.where(F.col("rank") > 0).select(F.col("id").alias("page_id"), F.col("rank").alias("trust"))


def _pages(spark: SparkSession, base_dir: str, edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .unionByName(catalog_ids(spark, base_dir))
        .groupBy("id")
        .agg(F.lit(1).alias("_one"))
        .select("id")
    )


def hits(spark: SparkSession, edges: DataFrame, pages: DataFrame, rounds: int = HITS_ROUNDS, state_dir=None) -> DataFrame:
    """Hub and authority scores after ``rounds`` rounds, both L2-normalised.

    Each round: a(v) = sum of h(u) over u->v; h(u) = sum of a(v) over u->v;
    then each vector is divided by its norm (a zero vector stays zero). The edges
    are cached twice, in the order of each end, so that rounds shuffle only scores.
    """
    key = fs.fingerprint("hits", rounds, fs.frame_fingerprint(edges), fs.frame_fingerprint(pages))
    store = RoundStore(spark, key, state_dir)
    e = store.save_or_load("edges", lambda: edges.select("src", "dst").distinct())
    v = store.save_or_load("pages", lambda: pages.select("id").distinct())

    def scaled(scores: DataFrame, name: str) -> DataFrame:
        """The scores divided by their norm, a one-row aggregate."""
        norm = math.sqrt(scores.agg(F.sum(F.col("score") * F.col("score"))).first()[0] or 0.0)
        return scores.select("id", (F.col("score") / F.lit(norm or 1.0)).alias(name))

    done = min(store.last_round(), rounds)
    ones = v.select("id", F.lit(1.0).alias("score"))
    hubs, authorities = (store.load(f"{x}-{done:05d}") if done else ones for x in ("hubs", "authorities"))
    hub = scaled(hubs, "hub") if done else ones.withColumnRenamed("score", "hub")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    from_src, from_dst = in_place(e, parts, ["src"]), in_place(e, parts, ["dst"])
    for t in range(done + 1, rounds + 1):
        into = from_src.join(hub.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.sum("hub").alias("score"))
        authorities = store.save(f"authorities-{t:05d}", into)
        out = from_dst.join(authorities.withColumnRenamed("id", "dst"), "dst").groupBy(F.col("src").alias("id")).agg(F.sum("score").alias("score"))
        hub = scaled(store.save(f"hubs-{t:05d}", out), "hub")
        store.note(f"round-{t:05d}", f"hubs-{t:05d}", {})
    from_src.unpersist()
    from_dst.unpersist()
    found = v.join(hub, "id", "left").join(scaled(authorities, "authority"), "id", "left")
    return found.fillna(0.0, ["hub", "authority"]).select("id", "hub", "authority")


def hits_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = live_edges(spark, base_dir).select("src", "dst")
    return hits(spark, edges, _pages(spark, base_dir, edges)).withColumnRenamed("id", "page_id")


def connected_components(spark: SparkSession, edges: DataFrame, pages: DataFrame, state_dir=None) -> DataFrame:
    """id, component (least id of its weak component) of every page."""
    key = fs.fingerprint("components", fs.frame_fingerprint(edges), fs.frame_fingerprint(pages))
    store = RoundStore(spark, key, state_dir)
    v = store.save_or_load("pages", lambda: pages.select("id").distinct())
    label = store.save_or_load("components", lambda: component_ids(edges.select("src", "dst")))
    return v.join(label, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def weak_components(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = live_edges(spark, base_dir).select("src", "dst")
    out = connected_components(spark, edges, _pages(spark, base_dir, edges))
    return out.select(F.col("id").alias("page_id"), "component")


def bfs_hops(spark: SparkSession, edges: DataFrame, starts: DataFrame, state_dir=None) -> DataFrame:
    """id, hops: least number of edges from any start page, following direction.

    Frontier expansion: each round joins only the newest frontier with the
    edges and removes pages already reached, so every edge is followed once.
    """
    key = fs.fingerprint("bfs", fs.frame_fingerprint(edges), fs.frame_fingerprint(starts))
    store = RoundStore(spark, key, state_dir)
    e = store.save_or_load("edges", lambda: edges.select("src", "dst").distinct())
    done = store.last_round()
    if done:
        frontier_size = store.finished(f"round-{done:05d}")["frontier"]
    else:
        first = store.save("round-00000-data", starts.select("id").distinct().select("id", F.lit(0).alias("hops")))
        frontier_size = first.count()
        store.note("round-00000", "round-00000-data", {"frontier": frontier_size})
    t = done
    while frontier_size > 0:
        t += 1
        reached_paths = [store.finished(f"round-{i:05d}")["path"] for i in range(t)]
        reached = spark.read.parquet(*reached_paths)
        frontier = reached.where(F.col("hops") == t - 1)
        nxt = (
            frontier.select(F.col("id").alias("src"))
            .join(e, "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(reached.select("id"), "id", "left_anti")
            .select("id", F.lit(t).alias("hops"))
        )
        saved = store.save(f"round-{t:05d}-data", nxt)
        frontier_size = saved.count()
        store.note(f"round-{t:05d}", f"round-{t:05d}-data", {"frontier": frontier_size})
    paths = [store.finished(f"round-{i:05d}")["path"] for i in range(t + 1)]
    return spark.read.parquet(*paths).select("id", F.col("hops").cast("int"))


def hop_distance(spark: SparkSession, base_dir: str, start_url: str = PORTAL_URL) -> DataFrame:
    """Hops from the portal home page(s) along live links."""
    pages = tables.web_pages(spark, base_dir, ("page_id", "url"))
    starts = pages.where(F.col("url") == F.lit(start_url)).select(F.col("page_id").alias("id"))
    edges = live_edges(spark, base_dir).select("src", "dst")
    return bfs_hops(spark, edges, starts).select(F.col("id").alias("page_id"), "hops")
