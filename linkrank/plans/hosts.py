"""Host-level views: catalogue checks, rank per host, the host graph and its rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import normalize_host, url_host
from linkrank.operators.rank import run_rank
from linkrank.plans.crawl_graph import live_edges
from linkrank.plans.crawl_rank import link_rank
from linkrank.sources import fs, tables

ITERATIONS = 10


def page_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """page_id, host (normalised) of every catalogue page."""
    pages = tables.web_pages(spark, base_dir, ("page_id", "host"))
    return pages.select("page_id", normalize_host(F.col("host")).alias("host"))


def shared_urls(pages: DataFrame) -> DataFrame:
    """url, canonical_id for every url held by two or more page ids."""
    return (
        pages.groupBy("url")
        .agg(F.countDistinct("page_id").alias("n"), F.min("page_id").alias("canonical_id"))
        .where(F.col("n") > 1)
        .select("url", "canonical_id")
    )


def url_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages sharing an exact url with another page id, mapped to the smallest id."""
    pages = tables.web_pages(spark, base_dir, ("page_id", "url"))
    return pages.join(shared_urls(pages), "url").select("page_id", "canonical_id")


def catalog_problems(pages: DataFrame) -> DataFrame:
    """Every catalogue row with the array of reasons that apply to it."""
    shared = shared_urls(pages.select("page_id", "url")).select("url", F.lit(True).alias("_shared"))
    flagged = pages.join(shared, "url", "left")
    norm = normalize_host(F.col("host"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("host") != norm, F.lit("host_not_normalized")),
            F.when(norm != url_host(F.col("url")), F.lit("host_mismatch")),
            F.when(F.col("_shared").isNotNull(), F.lit("shared_url")),
            F.when(F.col("http_status").isNull(), F.lit("never_fetched")),
        )
    )
    with_reasons = flagged.withColumn("reasons", reasons).drop("_shared")
    return with_reasons.withColumn(
        "reasons", F.when(F.size("reasons") == 0, F.array(F.lit("ok"))).otherwise(F.col("reasons"))
    )


def page_catalog_validation(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the flagged catalogue rows with their reasons and count pages per reason."""
    out = out or fs.fresh_folder(spark, "page_catalog_validation")
    checked = catalog_problems(tables.web_pages(spark, base_dir))
    checked.where(~F.array_contains("reasons", "ok")).write.mode("errorifexists").parquet(out)
    counts = checked.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("pages")
    )
    return counts


def rank_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total rank and page count per normalised host; uncatalogued pages under null."""
    ranks = link_rank(spark, base_dir)
    with_host = ranks.join(page_hosts(spark, base_dir), "page_id", "left")
    return with_host.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum"))


def host_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """src_host, dst_host of every live edge with both ends catalogued.

    Two joins with the host table; a hot target page is split across tasks
    by adaptive skew-join handling rather than landing in one task.
    """
    hosts = page_hosts(spark, base_dir)
    live = live_edges(spark, base_dir).select("src", "dst")
    by_src = live.join(hosts.select(F.col("page_id").alias("src"), F.col("host").alias("src_host")), "src")
    return by_src.join(hosts.select(F.col("page_id").alias("dst"), F.col("host").alias("dst_host")), "dst").select(
        "src_host", "dst_host"
    )


def host_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of live page links per (src_host, dst_host)."""
    return host_edges(spark, base_dir).groupBy("src_host", "dst_host").agg(F.count(F.lit(1)).alias("links"))


def host_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of hosts: one unweighted edge per linked host pair, ten rounds."""
    pairs = (
        host_edges(spark, base_dir)
        .where(F.col("src_host") != F.col("dst_host"))
        .groupBy(F.col("src_host").alias("src"), F.col("dst_host").alias("dst"))
        .agg(F.lit(1).alias("_one"))
        .select("src", "dst")
    )
    hosts = page_hosts(spark, base_dir).select(F.col("host").alias("id")).where(F.col("id").isNotNull())
    result = run_rank(spark, pairs, hosts, iterations=ITERATIONS, job="host_rank")
    return result.ranks.select(F.col("id").alias("host"), "rank")
