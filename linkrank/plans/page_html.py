"""Ranking of web pages from their raw HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import run_rank
from linkrank.operators.rounds import stored
from linkrank.sources.html import html_links
from linkrank.sources.tables import read_table

JOB = "linkrank-html"


def rank_html(spark: SparkSession, pages: DataFrame, iterations: int = 10) -> DataFrame:
    """url, in_links and rank of every page of ``pages`` (url, html) and every page they link to.

    URLs are numbered first, so the rounds shuffle numbers instead of long strings.
    """
    found = stored(html_links(pages), JOB)
    links = found.select("source", F.explode("targets").alias("target")).distinct()
    urls = found.select(F.col("source").alias("url")).unionByName(links.select(F.col("target").alias("url"))).distinct()
    urls = stored(urls.select(F.monotonically_increasing_id().alias("id"), "url"), JOB)
    edges = links.join(urls.select(F.col("id").alias("src"), F.col("url").alias("source")), "source")
    edges = edges.join(urls.select(F.col("id").alias("dst"), F.col("url").alias("target")), "target")
    edges = stored(edges.select("src", "dst"), JOB)
    ranks = run_rank(spark, edges, urls.select("id"), iterations=iterations, job="html_rank").ranks
    into = edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_links"))
    rows = urls.join(ranks, "id").join(into, "id", "left")
    return rows.select("url", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"), "rank")


def html_link_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of the pages in the table ``pages``, from the links in their HTML."""
    return rank_html(spark, read_table(spark, base_dir, "pages", ("url", "html")))
