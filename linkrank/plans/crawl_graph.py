"""Jobs that describe the crawl graph: live edges, pages, degrees and shapes.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import links as L
from linkrank.sources import tables

LINK_DECISION_COLUMNS = ("src", "dst", "op", "fetched_at")


def live_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """src, dst, last_seen of every live pair, from the whole link log."""
    return L.current_links(tables.web_links(spark, base_dir, LINK_DECISION_COLUMNS))


def catalog_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.web_pages(spark, base_dir, ("page_id",)).select(F.col("page_id").alias("id"))


def current_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live edge set: each pair whose latest observation adds it."""
    return live_edges(spark, base_dir)


def page_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue pages plus live-edge endpoints, with live in- and out-degree."""
    live = live_edges(spark, base_dir).select("src", "dst")
    catalog = tables.web_pages(spark, base_dir, ("page_id",))
    return L.page_degrees(live, catalog)


def graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row describing the live crawl graph."""
    live = live_edges(spark, base_dir).select("src", "dst")
    catalog = tables.web_pages(spark, base_dir, ("page_id",))
    pages = L.page_degrees(live, catalog)
    shape = pages.agg(
        F.sum("out_degree").cast("bigint").alias("live_edges"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.col("in_catalog").cast("long")).cast("bigint").alias("catalog_pages"),
        F.sum((F.col("out_degree") == 0).cast("long")).cast("bigint").alias("dangling"),
        F.sum((F.col("in_degree") == 0).cast("long")).cast("bigint").alias("no_in_links"),
        F.min("page_id").alias("smallest_id"),
        F.max("page_id").alias("largest_id"),
    )
    loops = live.agg(F.sum((F.col("src") == F.col("dst")).cast("long")).cast("bigint").alias("self_loops"))
    joined = shape.crossJoin(loops)
    return joined.select(
        F.coalesce("live_edges", F.lit(0)).cast("bigint").alias("live_edges"),
        "pages",
        F.coalesce("catalog_pages", F.lit(0)).cast("bigint").alias("catalog_pages"),
        F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"),
        F.coalesce("no_in_links", F.lit(0)).cast("bigint").alias("no_in_links"),
        F.coalesce("self_loops", F.lit(0)).cast("bigint").alias("self_loops"),
        "smallest_id",
        "largest_id",
    )


def adjacency_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted out-neighbour list of every page with live out-links."""
    return L.adjacency(live_edges(spark, base_dir).select("src", "dst"))


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pages per (direction, degree), degree 0 included."""
    pages = page_set(spark, base_dir)
    both = pages.select(
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
            )
        ).alias("d")
    )
    return both.groupBy(F.col("d.direction").alias("direction"), F.col("d.degree").alias("degree")).agg(
        F.count(F.lit(1)).alias("pages")
    )


def reciprocal_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered page pairs a < b with both a->b and b->a live.

    Each live pair is keyed by its (least, greatest) endpoint pair and pairs
    seen in both directions are kept: one aggregation, no self-join, so a hub
    with many links costs nothing extra.
    """
    live = live_edges(spark, base_dir).where(F.col("src") != F.col("dst"))
    keyed = live.select(
        F.least("src", "dst").alias("page_a"),
        F.greatest("src", "dst").alias("page_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        keyed.groupBy("page_a", "page_b")
        .agg(F.countDistinct("forward").alias("directions"))
        .where(F.col("directions") == 2)
        .select("page_a", "page_b")
    )


def crawl_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncatalogued link targets with their live in-link counts."""
    live = live_edges(spark, base_dir)
    counts = live.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_links"))
    catalog = tables.web_pages(spark, base_dir, ("page_id",))
    return counts.join(catalog, "page_id", "left_anti")
