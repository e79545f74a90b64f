"""Readers for the crawl and order tables.

Every reader selects only the columns a job needs, so the Parquet scan reads
just those (``ReadSchema`` in the plan) and filters written after it are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.fs import join

WEB_LINKS = ("link_id", "src", "dst", "op", "fetched_at", "ingested_at")
WEB_PAGES = ("page_id", "url", "host", "discovered_at", "http_status")
LINK_DUMPS = ("path", "content", "modified_at")
RANK_DUMPS = ("path", "content", "written_at")
SEED_PAGES = ("page_id", "topic", "weight")
SPAM_LABELS = ("page_id", "is_spam", "labeled_at", "source")
LINEITEM_LINKS = ("l_orderkey", "l_partkey", "l_linenumber", "l_quantity")


def table_path(base_dir: str, name: str) -> str:
    return join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def web_links(spark: SparkSession, base_dir: str, columns=WEB_LINKS) -> DataFrame:
    return read_table(spark, base_dir, "web_links", columns)


def web_pages(spark: SparkSession, base_dir: str, columns=WEB_PAGES) -> DataFrame:
    return read_table(spark, base_dir, "web_pages", columns)


def link_dumps(spark: SparkSession, base_dir: str, columns=LINK_DUMPS) -> DataFrame:
    return read_table(spark, base_dir, "link_dumps", columns)


def rank_dumps(spark: SparkSession, base_dir: str, columns=RANK_DUMPS) -> DataFrame:
    return read_table(spark, base_dir, "rank_dumps", columns)


def seed_pages(spark: SparkSession, base_dir: str, columns=SEED_PAGES) -> DataFrame:
    return read_table(spark, base_dir, "seed_pages", columns)


def spam_labels(spark: SparkSession, base_dir: str, columns=SPAM_LABELS) -> DataFrame:
    return read_table(spark, base_dir, "spam_labels", columns)


def lineitem(spark: SparkSession, base_dir: str, columns=LINEITEM_LINKS) -> DataFrame:
    return read_table(spark, base_dir, "lineitem", columns)
