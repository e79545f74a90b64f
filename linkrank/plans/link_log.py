"""Reports over the raw link log: validation, lateness, sketches, heavy targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.time import utc_day
from linkrank.operators import links as L
from linkrank.plans.crawl_graph import live_edges
from linkrank.sources import fs, tables

HOUR_SECONDS = 3600.0


def write_validated(tagged: DataFrame, out: str) -> None:
    """Quarantined rows with their reason under ``out/quarantine``, accepted rows under ``out/links``."""
    tagged.where(F.col("reason") != "accepted").write.mode("errorifexists").parquet(fs.join(out, "quarantine"))
    tagged.where(F.col("reason") == "accepted").drop("reason").write.mode("errorifexists").parquet(fs.join(out, "links"))


def validation_counts(spark: SparkSession, out: str) -> DataFrame:
    quarantined = spark.read.parquet(fs.join(out, "quarantine")).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    accepted = spark.read.parquet(fs.join(out, "links")).agg(F.count(F.lit(1)).alias("rows"))
    accepted = accepted.where(F.col("rows") > 0).select(F.lit("accepted").alias("reason"), "rows")
    return quarantined.unionByName(accepted)


def link_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spells in which each link was live, to look up the graph of any past moment."""
    return L.link_spells(tables.web_links(spark, base_dir, ("src", "dst", "op", "fetched_at")))


def link_validation(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Tag each link row with its first failing check, write both outputs, count reasons."""
    out = out or fs.fresh_folder(spark, "link_validation")
    write_validated(L.validate_links(tables.web_links(spark, base_dir)), out)
    return validation_counts(spark, out)


def spam_label_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current spam verdict per judged page."""
    return L.current_verdicts(tables.spam_labels(spark, base_dir, ("page_id", "is_spam", "labeled_at")))


def late_link_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of fetch: link_ids, how many arrived over an hour late, worst delay."""
    rows = tables.web_links(spark, base_dir, ("link_id", "fetched_at", "ingested_at"))
    once = rows.dropDuplicates(["link_id"])
    delay = (F.unix_micros("ingested_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    return (
        once.select(utc_day("fetched_at").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("delay") > HOUR_SECONDS).cast("long")).cast("bigint").alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def approx_daily_distinct_pages(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct linking and linked pages per UTC day.

    Each sketch is a fixed-size register array, merged map-side, so the
    shuffle carries a few kilobytes per day and partition whatever the volume.
    """
    rows = tables.web_links(spark, base_dir, ("src", "dst", "op", "fetched_at")).where(F.col("op") == "add")
    return rows.groupBy(utc_day("fetched_at").alias("day")).agg(
        F.approx_count_distinct("src", rsd).cast("double").alias("sources"),
        F.approx_count_distinct("dst", rsd).cast("double").alias("targets"),
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_in_degree_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles of live in-degree over pages with in-links, rank error about 1/accuracy."""
    degrees = live_edges(spark, base_dir).groupBy("dst").agg(F.count(F.lit(1)).alias("d"))
    probs = F.array(*[F.lit(q) for q in QUANTILES])
    est = degrees.agg(F.percentile_approx("d", probs, accuracy).alias("v"))
    pairs = est.select(F.explode(F.arrays_zip(probs.alias("quantile"), F.col("v").alias("in_degree"))).alias("z"))
    return pairs.select(F.col("z.quantile").alias("quantile"), F.col("z.in_degree").cast("bigint").alias("in_degree")).where(
        F.col("in_degree").isNotNull()
    )


def heavy_linked_targets(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Targets of at least ``share`` of all counted link rows, with their counts.

    Counts are exact: per-target partial sums make a hot target cheap, and the
    total is a one-row aggregate broadcast to the filter.
    """
    rows = tables.web_links(spark, base_dir, ("link_id", "dst", "op"))
    counted = rows.where((F.col("op") == "add") & F.col("dst").isNotNull()).dropDuplicates(["link_id"])
    per_dst = counted.groupBy("dst").agg(F.count(F.lit(1)).alias("c"))
    total = counted.agg(F.count(F.lit(1)).alias("m"))
    return (
        per_dst.crossJoin(F.broadcast(total))
        .where(F.col("c") >= F.lit(share) * F.col("m"))
        .select("dst", F.col("c").cast("double").alias("links"))
    )
