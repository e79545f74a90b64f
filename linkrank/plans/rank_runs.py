"""Jobs over saved rank-run folders: read-back, run summaries, stopped runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources import rank_files as R
from linkrank.sources import tables


def rank_output_readback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (id, rank) line of the rank files of finished runs."""
    return R.saved_rank_lines(tables.rank_dumps(spark, base_dir))


def summarize_runs(files: DataFrame, root: str = R.DEFAULT_ROOT) -> DataFrame:
    tagged = R.run_files(files, root)
    done = R.complete_runs(tagged)
    rank_files = tagged.where(R.is_rank_file(F.col("rel"))).join(done.select("run", "iteration"), ["run", "iteration"], "left_semi")
    parsed = R.parse_rank_lines(rank_files.select("run", "iteration", "content"))
    totals = parsed.groupBy("run", "iteration").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_sum")
    )
    dangling = R.saved_dangling_mass(tagged)
    return (
        done.join(totals, ["run", "iteration"], "left")
        .join(dangling, ["run", "iteration"], "left")
        .select(
            "run",
            "iteration",
            F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
            F.coalesce("rank_sum", F.lit(0.0)).alias("rank_sum"),
            "dangling_mass",
            "finished_at",
        )
    )


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per finished (run, iteration) with its totals and finish time."""
    return summarize_runs(tables.rank_dumps(spark, base_dir))


def find_incomplete_runs(files: DataFrame, root: str = R.DEFAULT_ROOT) -> DataFrame:
    tagged = R.run_files(files, root)
    done = R.complete_runs(tagged).select("run", "iteration")
    return (
        tagged.join(done, ["run", "iteration"], "left_anti")
        .groupBy("run", "iteration")
        .agg(
            F.sum(R.is_rank_file(F.col("rel")).cast("long")).cast("bigint").alias("part_files"),
            F.sum(F.col("rel").startswith("_temporary/").cast("long")).cast("bigint").alias("temporary_files"),
            F.max("written_at").alias("last_written"),
        )
    )


def incomplete_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run folders without ``_SUCCESS`` and what they left behind."""
    return find_incomplete_runs(tables.rank_dumps(spark, base_dir))


def latest_complete_ranks(files: DataFrame, root: str = R.DEFAULT_ROOT) -> DataFrame:
    """id, rank of the latest finished run (latest ``_SUCCESS``, ties by larger run name).

    The choice is a one-row report (``limit(1)`` over one row per run), joined
    back as a broadcast of a single row.
    """
    tagged = R.run_files(files, root)
    latest = (
        R.complete_runs(tagged)
        .orderBy(F.col("finished_at").desc(), F.col("run").desc(), F.col("iteration").desc())
        .limit(1)
        .select("run", "iteration")
    )
    rank_files = tagged.where(R.is_rank_file(F.col("rel"))).join(F.broadcast(latest), ["run", "iteration"], "left_semi")
    return R.parse_rank_lines(rank_files.select("content")).select("id", "rank")


def rank_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh ranks against the latest finished saved run, for pages in both."""
    from linkrank.plans.crawl_rank import link_rank

    saved = latest_complete_ranks(tables.rank_dumps(spark, base_dir))
    saved = saved.groupBy("id").agg(F.max("rank").alias("saved_rank")).withColumnRenamed("id", "page_id")
    fresh = link_rank(spark, base_dir)
    return fresh.join(saved, "page_id").select(
        "page_id", "saved_rank", "rank", (F.col("rank") - F.col("saved_rank")).alias("change")
    )
