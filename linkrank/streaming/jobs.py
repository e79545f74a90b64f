"""Structured Streaming jobs over the link log and the dump files.

Each job reads its source as a file stream, processes every micro-batch with
``foreachBatch`` and keeps its progress in a streaming checkpoint, so a job
started again after a stop continues where it ended. Aggregations live in Spark's
own stream state; every batch appends the rows that it changed, and readers take
the latest row of a key. A batch repeated after a stop therefore changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.time import MICROS_PER_HOUR, utc_day
from linkrank.operators import links as L
from linkrank.operators.rank import run_rank
from linkrank.operators.rounds import RoundStore
from linkrank.operators.steps import carried_ranks, vertices
from linkrank.sources import fs, tables

DECISIONS_SCHEMA = "src BIGINT, dst BIGINT, last_seen TIMESTAMP, removed BOOLEAN, batch BIGINT"
DEGREE_SCHEMA = "src BIGINT, out_degree BIGINT, batch BIGINT"
HOURLY_SCHEMA = "window_start TIMESTAMP, dst BIGINT, links BIGINT"
LOG_COLUMNS = ("link_id", "src", "dst", "op", "fetched_at", "ingested_at")
QUARANTINE_SCHEMA = "link_id BIGINT, src BIGINT, dst BIGINT, op STRING, fetched_at TIMESTAMP, ingested_at TIMESTAMP"
LOG_SCHEMA = QUARANTINE_SCHEMA + ", day DATE"


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table folder's files as a stream, oldest file first."""
    path = tables.table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob also matches a table stored as a single file.
    return reader.parquet(path + "*")


def run_to_end(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day("fetched_at"))


def ingest_link_log(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Clean, de-duplicated link log under ``out/log``; unusable rows under ``out/quarantine``.

    The log is partitioned by the UTC day of ``fetched_at``. Copies of a
    link_id are identical and share that day, so checking whether a batch's
    link_ids are already logged only reads the days the batch touches.
    """
    log_path = fs.join(out, "log")
    quarantine_path = fs.join(out, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LOG_COLUMNS)
        good = _day(batch.where(L.usable())).dropDuplicates(["link_id"])
        bad = batch.where(~L.usable() | L.usable().isNull()).dropDuplicates(["link_id"])
        if fs.list_names(spark, log_path):
            days = [r.day for r in good.select("day").distinct().collect()]
            known = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("day").isin(days)).select("day", "link_id")
            good = good.join(known, ["day", "link_id"], "left_anti")
        good.write.mode("append").partitionBy("day").parquet(log_path)
        if fs.list_names(spark, quarantine_path):
            known_bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select("link_id")
            bad = bad.join(known_bad, "link_id", "left_anti")
        bad.write.mode("append").parquet(quarantine_path)

    run_to_end(stream, handle, fs.join(out, "_checkpoint"))
    return spark.read.parquet(log_path).select(*LOG_COLUMNS)


def link_stream_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Stream web_links into a clean link log, one row per usable link_id."""
    out = out or fs.fresh_folder(spark, "link_stream_ingest")
    return ingest_link_log(spark, stream_table(spark, base_dir, "web_links"), out)


def changed_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that the batches of a job have written to ``path``; none before the first batch."""
    if not fs.list_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def live_links(spark: SparkSession, out: str) -> DataFrame:
    """src, dst and last_seen of the live edges that ``out`` holds."""
    decisions = changed_rows(spark, fs.join(out, "decisions"), DECISIONS_SCHEMA)
    return L.latest_decisions(decisions).where(~F.col("removed")).select("src", "dst", "last_seen")


def maintain_live_links(spark: SparkSession, stream: DataFrame, out: str, after=None) -> DataFrame:
    """Keep the latest add/del decision of every pair, and return the live edges.

    Spark's stream state holds the decisions, so a batch writes only the pairs it
    touches. Removals are written too: a late 'add' cannot revive a pair removed by
    a later 'del'. A batch that is repeated after a stop writes the same decisions
    again, which changes nothing. ``after(batch_id)`` runs once a batch is written.
    """

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(fs.join(out, "decisions"))
        if after is not None:
            after(batch_id)

    run_to_end(L.link_decisions(stream), handle, fs.join(out, "_checkpoint"), "update")
    return live_links(spark, out)


def stream_current_links(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The live edge table, maintained from the link stream batch by batch."""
    out = out or fs.fresh_folder(spark, "stream_current_links")
    return maintain_live_links(spark, stream_table(spark, base_dir, "web_links"), out)


def maintain_out_degree(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Live out-degree per source; each batch counts the sources of its pairs again."""
    degrees = fs.join(out, "degrees")

    def count_again(batch_id: int) -> None:
        decisions = changed_rows(spark, fs.join(out, "decisions"), DECISIONS_SCHEMA)
        touched = decisions.where(F.col("batch") == batch_id).select("src").distinct()
        # Counting before the join sends one row of a source, not its links.
        counts = live_links(spark, out).join(touched, "src", "left_semi").groupBy("src").agg(F.count("*").alias("out_degree"))
        counts = touched.join(counts, "src", "left").na.fill(0, ["out_degree"])
        counts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(degrees)

    maintain_live_links(spark, stream, out, after=count_again)
    latest = changed_rows(spark, degrees, DEGREE_SCHEMA).groupBy("src").agg(F.max_by("out_degree", "batch").alias("out_degree"))
    return latest.where("out_degree > 0")


def stream_out_degree(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Live out-degree of every source with live edges, kept up to date from the stream."""
    out = out or fs.fresh_folder(spark, "stream_out_degree")
    return maintain_out_degree(spark, stream_table(spark, base_dir, "web_links"), out)


def hourly_in_links(spark: SparkSession, stream: DataFrame, out: str, allowed_lateness_hours: int = 24) -> DataFrame:
    """Counts of new links per (UTC hour of fetched_at, dst).

    A row counts when its op is 'add', both ends are known, and it was
    ingested at most ``allowed_lateness_hours`` after its hour ended; copies
    of a link_id count once. Lateness is judged by the row alone, so the
    result does not depend on how the stream is cut into batches.
    """
    hour = F.lit(MICROS_PER_HOUR)
    start = F.timestamp_micros(F.floor(F.unix_micros("fetched_at") / hour) * hour)
    in_time = F.unix_micros("ingested_at") <= F.unix_micros("window_start") + hour + F.lit(allowed_lateness_hours) * hour
    added = stream.where((F.col("op") == "add") & F.col("src").isNotNull() & F.col("dst").isNotNull())
    fresh = added.withColumn("window_start", start).where(in_time).select("link_id", "window_start", "dst").dropDuplicates(["link_id"])
    counts = fs.join(out, "counts")

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(counts)

    run_to_end(fresh.groupBy("window_start", "dst").agg(F.count("*").alias("links")), handle, fs.join(out, "_checkpoint"), "update")
    # A count only grows, so the largest is the last.
    return changed_rows(spark, counts, HOURLY_SCHEMA).groupBy("window_start", "dst").agg(F.max("links").alias("links"))


def stream_in_link_counts_hourly(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """New links into each page by the hour of their fetch, at most one day late."""
    out = out or fs.fresh_folder(spark, "stream_in_link_counts_hourly")
    return hourly_in_links(spark, stream_table(spark, base_dir, "web_links"), out)


def edge_file_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Parse edge files as they arrive, each file exactly once."""
    from linkrank.plans.dumps import EdgeFileIngest

    job = EdgeFileIngest(spark, fs.join(out, "ingest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.ingest(batch.select("path", "content"), str(batch_id))

    run_to_end(stream, handle, fs.join(out, "_checkpoint"))
    return job.edges()


def edge_file_stream_ingest(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    out = out or fs.fresh_folder(spark, "edge_file_stream_ingest")
    return edge_file_stream(spark, stream_table(spark, base_dir, "link_dumps"), out)


def rank_refresh(spark: SparkSession, stream: DataFrame, pages: DataFrame, out: str, change: float = 1e-6, most_rounds: int = 100) -> RoundStore:
    """Keep live edges current, and refresh all ranks after every batch.

    A refresh starts from the last ranks, scaled to sum 1 over the pages that are
    there now, and ends when a round moves less than ``change`` of the total. A
    small change to the graph so takes few rounds. Returns the store of the ranks;
    the last round there is the newest, and its marker says how many rounds it took.
    """
    ranks = RoundStore(spark, "ranks", out)

    def refresh(number: int) -> None:
        if ranks.finished(f"round-{number:05d}") is not None:
            return
        edges = live_links(spark, out).select("src", "dst")
        last = ranks.load(f"round-{ranks.last_round():05d}")
        start = None if last is None else carried_ranks(vertices(edges, pages=pages), last)
        result = run_rank(spark, edges, pages, iterations=most_rounds, tolerance=change, start=start, job="rank_refresh")
        ranks.save(f"round-{number:05d}", result.ranks, {"rounds": result.rounds})

    maintain_live_links(spark, stream, out, after=lambda batch_id: refresh(batch_id + 1))
    if not ranks.last_round():
        refresh(0)  # no links yet
    return ranks


def stream_rank_refresh(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Live edges maintained from the stream, ranks refreshed from the last ranks."""
    out = out or fs.fresh_folder(spark, "stream_rank_refresh")
    pages = tables.web_pages(spark, base_dir, ("page_id",)).select(F.col("page_id").alias("id"))
    ranks = rank_refresh(spark, stream_table(spark, base_dir, "web_links"), pages, out)
    return ranks.load(f"round-{ranks.last_round():05d}").select(F.col("id").alias("page_id"), "rank")


def upsert_merge(spark: SparkSession, links: DataFrame, out: str, start: str = "2026-08-01", batch_days: int = 7) -> DataFrame:
    """Build the live-edge table from rows ingested before ``start``, then merge later rows.

    Later rows are merged in ``batch_days`` slices of ingested_at, oldest
    first. The result equals the live edges over all rows whatever the slicing. ``out``
    remembers how far ingested_at has been merged, and the next run goes on from
    there; merging a row twice changes nothing.
    """
    marker = fs.join(out, "merged.json")
    micros = F.unix_micros("ingested_at")
    rows = links.select("src", "dst", "op", "fetched_at", "ingested_at")
    last = rows.agg(F.max(micros)).first()[0]
    if last is None:
        return live_links(spark, out)

    def merge(batch: DataFrame, upto: int) -> None:
        decisions = L.link_decisions(batch).withColumn("batch", F.lit(upto).cast("long"))
        decisions.write.mode("append").parquet(fs.join(out, "decisions"))
        fs.write_json(spark, marker, {"upto": min(upto, last)})

    done = fs.read_json(spark, marker)
    if done is None:
        begin = int(datetime.strptime(start, "%Y-%m-%d").replace(tzinfo=timezone.utc).timestamp()) * 1_000_000
        merge(rows.where(micros < F.lit(begin)), begin)
        done = {"upto": begin}
    low = done["upto"]
    while low <= last:
        high = low + batch_days * 86_400_000_000
        merge(rows.where((micros >= F.lit(low)) & (micros < F.lit(high))), high)
        low = high
    return live_links(spark, out)


def link_upsert_merge(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Live-edge table kept current by weekly merges of newly ingested rows."""
    out = out or fs.fresh_folder(spark, "link_upsert_merge")
    return upsert_merge(spark, tables.web_links(spark, base_dir), out)
