"""Links and ranks that grow batch by batch, link history, and ranks of a folder of files."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from linkrank.operators import links as L
from linkrank.operators.rank import run_rank
from linkrank.plans import plain_sql
from linkrank.plans.link_log import link_history
from linkrank.streaming import jobs

LOG = "link_id BIGINT, src BIGINT, dst BIGINT, op STRING, fetched_at TIMESTAMP, ingested_at TIMESTAMP"


def link_files(spark, folder, batches):
    """One file of made-up link rows (src, dst, op) for each batch, oldest first."""
    day = dt.datetime(2026, 6, 1)
    number = 0
    for i, batch in enumerate(batches):
        at = day + dt.timedelta(days=i)
        rows = [(number + k, *row, at, at) for k, row in enumerate(batch)]
        number += len(batch)
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(LOG).option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_small_batch_writes_few_rows(spark, tmp_path):
    batches = [[(i, i + 1, "add") for i in range(1000)], [(1, 2, "del"), (2, 3, "add")], [(5000, 1, "add")]]
    live = jobs.maintain_live_links(spark, link_files(spark, str(tmp_path / "in"), batches), str(tmp_path / "out"))
    assert live.count() == 1000
    written = jobs.changed_rows(spark, str(tmp_path / "out" / "decisions"), jobs.DECISIONS_SCHEMA).groupBy("batch").count()
    assert {r.batch: r["count"] for r in written.collect()} == {0: 1000, 1: 2, 2: 1}


def test_refreshed_ranks_follow_the_graph(spark, tmp_path):
    first = [(i, (i * i + k) % 13, "add") for i in range(40) for k in (1, 2, 5)]
    batches = [first, [(30, 17, "add"), (31, 4, "del"), (60, 2, "add")], [(60, 2, "del")]]
    stream = link_files(spark, str(tmp_path / "in"), batches)
    pages = spark.range(45)
    ranks = jobs.rank_refresh(spark, stream, pages, str(tmp_path / "out"), change=1e-4)
    assert ranks.last_round() == len(batches)
    got = {r.id: r.rank for r in ranks.load(f"round-{len(batches):05d}").collect()}
    edges = L.current_links(spark.read.schema(LOG).parquet(str(tmp_path / "in"))).select("src", "dst")
    whole = run_rank(spark, edges, pages, iterations=100, tolerance=1e-4, job="whole")
    want = {r.id: r.rank for r in whole.ranks.collect()}
    assert got.keys() == want.keys() and 60 not in got
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    # A round shrinks what is left to 0.85 of it, so both are this near to the limit.
    assert sum(abs(got[k] - want[k]) for k in want) < 2 * 1e-4 * 0.85 / 0.15
    took = [ranks.finished(f"round-{i + 1:05d}")["rounds"] for i in range(len(batches))]
    assert max(took[1:]) < whole.rounds


def test_link_history_matches_sql_and_current_links(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW web_links AS SELECT * FROM read_parquet('{base}/web_links.parquet')")
    history = link_history(spark, base)
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(key, history.collect())) == sorted(map(key, con.sql(plain_sql.LINK_HISTORY).fetchall()))
    live = L.current_links(spark.read.parquet(f"{base}/web_links.parquet")).select("src", "dst")
    assert history.where("valid_to is null").select("src", "dst").exceptAll(live).count() == 0
    assert history.where("valid_to is null").count() == live.count()
