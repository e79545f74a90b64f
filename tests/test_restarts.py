"""Saved state must match the input: new files and rows are never missed."""

import json
import os
import subprocess
import sys

from linkrank.operators.components import component_ids
from linkrank.sources import fs
from linkrank.streaming.jobs import upsert_merge

KEY = """
import sys
from pyspark.sql import SparkSession
from linkrank.sources import fs
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
df = spark.read.parquet(sys.argv[1]).where("id > 1").groupBy("id").count()
print("KEY", fs.frame_fingerprint(df))
"""


def test_key_is_the_same_in_another_process_and_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    key = lambda: fs.frame_fingerprint(spark.read.parquet(path).where("id > 1").groupBy("id").count())
    first = key()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = subprocess.run([sys.executable, "-c", KEY, path], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": root}, timeout=120)
    assert f"KEY {first}" in said.stdout
    spark.range(6).write.mode("overwrite").parquet(path)
    assert key() != first


def test_key_of_rows_without_files_follows_their_contents(spark):
    one, same, other = (fs.frame_fingerprint(spark.createDataFrame(rows, "id long")) for rows in ([(1,), (2,)], [(2,), (1,)], [(1,), (3,)]))
    assert one == same != other


def test_later_links_are_merged(spark, tmp_path):
    rows = [(1, 2, "add", "2026-07-01", "2026-07-01"), (3, 4, "add", "2026-08-02", "2026-08-02"), (5, 6, "add", "2026-08-03", "2026-08-03"), (1, 2, "del", "2026-08-04", "2026-08-30")]
    for n, live in ((2, {(1, 2), (3, 4)}), (3, {(1, 2), (3, 4), (5, 6)}), (4, {(3, 4), (5, 6)}), (4, {(3, 4), (5, 6)})):
        links = spark.createDataFrame(rows[:n], "src long, dst long, op string, f string, i string").selectExpr("src", "dst", "op", "timestamp(f) fetched_at", "timestamp(i) ingested_at")
        assert {(r.src, r.dst) for r in upsert_merge(spark, links, str(tmp_path / "out")).collect()} == live
    assert json.loads((tmp_path / "out" / "merged.json").read_text())["upto"] > 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(5, 90), (90, 91), (7, 7), (None, 3), (100, 5), (100, 91)]
    got = {r.id: r.component for r in component_ids(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, 5: 5, 90: 5, 91: 5, 100: 5}
    assert component_ids(spark.createDataFrame([], "a long, b long")).count() == 0
