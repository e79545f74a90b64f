"""Streaming maintenance against the batch rule, and graph analytics on small graphs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.operators import links as L
from linkrank.operators.rank import run_rank
from linkrank.plans import analytics, models
from linkrank.streaming import jobs

T0 = dt.datetime(2026, 6, 1)
LINK_SCHEMA = "link_id BIGINT, src BIGINT, dst BIGINT, op STRING, fetched_at TIMESTAMP, ingested_at TIMESTAMP"


def made_up_log(spark):
    # Made-up link log in ingest order with late rows, removals and redeliveries.
    rows = []
    lid = 0
    for i in range(60):
        lid += 1
        src, dst = i % 7, (i * 3) % 11
        op = "del" if i % 9 == 4 else "add"
        fetched = T0 + dt.timedelta(hours=i)
        ingested = fetched + dt.timedelta(hours=(30 if i % 13 == 0 else 1))
        rows.append((lid, src, dst, op, fetched, ingested))
        if i % 10 == 3:
            rows.append((lid, src, dst, op, fetched, ingested))
    rows.append((999, None, 1, "add", T0, T0))
    rows.append((998, 1, 2, "ADD", T0, T0))
    return spark.createDataFrame(rows, LINK_SCHEMA)


def split_stream(spark, df, folder, pieces=4):
    """Write the log as several files in ingest order and stream them one per batch."""
    df.orderBy("ingested_at").repartitionByRange(pieces, "ingested_at").write.parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_live_links_and_degrees_equal_batch(spark, tmp_path):
    log = made_up_log(spark)
    expected = L.current_links(log)
    stream = split_stream(spark, log, str(tmp_path / "src"))
    degrees = jobs.maintain_out_degree(spark, stream, str(tmp_path / "out"))
    live = jobs.live_links(spark, str(tmp_path / "out"))
    assert rows(live, "src", "dst", "last_seen") == rows(expected, "src", "dst", "last_seen")
    exp_deg = expected.groupBy("src").agg(F.count("*").alias("out_degree"))
    assert rows(degrees, "src", "out_degree") == rows(exp_deg, "src", "out_degree")
    # Running again over the same checkpoint changes nothing.
    same = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "src"))
    again = jobs.maintain_out_degree(spark, same, str(tmp_path / "out"))
    assert rows(again, "src", "out_degree") == rows(exp_deg, "src", "out_degree")


def test_hourly_counts_for_any_cut_of_the_stream(spark, tmp_path):
    log = made_up_log(spark)
    want, seen = {}, set()
    for r in log.collect():
        hour = r.fetched_at.replace(minute=0, second=0, microsecond=0)
        late = r.ingested_at > hour + dt.timedelta(hours=25)
        if r.op == "add" and r.src is not None and not late and r.link_id not in seen:
            seen.add(r.link_id)
            want[hour, r.dst] = want.get((hour, r.dst), 0) + 1
    for pieces in (1, 5):
        stream = split_stream(spark, log, str(tmp_path / f"src{pieces}"), pieces)
        got = jobs.hourly_in_links(spark, stream, str(tmp_path / f"out{pieces}")).collect()
        assert {(r.window_start, r.dst): r.links for r in got} == want


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    log, out = made_up_log(spark), tmp_path / "out"
    stream = lambda: spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "src"))
    split_stream(spark, log, str(tmp_path / "src"))
    want = rows(jobs.maintain_out_degree(spark, stream(), str(out)), "src", "out_degree")
    before = jobs.changed_rows(spark, str(out / "decisions"), jobs.DECISIONS_SCHEMA).count()
    # Without its commit, the last batch counts as not done.
    commits = out / "_checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    assert rows(jobs.maintain_out_degree(spark, stream(), str(out)), "src", "out_degree") == want
    assert jobs.changed_rows(spark, str(out / "decisions"), jobs.DECISIONS_SCHEMA).count() > before


def test_upsert_merge_any_slicing(spark, tmp_path):
    log = made_up_log(spark)
    expected = rows(L.current_links(log), "src", "dst", "last_seen")
    for days, name in ((1, "a"), (3, "b")):
        got = jobs.upsert_merge(spark, log, str(tmp_path / name), start="2026-06-02", batch_days=days)
        assert rows(got, "src", "dst", "last_seen") == expected


def test_link_log_ingest_dedupes(spark, tmp_path):
    log = made_up_log(spark)
    out = jobs.ingest_link_log(spark, split_stream(spark, log, str(tmp_path / "src")), str(tmp_path / "out"))
    usable = log.where(L.usable()).dropDuplicates(["link_id"])
    assert out.count() == usable.count()
    assert out.select("link_id").distinct().count() == out.count()


def test_components_hits_and_hops(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (3, 2), (4, 5), (6, 6), (7, 8), (8, 9), (9, 10)], "src BIGINT, dst BIGINT")
    pages = spark.range(1, 12)
    comp = {r.id: r.component for r in analytics.connected_components(spark, edges, pages, str(tmp_path / "c")).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 7, 10: 7, 11: 11}
    starts = spark.createDataFrame([(7,)], "id BIGINT")
    hops = {r.id: r.hops for r in analytics.bfs_hops(spark, edges, starts, str(tmp_path / "b")).collect()}
    assert hops == {7: 0, 8: 1, 9: 2, 10: 3}
    scores = analytics.hits(spark, edges, pages, rounds=20, state_dir=str(tmp_path / "h")).collect()
    hub = {r.id: r.hub for r in scores}
    auth = {r.id: r.authority for r in scores}
    assert sum(v * v for v in hub.values()) == pytest.approx(1.0)
    assert sum(v * v for v in auth.values()) == pytest.approx(1.0)
    assert max(auth, key=auth.get) == 2 and hub[1] == pytest.approx(hub[3])


def test_hits_keeps_edges_in_place(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(analytics, "in_place", lambda df, parts, keys: kept.append(keys) or df)
    edges = spark.createDataFrame([(1, 2), (3, 2)], "src BIGINT, dst BIGINT")
    analytics.hits(spark, edges, spark.range(1, 4), rounds=1, state_dir=str(tmp_path)).collect()
    assert kept == [["src"], ["dst"]]


def test_surfers_are_numbers(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (3, 1), (3, 4)], "src BIGINT, dst BIGINT")
    ranks = {r.id: r.rank for r in models.random_walks(spark, edges, spark.range(1, 6), walkers_per_page=100_000, state_dir=str(tmp_path)).collect()}
    exact = {r.id: r.rank for r in run_rank(spark, edges, spark.range(1, 6), state_dir=str(tmp_path)).ranks.collect()}
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)
    assert ranks == pytest.approx(exact, rel=0.01)
    rounds = [spark.read.parquet(str(p)) for p in tmp_path.glob("linkrank-state/*/round-*/*") if "n" in spark.read.parquet(str(p)).columns]
    assert len(rounds) == 10 and all(r.count() == 5 for r in rounds)


def test_predictions_come_from_stored_candidates(spark):
    # Made-up links: the first third is answered in time to learn from, the second before the end.
    day = lambda d: dt.datetime(2026, 7, 1) + dt.timedelta(days=d)
    rows = [(i, i + 100, "add", day(0)) for i in range(30)]
    rows += [(i + 100, i, "add", day(35 if i < 10 else 55)) for i in range(20)]
    links = spark.createDataFrame(rows, "src BIGINT, dst BIGINT, op STRING, fetched_at TIMESTAMP")
    scored, _ = models.predict_reciprocal_links(spark, links)
    assert {(r.src, r.dst) for r in scored.collect()} == {(i + 100, i) for i in range(10, 30)}
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan


def test_long_chain_components_converge(spark, tmp_path):
    k = 200
    edges = spark.range(1, k).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    comp = analytics.connected_components(spark, edges, spark.range(1, k + 1), str(tmp_path / "c"))
    assert comp.agg(F.max("component"), F.min("component")).first() == (1, 1)


def test_spam_scores_come_from_stored_features(spark, tmp_path):
    # Made-up pages: spam links among itself.
    base, at = str(tmp_path), dt.datetime(2026, 6, 1)
    links = [(i, i + 2, "add", at) for i in range(1, 60)] + [(i + 2, i, "add", at) for i in range(1, 60, 2)]
    spark.createDataFrame(links, "src BIGINT, dst BIGINT, op STRING, fetched_at TIMESTAMP").write.parquet(f"{base}/web_links.parquet")
    spark.createDataFrame([(i, f"http://a/{i}", 200) for i in range(1, 62)], "page_id BIGINT, url STRING, http_status INT").write.parquet(f"{base}/web_pages.parquet")
    spark.createDataFrame([(i, i % 2 == 1, at) for i in range(1, 62)], "page_id BIGINT, is_spam BOOLEAN, labeled_at TIMESTAMP").write.parquet(f"{base}/spam_labels.parquet")
    scored, auc = models.train_spam_model(spark, base)
    assert scored.count() == 61 and auc > 0.9
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
