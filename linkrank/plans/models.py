"""Learned and simulated estimates over the crawl graph.

* ``random_walk_rank``: Monte Carlo estimate of the ten-round PageRank.
* ``spam_page_classifier``: logistic regression on link-structure features.
* ``link_prediction``: which reciprocal links pages will gain after a cut-off.
"""

from __future__ import annotations

import logging
import random
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import links as L
from linkrank.operators.rank import in_place
from linkrank.operators.rounds import RoundStore, stored
from linkrank.plans.crawl_graph import catalog_ids, live_edges
from linkrank.sources import fs, tables

log = logging.getLogger(__name__)

TELEPORT = 0.15
STEPS = 10
WALKERS_PER_PAGE = 16
SALT_CAP = 1 << 20


def dense_index(spark: SparkSession, df: DataFrame, col: str = "idx") -> DataFrame:
    """Number the rows 0..n-1 without moving them to one task.

    Rows get ``monotonically_increasing_id`` (partition in the high bits);
    per-partition counts (one row per partition) give each partition's
    offset. ``df`` must be materialised so its partitions are stable.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    low = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(col, F.col("_off") + low).drop("_mid", "_pid", "_off")


def indexed_edges(edges: DataFrame, cap: int = SALT_CAP) -> DataFrame:
    """src, k, dst, outdeg: out-edges of each source numbered 0..outdeg-1.

    A source with more than ``cap`` edges is split into salt buckets by a
    hash of dst; rows are numbered inside each (src, salt) bucket and the
    bucket sizes give offsets, so no task numbers more than ``cap`` edges.
    """
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    e = edges.join(deg, "src").withColumn(
        "salt",
        F.when(F.col("outdeg") > cap, F.pmod(F.xxhash64("dst"), F.ceil(F.col("outdeg") / F.lit(cap)))).otherwise(F.lit(0)),
    )
    local = e.withColumn("_i", F.row_number().over(Window.partitionBy("src", "salt").orderBy("dst")) - 1)
    sizes = e.groupBy("src", "salt").agg(F.count(F.lit(1)).alias("_s"))
    offs = sizes.select(
        "src", "salt",
        F.coalesce(F.sum("_s").over(Window.partitionBy("src").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"),
    )
    return local.join(offs, ["src", "salt"]).select("src", (F.col("_o") + F.col("_i")).alias("k"), "dst", "outdeg")


def random_walks(
    spark: SparkSession,
    edges: DataFrame,
    pages: DataFrame,
    steps: int = STEPS,
    walkers_per_page: int = WALKERS_PER_PAGE,
    teleport: float = TELEPORT,
    seed: int = 7,
    state_dir: str | None = None,
) -> DataFrame:
    """id, rank: share of simulated surfers standing on each page after ``steps`` steps.

    Surfers start ``walkers_per_page`` on every page. Each step a surfer
    jumps to a uniform page with probability ``teleport`` (always from a dead
    end), else follows a uniform out-link. Surfers on one page are a number, not
    rows: they are dealt to its links in turn, from a random start, so each link
    is as likely as the others for every surfer, and none gets lost. Every step
    is a join of these numbers with the numbered edges or pages, written as a round.
    """
    key = fs.fingerprint("surfers", steps, walkers_per_page, teleport, seed, fs.frame_fingerprint(edges), fs.frame_fingerprint(pages))
    store = RoundStore(spark, key, state_dir)
    e = store.save_or_load("edges", lambda: edges.select("src", "dst").distinct())
    pg = store.save_or_load("pages", lambda: pages.select("id").distinct())
    idx_pages = store.save_or_load("page_index", lambda: dense_index(spark, pg, "j"))
    n = idx_pages.count()
    if n == 0:
        return spark.createDataFrame([], "id BIGINT, rank DOUBLE")
    idx_edges = store.save_or_load("edge_index", lambda: indexed_edges(e))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = in_place(idx_edges.withColumnRenamed("src", "id"), parts, ["id"])
    ends = idx_edges.select(F.col("src").alias("id")).distinct().withColumn("leads", F.lit(True))
    idx_pages = in_place(idx_pages.join(ends, "id", "left").select("id", "j", F.coalesce("leads", F.lit(False)).alias("leads")), parts, ["id"])
    done = min(store.last_round(), steps)
    if done:
        surfers = store.load(f"round-{done:05d}")
    else:
        surfers = idx_pages.select("id", F.lit(walkers_per_page).cast("long").alias("n"), F.when(F.col("leads"), walkers_per_page).otherwise(0).cast("long").alias("free"))
    for t in range(done + 1, steps + 1):
        # Hashes, so that a task that runs again deals alike.
        luck = F.pmod(F.xxhash64(F.lit(seed), F.lit(t), "id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
        follow = F.col("free") - F.floor(F.col("free") * F.lit(teleport) + luck).cast("long")
        going = surfers.select("id", "n", follow.alias("follow"))
        jumping = going.agg(F.sum(F.col("n") - F.col("follow"))).first()[0] or 0
        moved = going.where("follow > 0").join(links, "id").withColumn("start", F.pmod(F.xxhash64("id", F.lit(t), F.lit(seed)), "outdeg"))
        moved = moved.select(F.col("dst").alias("id"), F.expr("((k + 1) * follow + start) div outdeg - (k * follow + start) div outdeg").alias("n"))
        arrived = moved.where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
        start = random.Random(seed * 1000 + t).randrange(n)
        landed = F.expr(f"((j + 1) * {jumping} + {start}) div {n} - (j * {jumping} + {start}) div {n}")
        now = idx_pages.join(arrived, "id", "left").select("id", "leads", (F.coalesce("n", F.lit(0)) + landed).alias("n"))
        surfers = store.save(f"round-{t:05d}", now.select("id", "n", F.when(F.col("leads"), F.col("n")).otherwise(0).alias("free")))
    links.unpersist()
    idx_pages.unpersist()
    return surfers.select("id", (F.col("n") / F.lit(float(n * walkers_per_page))).alias("rank"))


def random_walk_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    edges = live_edges(spark, base_dir).select("src", "dst")
    pages = (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .unionByName(catalog_ids(spark, base_dir))
        .distinct()
    )
    return random_walks(spark, edges, pages).select(F.col("id").alias("page_id"), "rank")


#: Folders of the tables that the models read more than once.
SPAM_JOB = "linkrank-spam"
PREDICTION_JOB = "linkrank-prediction"


def page_features(spark: SparkSession, base_dir: str, known_spam: DataFrame) -> DataFrame:
    """Link-structure features per catalogue page.

    ``known_spam`` (page_id) are the training pages judged spam; the features
    count links to and from them, so no held-out verdict is ever read.
    """
    live = stored(live_edges(spark, base_dir).select("src", "dst"), SPAM_JOB)
    pages = tables.web_pages(spark, base_dir, ("page_id", "url", "http_status"))
    deg = L.page_degrees(live, pages.select("page_id"))
    nonloop = live.where(F.col("src") != F.col("dst"))
    recip = (
        nonloop.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), (F.col("src") < F.col("dst")).alias("f"))
        .groupBy("a", "b")
        .agg(F.min("f").alias("down"), F.max("f").alias("up"))
        .where(F.col("down") != F.col("up"))
    )
    recip_count = (
        recip.select(F.col("a").alias("page_id")).unionByName(recip.select(F.col("b").alias("page_id")))
        .groupBy("page_id").agg(F.count(F.lit(1)).alias("reciprocal"))
    )
    spam = known_spam.select(F.col("page_id").alias("s"), F.lit(1).alias("is_s"))
    to_spam = live.join(spam.withColumnRenamed("s", "dst"), "dst").groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("to_spam"))
    from_spam = live.join(spam.withColumnRenamed("s", "src"), "src").groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("from_spam"))
    feats = (
        pages.join(deg, "page_id", "left")
        .join(recip_count, "page_id", "left")
        .join(to_spam, "page_id", "left")
        .join(from_spam, "page_id", "left")
        .fillna(0, ["out_degree", "in_degree", "reciprocal", "to_spam", "from_spam"])
    )
    return feats.select(
        "page_id",
        F.log1p("out_degree").alias("f_out"),
        F.log1p("in_degree").alias("f_in"),
        F.log1p("reciprocal").alias("f_recip"),
        (F.col("reciprocal") / F.greatest(F.col("out_degree"), F.lit(1))).alias("f_recip_share"),
        F.log1p("to_spam").alias("f_to_spam"),
        F.log1p("from_spam").alias("f_from_spam"),
        (F.col("to_spam") / F.greatest(F.col("out_degree"), F.lit(1))).alias("f_to_spam_share"),
        (F.col("from_spam") / F.greatest(F.col("in_degree"), F.lit(1))).alias("f_from_spam_share"),
        F.log1p(F.length("url")).alias("f_url_len"),
        F.col("http_status").isNull().cast("double").alias("f_unfetched"),
    )


FEATURES = (
    "f_out", "f_in", "f_recip", "f_recip_share", "f_to_spam", "f_from_spam",
    "f_to_spam_share", "f_from_spam_share", "f_url_len", "f_unfetched",
)


def held_out(col: str = "page_id") -> F.Column:
    return F.pmod(F.col(col), F.lit(5)) == 0


def train_spam_model(spark: SparkSession, base_dir: str):
    """(scores page_id/spam_score for every catalogue page, held-out AUC)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    verdicts = L.current_verdicts(tables.spam_labels(spark, base_dir, ("page_id", "is_spam", "labeled_at")))
    train_labels = verdicts.where(~held_out())
    known_spam = train_labels.where(F.col("is_spam")).select("page_id")
    # Fitting, scoring and evaluation all read the features.
    feats = stored(page_features(spark, base_dir, known_spam), SPAM_JOB)
    train = feats.join(train_labels.select("page_id", F.col("is_spam").cast("double").alias("label")), "page_id")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats).select(
        "page_id", vector_to_array(F.col("probability")).getItem(1).alias("spam_score")
    )
    test = scored.join(verdicts.where(held_out()).select("page_id", F.col("is_spam").cast("double").alias("label")), "page_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="spam_score", labelCol="label", metricName="areaUnderROC").evaluate(test)
    log.info("spam classifier held-out AUC %.4f", auc)
    return scored, auc


def spam_page_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spam score in [0, 1] for every catalogue page; held-out AUC is logged."""
    scored, _ = train_spam_model(spark, base_dir)
    return scored


def _instant(day: str):
    return F.timestamp_seconds(F.lit(int(datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=timezone.utc).timestamp())))


def reciprocation_features(live: DataFrame) -> DataFrame:
    """Candidates v->u for every live u->v without v->u, with their features."""
    deg = L.page_degrees(live)
    cand = live.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    cand = cand.join(live, ["src", "dst"], "left_anti")
    d_src = deg.select(F.col("page_id").alias("src"), F.col("out_degree").alias("s_out"), F.col("in_degree").alias("s_in"))
    d_dst = deg.select(F.col("page_id").alias("dst"), F.col("out_degree").alias("d_out"), F.col("in_degree").alias("d_in"))
    return cand.join(d_src, "src", "left").join(d_dst, "dst", "left").fillna(0).select(
        "src", "dst",
        F.log1p("s_out").alias("g_s_out"), F.log1p("s_in").alias("g_s_in"),
        F.log1p("d_out").alias("g_d_out"), F.log1p("d_in").alias("g_d_in"),
    )


def predict_reciprocal_links(spark: SparkSession, links: DataFrame, cutoff: str = "2026-08-15", train_cutoff: str = "2026-08-01"):
    """Score candidate links v->u (answers to a live u->v) from the graph before ``cutoff``.

    The model learns from the graph before ``train_cutoff`` which answers
    appeared by ``cutoff``; it then scores the candidates of the graph at
    ``cutoff``. Returns (predictions src/dst/score, AUC against the links
    that actually appeared later).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cols = ["g_s_out", "g_s_in", "g_d_out", "g_d_in"]
    # Pairs that were live at either date or are now, decided in one pass over the log.
    held = L.live_at(links, {"at_train": _instant(train_cutoff), "at_cut": _instant(cutoff), "at_end": None})
    held = stored(held.where("at_train or at_cut or at_end"), PREDICTION_JOB)
    live = lambda when: held.where(when).select("src", "dst")
    labelled = lambda rows, when: rows.join(live(when).withColumn("label", F.lit(1.0)), ["src", "dst"], "left").fillna(0.0, ["label"])
    # Fitting and evaluation read their rows several times.
    train = stored(labelled(reciprocation_features(live("at_train")), "at_cut"), PREDICTION_JOB)
    model = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"), LogisticRegression(regParam=0.01)]).fit(train)
    cand = stored(labelled(reciprocation_features(live("at_cut")), "at_end"), PREDICTION_JOB)
    scored = model.transform(cand).select("src", "dst", vector_to_array(F.col("probability")).getItem(1).alias("score"), "label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    scored = scored.drop("label")
    log.info("reciprocal link prediction AUC %.4f", auc)
    return scored, auc


def link_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted new links (answers to existing links) with a probability score."""
    links = tables.web_links(spark, base_dir, ("src", "dst", "op", "fetched_at"))
    scored, _ = predict_reciprocal_links(spark, links)
    return scored
