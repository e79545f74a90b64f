"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over the source are taken first;
what is left of the budget is filled in the order of Efraimidis-Spirakis keys,
so that a document's chance grows with its quality weight. Keys come from a
hash of the document id, so a rerun takes the same documents.
"""

from __future__ import annotations

from math import floor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.common import stored, table

WORD = r"[^\x20\x09-\x0D]+"
SHARES = (5.0, 2.0, 1.0)
#: Quality weight of documents by their verdict: known good, not judged, known bad.
LABEL_WEIGHTS = (2.0, 1.0, 0.5)


def source_targets(sizes: dict, shares=SHARES, total: float = 1.5, most: float = 2.0) -> dict:
    """Word budget of each source, from the size of each source.

    Sources in code-point order, null last, weigh ``shares``, repeating. They
    share ``total`` times all words; no budget passes ``most`` times its
    source's size, and the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: shares[i % len(shares)] for i, s in enumerate(order)}
    left, open_, targets = total * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > most * sizes[s]]
        for s in full or list(open_):
            targets[s] = float(most * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ -= set(full or open_)
    return targets


def mix(sized: DataFrame, seed: int = 17, bins: int = 2048, **targets) -> DataFrame:
    """How often each document is taken.

    ``sized`` has doc_id, source, size (words, not null) and weight (positive).
    Returns these with source_size, target, copies and taken. The document at
    the end of a budget is taken if that brings the source nearer its target.
    Repeated rows are documents of their own; a source without words has target
    0 and no copies; an empty table gives an empty result.

    Sizes are summed per key range first, so only the documents of the one range
    in which a budget ends are sorted, however large the source.
    """
    spark = sized.sparkSession
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    keyed = stored(sized.select("doc_id", "source", "size", (1 - F.pow(u, 1 / F.col("weight"))).alias("key")), "mix-keys")
    keyed = keyed.withColumn("bin", F.least(F.lit(bins - 1), F.floor(F.col("key") * bins)).cast("int"))
    by_bin = keyed.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    by_bin = stored(by_bin.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))), "mix-bins")
    # One row per source is small: sources are the named inputs of a corpus.
    sizes = {r.source: int(r.words) for r in by_bin.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    goal = source_targets(sizes, **targets)
    rows = []
    for s, target in goal.items():
        passes = floor(target / sizes[s]) if sizes[s] else 0
        rows.append((s, sizes[s], target, passes, target - passes * sizes[s]))
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, passes long, rest double")
    cuts = by_bin.join(F.broadcast(plan), by_bin.source.eqNullSafe(plan.source)).where("before <= rest and rest < before + words")
    cuts = {r.source: (r.bin, r.before) for r in cuts.select(by_bin.source, "bin", "before").collect()}
    rows = [r + cuts.get(r[0], (-1, 0)) for r in rows]
    plan = spark.createDataFrame(rows, "s string, source_size long, target double, passes long, rest double, cut int, before long")
    joined = keyed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    last = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = joined.where("bin = cut").withColumn("upto", F.col("before") + F.sum("size").over(last))
    edge = edge.withColumn("extra", (F.col("upto") - F.col("size") / 2 <= F.col("rest")).cast("long")).drop("upto")
    rest = joined.where("bin <> cut").withColumn("extra", (F.col("bin") < F.col("cut")).cast("long"))
    copies = F.col("passes") + F.col("extra")
    return edge.unionByName(rest).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def sized_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Word count and quality weight of each document; null text has no words."""
    good, unknown, bad = LABEL_WEIGHTS
    verdict = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = docs.select("doc_id", F.col("source").cast(T.StringType()).alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    weight = F.when(F.col("quality") > 0, good).when(F.col("quality") == 0, bad).otherwise(unknown)
    return sizes.join(verdict, "doc_id", "left").select("doc_id", "source", "size", weight.alias("weight"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns."""
    copies = mix(sized_documents(docs, labels)).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), "doc_id")
    return taken.withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    plan = mix(sized_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels")))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
