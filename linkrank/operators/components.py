"""Connected components of an undirected graph, by contraction.

In each step every node points to its smallest neighbour if that is smaller than
itself. Pointers are followed to their ends, the nodes of each tree become one,
and edges within it vanish. The number of nodes at least halves, so a few steps
are enough. Sums are taken per node with partial aggregation, and every join has
a stored table on both sides, so the optimiser can split the edges of a hub.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.sources import fs


def _stored(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = fs.join(fs.checkpoint_root(spark), "linkrank-components", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _roots(parents: DataFrame) -> DataFrame:
    """Follow the pointers (id, to) of every node to the end of its path."""
    while True:
        up = parents.select(F.col("id").alias("_id"), F.col("to").alias("_to"))
        step = parents.join(up, F.col("to") == F.col("_id"), "left")
        step = _stored(step.select("id", F.coalesce("_to", "to").alias("to"), F.col("_to").isNotNull().alias("moved")))
        parents = step.select("id", "to")
        if not step.where("moved").limit(1).count():
            return parents


def component_ids(edges: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every node with an edge to another.

    ``edges`` has two columns of ids, in either direction; nulls and loops are
    ignored, repeats do no harm.
    """
    a, b = edges.columns
    left = _stored(edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(f"`{a}` is not null and `{b}` is not null").where("a < b"))
    labels = None
    while True:
        both = left.select(F.col("b").alias("id"), F.col("a").alias("to")).groupBy("id").agg(F.min("to").alias("to"))
        roots = _roots(_stored(both))
        if labels is None:
            labels = roots
        else:
            moved = roots.select(F.col("id").alias("_id"), F.col("to").alias("_to"))
            kept = labels.join(moved, F.col("to") == F.col("_id"), "left").select("id", F.coalesce("_to", "to").alias("to"))
            labels = _stored(kept.unionByName(roots.join(labels, "id", "left_anti")))
        at = lambda side: roots.select(F.col("id").alias(f"_{side}"), F.col("to").alias(f"{side}_to"))
        for side in ("a", "b"):
            other = at(side)
            left = left.join(other, F.col(side) == F.col(f"_{side}"), "left").withColumn(side, F.coalesce(f"{side}_to", side)).select("a", "b")
            left = left if side == "b" else _stored(left)
        left = _stored(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if not left.limit(1).count():
            break
    labels = labels.select("id", F.col("to").alias("component"))
    ends = labels.select(F.col("component").alias("id")).distinct().withColumn("component", F.col("id"))
    return labels.unionByName(ends)
