"""Synthetic chain graphs and id-shifted replication.

Chain ``c`` (0..k-1) holds pages ``c*k+1 .. c*k+k``, each linking to the next.
Everything is generated from ``spark.range`` on the executors; nothing is
built on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 2_000_000


def _check_k(k: int) -> None:
    if int(k) < 1:
        raise ValueError("k must be >= 1")


def _parts(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_PARTITION))


def single_chain(spark: SparkSession, k: int, sink_id: int = 0) -> DataFrame:
    """The first chain with its end linked to the non-page ``sink_id``: k edges."""
    _check_k(k)
    ids = spark.range(1, k + 1, numPartitions=_parts(k))
    return ids.select(
        F.col("id").alias("src"),
        F.when(F.col("id") < F.lit(k), F.col("id") + 1).otherwise(F.lit(sink_id)).cast("bigint").alias("dst"),
    )


def chain_graph(spark: SparkSession, k: int) -> DataFrame:
    """All k*(k-1) edges of k disjoint chains; chain ends have no out-edge."""
    _check_k(k)
    n = k * k
    ids = spark.range(1, n + 1, numPartitions=_parts(n))
    return ids.where(F.col("id") % F.lit(k) != 0).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))


def replicate(df: DataFrame, id_cols, copies: int, stride: int, keep=(), partitions: int | None = None) -> DataFrame:
    """Emit every row ``copies`` times, adding ``c * stride`` to ``id_cols`` in copy c.

    Values listed in ``keep`` (such as a sink id) are not shifted. The input
    is spread over ``partitions`` tasks first, so each task emits a bounded
    number of copies rather than one task emitting them all.
    """
    if copies < 1:
        raise ValueError("copies must be >= 1")
    if partitions is not None:
        df = df.repartition(partitions)
    with_copy = df.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))))
    cols = []
    for name in df.columns:
        if name in id_cols:
            shifted = F.col(name) + F.col("_copy") * F.lit(stride)
            if keep:
                shifted = F.when(F.col(name).isin(*keep), F.col(name)).otherwise(shifted)
            cols.append(shifted.cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return with_copy.select(*cols)
