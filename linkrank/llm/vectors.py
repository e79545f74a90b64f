"""What the two vector searches share: usable vectors, blocks, and the final ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The stated query set of both searches: vectors whose id is a multiple of this.
QUERY_STEP = 20


def usable(vec: str) -> Column:
    """True where a vector has components and all of them are finite numbers."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vec).isNotNull() & (F.size(vec) > 0) & finite, F.lit(False))


def matrix(part: pa.Table) -> np.ndarray:
    flat = part.column("vec").combine_chunks()
    flat = flat.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(part.num_rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, search: Callable, score: str, rows: int) -> DataFrame:
    """The ``k`` best candidates of every query: query_id, rank, vec_id, score.

    Both frames have vec_id, dim and vec. They are cut into blocks of about
    ``rows`` rows; every block of queries meets every block of candidates of the
    same dimension in a task of its own, where ``search(candidates, queries, k)``
    returns index pairs and scores. Memory is bounded by two blocks. A vector is
    not its own neighbour; rows that repeat an id are left out with it. Equal
    scores go to the smaller vec_id.
    """
    n, m = (max(1, -(-x.count() // rows)) for x in (vectors, queries))
    one = vectors.withColumn("c", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    other = queries.withColumn("q", F.pmod(F.xxhash64("vec_id"), F.lit(m)).cast("int")).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    kind = {"long": pa.int64(), "double": pa.float64()}[score]

    def best(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64)
        i, j, s = empty, empty, empty
        if candidates.num_rows and asked.num_rows:
            ids, own = (x.column("vec_id").to_numpy() for x in (candidates, asked))
            order = np.argsort(ids, kind="stable")
            i, j, s = search(matrix(candidates.take(pa.array(order))), ids[order], matrix(asked), own, k)
            i, j = own[i], ids[order][j]
        return pa.table({"query_id": pa.array(i, pa.int64()), "vec_id": pa.array(j, pa.int64()), "score": pa.array(s, kind)})

    found = one.groupBy("c", "q", "dim").cogroup(other.groupBy("c", "q", "dim")).applyInArrow(best, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, largest first, ties to the first position."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        keep = np.concatenate([above, equal[: k - len(above)]])
        keep.sort()
    else:
        keep = np.arange(len(scores))
    return keep[np.argsort(-scores[keep], kind="stable")]
