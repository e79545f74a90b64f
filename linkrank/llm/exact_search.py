"""Exact top-k search by inner product, pruned with segment statistics.

A vector cut into segments is summed up by each segment's mean and deviation.
These bound every inner product from above (so they bound the distance from
below), first with few segments, then with more. Only candidates whose bound
reaches the k-th best score so far are computed exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import table
from linkrank.llm.vectors import QUERY_STEP, nearest, usable

SEGMENTS = (4, 16)
#: Queries that are worked on together.
CHUNK = 64
#: Marks pairs that are out, below every real key.
NONE = -(1 << 62)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row: scaled mean and deviation of each segment; their products bound inner products."""
    parts = []
    for part in np.array_split(x.astype(np.float64), min(segments, x.shape[1]), axis=1):
        mean = part.mean(axis=1)
        parts += [mean * np.sqrt(part.shape[1]), np.sqrt(np.square(part - mean[:, None]).sum(axis=1))]
    return np.stack(parts, axis=1)


def search_block(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int):
    """Exact top k of every query within one block of integer vectors."""
    n, found = len(x), []
    whole = max(np.abs(x).max(), np.abs(queries).max()) < np.sqrt((1 << 52) / x.shape[1])
    exact = x.astype(np.float64) if whole else x  # doubles hold these sums exactly, and multiply faster
    levels = [segment_statistics(x, s).T for s in SEGMENTS]
    for at in range(0, len(queries), CHUNK):
        part, name = queries[at : at + CHUNK], own[at : at + CHUNK, None]
        others = name != ids
        coarse, fine = (segment_statistics(part, s) @ level for s, level in zip(SEGMENTS, levels))
        slack = 1e-9 * (1 + np.abs(coarse).max())
        alive = others
        if n > k + 1:
            likely = np.argpartition(-coarse, k, axis=1)[:, : k + 1]
            known = np.einsum("qkd,qd->qk", exact[likely], part.astype(exact.dtype)).astype(np.float64)
            known[~np.take_along_axis(others, likely, axis=1)] = -np.inf
            least = np.partition(known, 1, axis=1)[:, 1:2] - slack
            alive = others & (coarse >= least)
            alive &= fine >= least
        columns = np.flatnonzero(alive.any(axis=0))
        scores = (part.astype(exact.dtype) @ exact[columns].T).astype(np.int64)
        # Scores and positions in one number: the largest come first, ties in the order of ids.
        keys = np.where(alive[:, columns], scores * n - columns, NONE)
        if len(columns) > k:
            keys = -np.partition(-keys, k - 1, axis=1)[:, :k]
        i, j = np.nonzero(keys != NONE)
        keys = keys[i, j]
        found.append((at + i, -keys % n, -(-keys // n)))
    return tuple(np.concatenate(c) for c in zip(*found))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, rows: int = 2048) -> DataFrame:
    """The k largest integer inner products of every query, exactly.

    Both frames have vec_id and vec (array of longs). Null and empty vectors and
    those with null components take no part; vectors meet only others of their
    length. Returns query_id, rank, vec_id, score.
    """
    whole = lambda df: df.where("vec is not null and size(vec) > 0 and forall(vec, x -> x is not null)").select("vec_id", F.size("vec").alias("dim"), "vec")
    return nearest(whole(vectors), whole(queries), k, search_block, "long", rows)


def embedding_top_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, on components rounded down to 1/64."""
    vectors = table(spark, base_dir, "embeddings").where(usable("embedding"))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vec"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
