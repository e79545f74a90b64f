"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on random directions, and each direction keeps its
projections sorted. A query opens a window around its own projection in each
sorted array and widens all windows step by step. Vectors that lie in many
windows are close; they are compared with the query exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import table
from linkrank.llm.vectors import QUERY_STEP, nearest, top, usable

PROJECTIONS = 96
#: A vector is compared once this share of its projections lies in the windows.
COLLISIONS = 0.5
#: Windows stop widening when this share of a block, and this many times k, have been compared.
COMPARED, COMPARED_K = 0.2, 10
#: First half-width of the windows, for vectors of length 1, and its growth.
HALF, WIDENING = 0.62, 1.2
#: Queries that are worked on together.
CHUNK = 32


def search_block(x: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int):
    """The best k found for every query within one block."""
    x, queries = x.astype(np.float64), queries.astype(np.float64)
    # One more component gives all candidates the same length, so that the nearest has the largest inner product.
    unit = x / np.abs(x).max()
    squares = np.square(unit).sum(axis=1)
    level = np.column_stack([unit, np.sqrt(np.maximum(squares.max() - squares, 0))]) / np.sqrt(squares.max())
    asked = queries / np.abs(queries).max(axis=1)[:, None]
    asked = np.column_stack([asked / np.linalg.norm(asked, axis=1)[:, None], np.zeros(len(asked))])
    directions = np.random.default_rng(7).standard_normal((level.shape[1], PROJECTIONS))
    projected, centres = (level @ directions).T, (asked @ directions).T
    lines = np.sort(projected, axis=1)
    # Where each vector stands in each sorted array.
    kind = np.min_scalar_type(len(x))
    places = np.argsort(np.argsort(projected, axis=1, kind="stable"), axis=1).astype(kind)
    enough, wanted = COLLISIONS * PROJECTIONS, min(len(x), COMPARED_K * k + int(COMPARED * len(x)))
    found = []
    for at in range(0, len(queries), CHUNK):
        open_, half = np.arange(at, min(at + CHUNK, len(queries))), HALF
        while len(open_):
            counts = np.zeros((len(open_), len(x)), np.uint8)
            for line, place, centre in zip(lines, places, centres[:, open_]):
                low = np.searchsorted(line, centre - half).astype(kind)
                high = np.searchsorted(line, centre + half, "right").astype(kind)
                counts += ((place - low[:, None]) < (high - low)[:, None]).view(np.uint8)
            close = counts >= enough
            ready = close.sum(axis=1) >= wanted
            for i, near in zip(open_[ready], close[ready]):
                near = np.flatnonzero(near & (ids != own[i]))
                scores = (x[near] * queries[i]).sum(axis=1)  # the same order of additions in every row keeps ties
                best = top(scores, k)
                found.append((np.full(len(best), i), near[best], scores[best]))
            open_, half = open_[~ready], half * WIDENING
    return tuple(np.concatenate(c) for c in zip(*found))


def approximate_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, rows: int = 4096) -> DataFrame:
    """About the k largest inner products of every query: query_id, rank, vec_id, score.

    Both frames have vec_id and vec (array of numbers). Vectors that are null,
    empty or zero, or hold null or non-finite components, take no part; vectors
    meet only others of their length. Every vector is indexed. Blocks of up to
    k + 1 vectors are compared whole, so small tables give exact results.
    """
    real = lambda df: df.where(usable("vec")).where(F.exists("vec", lambda x: x != 0)).select("vec_id", F.size("vec").alias("dim"), F.col("vec").cast("array<double>").alias("vec"))
    return nearest(real(vectors), real(queries), k, search_block, "double", rows)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest 20 embeddings found for every twentieth embedding."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vec"))
    return approximate_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
