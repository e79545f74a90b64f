"""Rank correlation over all pairs of rows, without forming the pairs.

Two numberings decide it: rows by (x, y, id) and rows by (y, x, id). Tied rows come
in the same order in both, so two rows stand in opposite orders exactly if x and y
order them oppositely. Numbers are cut into blocks of fixed size. Opposite pairs
within a block of either numbering are counted in a task for each block, and all
others from the number of rows in each pair of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rounds import stored

JOB = "linkrank-order"
#: Rows in a block, which one task holds at a time.
BLOCK = 1 << 20
#: Counts of pairs can pass 64 bits.
COUNT = "decimal(38,0)"


def inversions(values: np.ndarray) -> int:
    """Number of places i < j with values[i] > values[j].

    Values become their places in sorted order. Two places differ first at one bit,
    so for each bit, from the highest, pairs are counted in which a 1 comes before a
    0 and all higher bits agree; then each such group is split by the bit.
    """
    n = len(values)
    places = np.empty(n, np.int64)
    places[np.argsort(values, kind="stable")] = np.arange(n)
    total = 0
    for bit in reversed(range(n.bit_length())):
        one = (places >> bit) & 1
        start = (places >> (bit + 1)) << (bit + 1)  # groups fill the places they stand for
        ones = np.append(0, np.cumsum(one))
        before = ones[:-1] - ones[start]
        total += int(before[one == 0].sum())
        split = np.empty(n, np.int64)
        split[np.where(one == 1, start + (1 << bit) + before, np.arange(n) - before)] = places
        places = split
    return total


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with the place of each in the order of its group, from 0, as ``name``."""
    keys = ["group", *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    marked = stored(sorted_rows.withColumn("mark", F.monotonically_increasing_id()), JOB)
    part = F.shiftrightunsigned("mark", 33)
    # One row for each group in each partition.
    sizes = marked.groupBy("group", part.alias("part")).agg(F.count("*").alias("n"), F.min("mark").alias("first"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("group", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    placed = marked.withColumn("part", part).join(F.broadcast(offsets), ["group", "part"])
    return placed.select(*rows.columns, (F.col("mark") + F.col("offset")).alias(name))


def _opposite(rows: DataFrame, block: int) -> DataFrame:
    """group and opposite: how many pairs of rows x and y order oppositely."""
    rows = _numbered(_numbered(rows, ["x", "y", "id"], "p"), ["y", "x", "id"], "q")
    block_of = lambda c: F.floor(F.col(c) / F.lit(block)).cast("long")
    rows = stored(rows.select("group", "p", "q", block_of("p").alias("p_block"), block_of("q").alias("q_block")), JOB)

    def inside(sort: str, compare: str):
        def count(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"group": [key[0]], "n": [inversions(part.sort_values(sort)[compare].to_numpy())]})

        return count

    in_p = rows.select("group", "p_block", "p", "q").groupBy("group", "p_block").applyInPandas(inside("p", "q"), "group long, n long")
    # Pairs that share both blocks are equal here, so they count only once.
    in_q = rows.select("group", "q_block", "q", "p_block").groupBy("group", "q_block").applyInPandas(inside("q", "p_block"), "group long, n long")

    def across(batches):
        group, seen = None, np.zeros(0, np.int64)
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.group != group:
                    group, seen = row.group, np.zeros(0, np.int64)
                blocks = np.array([c["q_block"] for c in row.cells])
                sizes = np.array([c["n"] for c in row.cells])
                if blocks.max() >= len(seen):
                    seen = np.append(seen, np.zeros(blocks.max() + 1 - len(seen), np.int64))
                later = seen.sum() - np.cumsum(seen)
                found.append((group, int((sizes * later[blocks]).sum())))
                seen[blocks] += sizes
            yield pd.DataFrame(found, columns=["group", "n"])

    cells = rows.groupBy("group", "p_block", "q_block").agg(F.count("*").alias("n"))
    cells = cells.groupBy("group", "p_block").agg(F.collect_list(F.struct("q_block", "n")).alias("cells"))
    between = cells.repartition("group").sortWithinPartitions("group", "p_block").mapInPandas(across, "group long, n long")
    return in_p.unionByName(in_q).unionByName(between).groupBy("group").agg(F.sum(F.col("n").cast(COUNT)).cast(COUNT).alias("opposite"))


def _pairs(n: str) -> Column:
    # n * (n - 1) is even. Products of 19-digit numbers stay exact.
    count = F.col(n).cast("decimal(19,0)")
    return (count * (count - 1).cast("decimal(19,0)")).cast(COUNT)


def rank_correlation(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Kendall's tau-b of x and y in each group: group, n and tau.

    ``rows`` has group (long), id (unique in its group), x and y, none of them null.
    tau is null if all rows tie in x or in y. Memory is bounded by ``block`` rows a
    task, whatever the number of rows or ties.
    """
    rows = stored(rows.select("group", "id", "x", "y"), JOB)

    def tied(*columns: str, name: str) -> DataFrame:
        same = rows.groupBy("group", *columns).agg(F.count("*").alias("n"))
        return same.groupBy("group").agg(F.sum(_pairs("n")).cast(COUNT).alias(name))

    found = rows.groupBy("group").agg(F.count("*").alias("n")).withColumn("all", _pairs("n"))
    for part in (tied("x", name="in_x"), tied("y", name="in_y"), tied("x", "y", name="in_both"), _opposite(rows, block)):
        found = found.join(part, "group")
    # All counts but "opposite" are doubled.
    exact = F.expr("`all` - in_x - in_y + in_both - 4 * opposite").cast("double")
    spread = F.sqrt(F.expr("`all` - in_x").cast("double")) * F.sqrt(F.expr("`all` - in_y").cast("double"))
    return found.select("group", "n", F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), exact / spread))).alias("tau"))
