"""PageRank rounds on blocks of pages, for teleports that are equal for all pages.

Pages are numbered within blocks, and the links between two blocks are stored once as
positions. A round needs only the rank that every page gained since the last one: each
block adds up what its links carry to each page and sends these sums, and no row for a
link or a page is sorted or hashed again. Gains shrink from round to round. They are
rounded to a fixed unit far below any rank and stored with equal bytes side by side, so
what is sent and written shrinks with them.

A block with very many links has them split over several tasks by target, and its gains
are copied for each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.rounds import RoundStore, in_place

#: Pages in a block, on average at most.
BLOCK = 1 << 19
#: Gains are rounded to 2 to the power of minus FINEST, or the mean rank times 2 to that of minus DIGITS if that is less.
DIGITS, FINEST = 40, 56
GAINS = "block long, part long, splits int, gains binary, moved double, leaked double"


def packed(values: np.ndarray, unit: float) -> bytes:
    """``values`` as multiples of ``unit`` (exact if 0), first all first bytes, then all second ones and so on."""
    rounded = np.rint(values / unit) * unit if unit else values
    return np.ascontiguousarray(rounded, "<f8").view("u1").reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(8, -1).T).view("<f8").ravel()


def placed_pages(pages: DataFrame, groups: list, copies: int) -> DataFrame:
    """``pages`` (groups..., id, leak, outdeg) with part (the number of the group), block, pos in it and p, the teleport weight."""
    before = Window.orderBy(*(groups or [F.lit(0)]))  # one row for each group
    counts = pages.groupBy(*groups).agg(F.count("*").alias("n")).where("n > 0").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    counts = counts.withColumn("part", F.row_number().over(before).cast("long"))
    counts = counts.withColumn("first", F.sum("blocks").over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.col("blocks"))
    known = pages.join(F.broadcast(counts), groups) if groups else pages.crossJoin(F.broadcast(counts))
    known = known.withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), "blocks"))
    pos = F.row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    return known.select(*groups, "id", "part", "block", pos.alias("pos"), "leak", F.coalesce("outdeg", F.lit(0)).alias("outdeg"), (1 / (F.col("n") * copies)).alias("p"))


def _first_gains(key: tuple, pages: pd.DataFrame) -> pd.DataFrame:
    pages = pages.sort_values("pos")
    rank, leak = pages["rank"].to_numpy(), pages["leak"].to_numpy()
    one = pages.iloc[0]
    return pd.DataFrame({"block": [key[0]], "part": [one["part"]], "splits": [one["splits"]], "gains": [packed(rank, 0)], "moved": [abs(rank).sum()], "leaked": [rank @ leak], "p": [one["p"]], "leak": [leak.tobytes()]})


def _cells(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
    """The links from one block to each other, by target; and out-degrees in a row for block -1."""
    links = links.iloc[np.lexsort((links["to_pos"], links["to_block"]))]
    source, block, target = (links[c].to_numpy() for c in ("pos", "to_block", "to_pos"))
    degrees = np.ones(source.max() + 1, np.int64)
    degrees[source] = links["outdeg"]
    rows = [(*key, -1, degrees.tobytes(), b"", b"")]
    edges = np.flatnonzero(np.diff(block)) + 1
    for low, high in zip([0, *edges], [*edges, len(block)]):
        starts = np.append(0, np.flatnonzero(np.diff(target[low:high])) + 1)
        rows.append((*key, block[low], source[low:high].astype("i4").tobytes(), starts.astype("i4").tobytes(), target[low:high][starts].astype("i4").tobytes()))
    return pd.DataFrame(rows, columns=["block", "split", "to_block", "links", "starts", "targets"])


def _sender(unit: float):
    def send(key: tuple, cells: pd.DataFrame, gains: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(cells):
            cells = cells.sort_values("to_block")
            degrees = np.frombuffer(cells["links"].iloc[0], np.int64)
            share = unpacked(gains["gains"].iloc[0])[: len(degrees)] / degrees
            for cell in cells.iloc[1:].itertuples():
                sums = np.add.reduceat(share[np.frombuffer(cell.links, "i4")], np.frombuffer(cell.starts, "i4"))
                rows.append((cell.to_block, *key, packed(sums, unit)))
        return pd.DataFrame(rows, columns=["to_block", "block", "split", "sums"])

    return send


def _receiver(a: float, unit: float, dangling: dict, first: bool):
    def receive(key: tuple, known: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        # Both sides have a row for each cell; that of block -1 is about the pages themselves.
        known, sent = known.sort_values(["block", "split"]), sent.sort_values(["block", "split"])
        page = known.iloc[0]
        leak = np.frombuffer(page["targets"])
        new = np.zeros(len(leak))
        sums = sent["sums"][sent["block"] >= 0]
        if len(sums):
            targets = np.concatenate([np.frombuffer(t, "i4") for t in known["targets"].iloc[1:]])
            new = np.bincount(targets, np.concatenate([unpacked(s) for s in sums]), len(leak))
        new = (1 - a) * (new + dangling[page["part"]] * page["p"])
        if first:
            new += a * page["p"] - unpacked(sent["sums"].iloc[0])
        new = np.rint(new / unit) * unit
        return pd.DataFrame({"block": [key[0]], "part": [page["part"]], "splits": [page["splits"]], "gains": [packed(new, 0)], "moved": [abs(new).sum()], "leaked": [new @ leak]})

    return receive


def _added(key: tuple, rounds: pd.DataFrame) -> pd.DataFrame:
    rank = 0
    for gains in rounds.sort_values("round")["gains"]:
        rank = rank + unpacked(gains)
    return pd.DataFrame({"block": key[0], "pos": np.arange(len(rank), dtype="i4"), "rank": rank})


def block_rounds(
    store: RoundStore, links: DataFrame, pages: DataFrame, groups: list, start: DataFrame | None, *,
    iterations: int, teleport: float, copies: int, cap: int, tolerance: float | None,
) -> tuple[DataFrame, int, list]:
    """The ranks (groups..., id, rank), the number of rounds run and the dangling mass that each of them used.

    ``links`` has groups, src and dst, a row for each share; ``pages`` groups, id, leak
    and outdeg. The mass is summed over all groups. A job goes on after the last round in
    ``store``.
    """
    spark = store.spark
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = store.save_or_load("placed", lambda: placed_pages(pages, groups, copies))
    splits = placed.groupBy("block").agg(F.greatest(F.lit(1), F.ceil(F.sum("outdeg") / cap)).cast("int").alias("splits"))

    def first() -> DataFrame:
        ranked = placed.withColumn("rank", F.col("p"))
        if start is not None:
            ranked = placed.join(start.select(*groups, "id", "rank"), [*groups, "id"], "left").fillna(0.0, ["rank"])
        ranked = ranked.select("block", "part", "pos", "leak", "p", "rank").join(F.broadcast(splits), "block")
        return ranked.groupBy("block").applyInPandas(_first_gains, f"{GAINS}, p double, leak binary")

    def cells() -> DataFrame:
        source = placed.select(*groups, F.col("id").alias("src"), "block", "pos", "outdeg")
        target = placed.select(*groups, F.col("id").alias("dst"), F.col("block").alias("to_block"), F.col("pos").alias("to_pos"))
        both = links.join(source, [*groups, "src"]).join(target, [*groups, "dst"]).join(F.broadcast(splits), "block")
        both = both.select("block", F.pmod(F.xxhash64("to_block", "to_pos"), "splits").cast("int").alias("split"), "pos", "outdeg", "to_block", "to_pos")
        return both.groupBy("block", "split").applyInPandas(_cells, "block long, split int, to_block long, links binary, starts binary, targets binary")

    blocks = store.save_or_load("blocks", first)
    linked = store.save_or_load("cells", cells)
    outward = in_place(linked.select("block", "split", "to_block", "links", "starts"), parts, ["block", "split"])
    own = blocks.select(F.col("block").alias("to_block"), F.lit(-1).cast("long").alias("block"), F.lit(0).alias("split"), F.col("leak").alias("targets"), "part", "splits", "p")
    inward = in_place(linked.where("to_block >= 0").select("to_block", "block", "split", "targets").unionByName(own, allowMissingColumns=True), parts, ["to_block"])

    def totals(gains: DataFrame) -> tuple[dict, float]:
        """What pages without links gained in each group, and how much all ranks moved."""
        found = gains.groupBy("part").agg(F.sum("leaked").alias("leaked"), F.sum("moved").alias("moved")).collect()
        return {r.part: r.leaked * copies for r in found}, math.fsum(r.moved for r in found)

    state = blocks.select("block", "part", "splits", "gains", "moved", "leaked")
    tables, leaked = [state], [totals(state)[0]]
    least = blocks.agg(F.min("p")).first()[0] or 1.0
    unit = 2.0 ** -max(FINEST, DIGITS + math.ceil(-math.log2(least)))
    t = min(store.last_round(), iterations)
    change = math.inf
    for done in range(1, t + 1):
        state = store.load(f"round-{done:05d}")
        tables.append(state)
        record = store.finished(f"round-{done:05d}")
        leaked.append({int(k): v for k, v in record["leaked"].items()})
        change = record["change"]
    while t < iterations and not (tolerance is not None and change < tolerance):
        t += 1
        copied = state.select("block", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"), "gains")
        send = _sender(unit if t > 1 else 0)
        sent = outward.groupBy("block", "split").cogroup(copied.groupBy("block", "split")).applyInPandas(send, "to_block long, block long, split int, sums binary")
        if t == 1:
            sent = sent.unionByName(state.select(F.col("block").alias("to_block"), F.lit(-1).cast("long").alias("block"), F.lit(0).alias("split"), F.col("gains").alias("sums")))
        receive = _receiver(teleport, unit, leaked[-1], t == 1)
        gains = inward.groupBy("to_block").cogroup(sent.groupBy("to_block")).applyInPandas(receive, GAINS)
        state = store.save(f"round-{t:05d}-data", gains)
        more, change = totals(state)
        store.note(f"round-{t:05d}", f"round-{t:05d}-data", {"change": change, "leaked": more})
        tables.append(state)
        leaked.append(more)
    outward.unpersist()
    inward.unpersist()

    def ranks() -> DataFrame:
        every = tables[0].select("block", "gains", F.lit(0).alias("round"))
        for i, table in enumerate(tables[1:], 1):
            every = every.unionByName(table.select("block", "gains", F.lit(i).alias("round")))
        found = every.groupBy("block").applyInPandas(_added, "block long, pos int, rank double")
        return placed.select(*groups, "id", "block", "pos").join(found, ["block", "pos"]).select(*groups, "id", "rank")

    mass = np.cumsum([math.fsum(m.values()) for m in leaked]).tolist()
    return store.save_or_load(f"ranks-{t:05d}", ranks), t, mass[:t]
