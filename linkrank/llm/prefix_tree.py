"""The tree of beginnings that conversations share, with totals for every subtree.

A node stands for a sequence of turns that some conversation begins with. Totals
over subtrees come from a centroid decomposition of the tree. First, nodes that
part heavy subtrees cut it into components of bounded size, none of which needs
more than one task. What the components add up to makes a small tree of the cuts,
whose totals are added to the components' lower ends. In both, a component is
split at its centroid again and again: what lies below the centroid counts for
each node on the path from there to the top.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.common import stored

#: Components have about so many nodes, or the square root of all turns if that is more.
COMPONENT = 1 << 12
#: Rows of whole components that a task works on at once.
_HELD = 1 << 17
_ROOT = hashlib.md5(b"0,0,0").hexdigest()


def subtree_sums(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every node of a forest the sums of ``values`` (nodes x measures) over its subtree.

    ``parent`` has the place of each node's parent, which comes first, or -1.
    """
    n, up = len(parent), parent.tolist()
    size, place, room, free = [1] * n, [0] * n, [0] * n, 0
    for i in range(n - 1, -1, -1):
        if up[i] >= 0:
            size[up[i]] += size[i]
    # Numbered depth first, every subtree is a range.
    for i, p in enumerate(up):
        if p < 0:
            place[i], free = free, free + size[i]
        else:
            place[i] = room[p]
            room[p] += size[i]
        room[i] = place[i] + 1
    place = np.array(place, np.int64)
    order = np.argsort(place)
    end, part = np.arange(n) + np.array(size, np.int64)[order], np.array(size, np.int64)[order]
    above = np.where(parent[order] >= 0, place[parent[order]], -1)
    values, sums = values[order], np.zeros_like(values)
    top = np.maximum.accumulate(np.where(above < 0, np.arange(n), 0))
    live = np.arange(n)
    while len(live):
        # Half of a component or more lies below each node from the top to the centroid, and below no other.
        heavy = live[2 * part[live] >= part[top[live]]]
        last = np.flatnonzero(np.append(np.diff(top[heavy]) != 0, True))
        centres, component = heavy[last], np.searchsorted(top[heavy[last]], top[live])
        centre = centres[component]
        below = (live >= centre) & (live < end[centre])
        totals = np.add.reduceat(values[live[below]], np.flatnonzero(np.diff(component[below], prepend=-1)))
        path = np.searchsorted(top[centres], top[heavy])
        sums[heavy] += totals[path]
        part[heavy] -= np.where(heavy == centres[path], 0, part[centres[path]])
        # The centroid is done; its children and what is left above it are components of their own.
        under = below & (live != centre)
        rest, its = live[under], centre[under]
        top[rest] = rest[np.maximum.accumulate(np.where(above[rest] == its, np.arange(len(rest)), 0))]
        live = np.concatenate([live[~below], rest])
        live = live[np.lexsort([live, top[live]])]
    found = np.empty_like(sums)
    found[order] = sums
    return found


def _carried(rows: DataFrame, total, name: str) -> DataFrame:
    """Add ``total`` of a conversation's earlier parts, if it has any."""
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(total.alias("x"))
    # Parts are ranges, so no more than one conversation goes on in each.
    parts = parts.withColumn(name, (F.last("x", True) if name == "top" else F.sum("x")).over(before)).where(F.col(name).isNotNull()).drop("x")
    return rows.join(F.broadcast(parts), ["conv_id", "part"], "left")


def prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, part, depth, key, parent and size (bytes of the text) of every turn: what the conversation is up to there.

    Sorting goes by conversation and turn together, and running sums are carried
    from part to part, so a very long conversation takes several tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    slim = stored(slim.repartitionByRange("conv_id", "turn", "a", "b").withColumn("part", F.spark_partition_id()), "turns")
    here = Window.partitionBy("part", "conv_id")
    placed = _carried(slim, F.count("*"), "earlier").withColumn("depth", F.row_number().over(here.orderBy(F.asc_nulls_first("turn"), "a", "b")) + F.coalesce("earlier", F.lit(0)))
    placed = placed.select("conv_id", "part", "depth", "size", *(F.xxhash64(F.lit(i), "depth", "a", "b").cast("decimal(38,0)").alias(f"h{i}") for i in (1, 2)))
    placed = stored(placed, "placed-turns")
    for i in (1, 2):
        running = F.sum(f"h{i}").over(here.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0))
        placed = _carried(placed, F.sum(f"h{i}"), "earlier").withColumn(f"s{i}", running + F.coalesce("earlier", F.lit(0))).drop("earlier")
    key = F.md5(F.concat_ws(",", "depth", "s1", "s2"))
    parent = F.md5(F.concat_ws(",", F.col("depth") - 1, F.col("s1") - F.col("h1"), F.col("s2") - F.col("h2")))
    return placed.select("conv_id", "part", F.col("depth").cast("long").alias("depth"), key.alias("key"), parent.alias("parent"), "size")


def joined_digests(ids: DataFrame) -> DataFrame:
    """key and digest: SHA-256 of the comma-joined numbers (column ``id``) of each key, in ascending order.

    Long lists are joined piece by piece in many tasks; only the pieces meet.
    """

    def pieces(batches):
        for batch in batches:
            keys, numbers = batch.column("key").to_pylist(), batch.column("id").to_pylist()
            starts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            rows = [(keys[a], numbers[a], ",".join(map(str, numbers[a:b]))) for a, b in zip(starts, [*starts[1:], len(keys)])]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["key", "id", "text"]), pa.schema([("key", pa.string()), ("id", pa.int64()), ("text", pa.string())]), preserve_index=False)

    def digests(batches):
        now, state = None, None
        done = lambda found: pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.string()), pa.array([d for _, d in found], pa.string())], ["key", "digest"])
        for batch in batches:
            found = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if key == now:
                    state.update(b"," + text.encode())
                else:
                    found += [(now, state.hexdigest())] if now else []
                    now, state = key, hashlib.sha256(text.encode())
            yield done(found)
        if now:
            yield done([(now, state.hexdigest())])

    joined = ids.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(pieces, "key string, id long, text string")
    return joined.repartition("key").sortWithinPartitions("key", "id").select("key", "text").mapInArrow(digests, "key string, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns go by their number, null first;
    those of equal numbers by a hash of what they say. A null role or text is empty,
    and rows without conv_id are left out. ``conversations`` (conv_id) may add some
    that have no turns. Without conversations there are no rows.

    conv_id is the smallest conversation that begins so, depth the number of turns,
    and parent_conv_id the conv_id of the beginning one turn shorter (null for the
    empty one). n_convs counts the conversations and n_children the beginnings one
    turn longer. n_leaves counts the beginnings in the subtree that none goes on
    from, and saved_tokens adds up the bytes of last turns there that need not be
    stored again. ends_sha256 is a digest of the conversations that end here.
    """
    rows = stored(prefixes(turns), "prefixes")
    known = rows.select("conv_id")
    known = known if conversations is None else known.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    lengths = rows.groupBy("conv_id").agg(F.count("*").alias("length"))
    lengths = stored(known.distinct().join(lengths, "conv_id", "left").na.fill(0), "conversations")
    roots = lengths.select("conv_id", F.lit(-1).alias("part"), F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("size"), "length")
    rows = stored(rows.join(lengths, "conv_id").unionByName(roots), "prefixes")
    limit = max(COMPONENT, isqrt(rows.count()))

    # The weight of a node is the number of turns at and below it, which each conversation knows.
    nodes = rows.groupBy("key", "parent").agg(F.sum(F.col("length") - F.col("depth") + 1).alias("weight")).where(F.col("weight") > limit)
    heavy = stored(nodes.select("key", "parent", F.floor((F.col("weight") - 1) / limit).alias("level")), "heavy-nodes")
    heaviest = heavy.groupBy(F.col("parent").alias("key")).agg(F.max("level").alias("below"))
    # Cuts are nodes that lose a level to all their children; there are fewer than two for each component of full size.
    cuts = heavy.join(heaviest, "key", "left").where("below is null or level > below").select("key")
    cuts = stored(cuts, "cuts")
    is_top = rows.join(F.broadcast(cuts.select(F.col("key").alias("parent"), F.lit(True).alias("cut"))), "parent", "left")
    marked = is_top.withColumn("own", F.when(F.col("cut"), F.struct("depth", "key")))
    so_far = Window.partitionBy("part", "conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    marked = _carried(marked, F.max("own"), "top").withColumn("top", F.coalesce(F.max("own").over(so_far), "top"))
    nodes = marked.groupBy("key", "parent", "depth", "size", F.coalesce("top.key", F.lit(_ROOT)).alias("component")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (F.max("length") == F.col("depth")).alias("leaf"))
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")).withColumn("leaf", F.col("leaf").cast("long")), "nodes")
    held = turns.sparkSession.sparkContext.broadcast(_below_cuts(nodes, cuts))

    def finished(batches):
        below = held.value
        waiting = None
        for batch in batches:
            waiting = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            if len(waiting) > _HELD:
                component = waiting.column("component")
                whole = pa.compute.index(component, component[-1]).as_py()
                if whole:
                    yield from _finish(waiting.slice(0, whole), below)
                    waiting = waiting.slice(whole)
        if waiting is not None:
            yield from _finish(waiting, below)

    schema = "key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    found = nodes.repartition("component").sortWithinPartitions("component", "depth").mapInArrow(finished, schema)
    ends = joined_digests(rows.where("depth = length").select("key", F.col("conv_id").alias("id")))
    return found.join(ends, "key", "left").select(*found.columns[1:], F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _below_cuts(nodes: DataFrame, cuts: DataFrame) -> dict[str, tuple]:
    """For every cut: its conv_id, children, and the leaves and savings below it."""
    at_cut = nodes.join(F.broadcast(cuts), "key", "left_semi").select("component", F.col("key").alias("cut"), "conv_id")
    sums = nodes.groupBy("component").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    tops = nodes.where("key = component").select("component", F.col("parent").alias("up"))
    parts = stored(tops.join(sums, "component").join(F.broadcast(at_cut), "component", "left"), "components")
    ends = parts.where("cut is null and up is not null").groupBy("up").agg(F.count("*").alias("n"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).collect()
    inner = {r.cut: r for r in parts.where("cut is not null").collect()}

    def level(cut):
        steps = 0
        while cut is not None:
            cut, steps = inner[cut].up, steps + 1
        return steps

    order = sorted(inner, key=level)
    place = {cut: i for i, cut in enumerate(order)}
    parent = np.array([place.get(inner[cut].up, -1) for cut in order], np.int64)
    own = np.array([(0, inner[cut].leaf, inner[cut].saved) for cut in order], np.int64).reshape(-1, 3)
    values = own.copy()
    for r in ends:
        values[place[r.up]] += (r.n, r.leaf, r.saved)
    below = subtree_sums(parent, values) - own
    children = values[:, 0] + np.bincount(parent[parent >= 0], minlength=len(order))
    return {cut: (inner[cut].conv_id, int(children[i]), int(below[i, 1]), int(below[i, 2])) for i, cut in enumerate(order)}


def _finish(part: pa.Table, below: dict[str, tuple]):
    """Totals of the nodes of whole components."""
    keys, parents = part.column("key").to_pandas(), part.column("parent").to_pandas()
    conv_id = part.column("conv_id").to_numpy()
    depth = part.column("depth").to_numpy()
    order = np.argsort(depth, kind="stable")
    place = pd.Index(keys.iloc[order]).get_indexer(parents.iloc[order].fillna(""))
    place[(keys == part.column("component").to_pandas()).to_numpy()[order]] = -1
    values = np.stack([part.column("leaf").to_numpy(), part.column("saved").to_numpy()], 1)[order]
    children = np.bincount(place[place >= 0], minlength=len(order))
    parent_conv = pd.array(conv_id[order][place], "Int64")
    for i in np.flatnonzero(place < 0):
        up = parents.iloc[order[i]]
        parent_conv[i] = below[up][0] if up else pd.NA
    for i in np.flatnonzero(keys.iloc[order].isin(below.keys())) if below else ():
        _, more, leaves, saved = below[keys.iloc[order[i]]]
        children[i] += more
        values[i] += (leaves, saved)
    totals = subtree_sums(place, values)
    columns = [pa.array(keys.iloc[order]), *map(pa.array, (conv_id[order], depth[order])), pa.array(parent_conv), part.column("n_convs").take(pa.array(order)).combine_chunks(), *map(pa.array, (children, totals[:, 0], totals[:, 1]))]
    yield pa.RecordBatch.from_arrays(columns, ["key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])
