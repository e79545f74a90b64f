"""Remove byte strings that occur more than once in a corpus.

Every 200-byte string contains an anchor: the place whose 48-byte hash is the
smallest in it. Equal strings have equal anchors in the same place, so only text
around anchors that occur again can repeat. That text is dealt out by anchor.
Each shard sorts the suffixes of its part by refinement (Larsson and Sadakane)
until 200 bytes decide, and suffixes that are then still equal are repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import SubstringHashes, mixed, stored, table

LENGTH = 200
GRAM = 48
#: How far before an anchor a string with it can start.
REACH = LENGTH - GRAM
#: Suffixes that one array holds: places, ranks and keys of this range fit a 64-bit number together.
BITS = 21
#: Anchors with more surroundings than this are dealt to several shards, which are compared pair by pair.
SHARD = 2048
_FLUSH = 600_000


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, anchor hashes and hashes of the surroundings of a text's anchors."""
    n = len(data)
    if n < LENGTH:
        return (np.empty(0, np.int64),) * 3
    hashes = SubstringHashes(data)
    grams = hashes.windows(GRAM)
    low = np.uint64(0xFFFFFFFF)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # ties go to the first place
    width = 1
    while width * 2 <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) & low
    places = least[np.flatnonzero(np.diff(least, prepend=low))].astype(np.int64)
    start, end = np.maximum(places - REACH, 0), np.minimum(places + LENGTH, n)
    around = mixed(hashes.between(start, end) + (places - start).astype(np.uint64))
    return places, grams[places].view(np.int64), around.view(np.int64)


def equal_suffixes(data: np.ndarray, length: int, label: np.ndarray | None = None, room: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``length`` bytes occur at another place, and a class number of these bytes.

    Suffixes are sorted by their first bytes; then the depth doubles in each pass, by
    the ranks that the suffixes further on have already, and suffixes that stand alone
    drop out. Places near the end are compared as far as data goes.
    With a ``label`` (below 2 ** 27) for each place, only places of one label are
    compared; labels must be such that places with equal ones still have equal ones
    any number of bytes further on. Suffixes drop out where ``room`` is below the depth.
    More than 2 ** BITS bytes are an error, as places and ranks would overlap.
    """
    if len(data) > 1 << BITS:
        raise ValueError(f"{len(data)} bytes are too many to sort at once")
    n, index, mask = len(data), np.uint64(BITS), np.uint64((1 << BITS) - 1)
    # A key has 43 bits.
    key, depth = (np.zeros(n, np.uint64), 5) if label is None else (label.astype(np.uint64), 2)
    padded = np.append(data, np.zeros(8, np.uint8))
    for i in range(depth):
        key = (key << np.uint64(8)) | padded[i : i + n]
    rank, active = np.zeros(n + length, np.uint64), np.arange(n)
    parent = np.zeros(n, np.uint64)
    while True:
        packed = np.sort((key << index) | np.arange(len(active), dtype=np.uint64))
        order = (packed & mask).astype(np.int64)
        active, parent, packed = active[order], parent[order], packed >> index
        new = np.append(True, packed[1:] != packed[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))
        born = np.append(True, parent[1:] != parent[:-1])
        parent = parent + (first - np.maximum.accumulate(np.where(born, np.arange(len(active)), 0))).astype(np.uint64)
        rank[active] = parent
        alone = new & np.append(new[1:], True)
        active, parent = active[~alone], parent[~alone]
        if depth == length or not len(active):
            return active, parent.astype(np.int64)
        step = min(depth, length - depth)
        depth += step
        if room is not None:
            fits = room[active] >= depth
            active, parent = active[fits], parent[fits]
            if not len(active):
                return active, parent.astype(np.int64)
        key = (parent << index) | rank[active + step]


def repeated_starts(parts: list[bytes], lefts: np.ndarray, groups: np.ndarray):
    """For each part, the offsets before its anchor at which repeated strings start, as (part, low, high).

    Parts are the surroundings of anchors; ``lefts`` says where the anchors stand
    in them. Strings are compared within a group, at the same distance from the
    anchor, so that one place is never compared with itself.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    # Where each byte stands before its part's anchor, and how far it is from the part's end.
    before = np.repeat(lefts + ends - sizes, sizes) - np.arange(len(data))
    room = np.repeat(ends, sizes) - np.arange(len(data))
    places, _ = equal_suffixes(data, LENGTH, np.repeat(groups, sizes) * (2 * LENGTH) + before + LENGTH, room)
    places = places[before[places] >= 0]
    part, before = np.searchsorted(ends, places, "right"), before[places]
    part, before = np.divmod(np.sort(part * LENGTH + before), LENGTH)
    edge = np.append(True, (part[1:] != part[:-1]) | (before[1:] != before[:-1] + 1)) if len(part) else np.empty(0, bool)
    last = np.append(edge[1:], True) if len(part) else edge
    return part[edge], before[edge], before[last]


def _text_rows(docs: DataFrame) -> DataFrame:
    # The hash tells rows apart that share a doc_id but not their text.
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))


def _anchor_rows(texts: DataFrame) -> DataFrame:
    lists = pa.list_(pa.int64())

    def found(batches):
        for batch in batches:
            columns = [[], [], []]
            for text in batch.column("text"):
                for column, values in zip(columns, anchors(np.frombuffer(text.as_py().encode("utf-8"), np.uint8))):
                    column.append(values)
            arrays = [pa.array(c, lists) for c in columns]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *arrays], ["doc_id", "text_hash", "place", "anchor", "around"])

    rows = texts.mapInArrow(found, "doc_id long, text_hash long, place array<long>, anchor array<long>, around array<long>")
    return stored(rows, "anchors").select("doc_id", "text_hash", F.explode(F.arrays_zip("place", "anchor", "around")).alias("x")).select("doc_id", "text_hash", "x.*")


def _surroundings(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """anchor, around, left and part (the text itself) for one place of each kind of surroundings."""
    where = F.collect_list(F.struct("place", "anchor", "around"))
    asked = wanted.groupBy("doc_id", "text_hash").agg(where.alias("asked"))

    def cut(batches):
        for batch in batches:
            rows = []
            for text, asked in zip(batch.column("text"), batch.column("asked").to_pylist()):
                data = text.as_py().encode("utf-8")
                for x in asked:
                    start = max(0, x["place"] - REACH)
                    rows.append((x["anchor"], x["around"], x["place"] - start, data[start : x["place"] + LENGTH]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)], ["anchor", "around", "left", "part"])

    return texts.join(asked, ["doc_id", "text_hash"]).select("text", "asked").mapInArrow(cut, "anchor long, around long, left long, part binary")


def _compared(parts: DataFrame) -> DataFrame:
    """anchor, around, low and high: where repeated strings start before the anchor."""
    large = parts.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SHARD)
    large = stored(large.select(F.col("anchor").alias("large"), F.ceil(F.col("n") / SHARD).cast("int").alias("shards")), "large-anchors")
    dealt = parts.join(large, F.col("anchor") == F.col("large"), "left").withColumn("shards", F.coalesce("shards", F.lit(1))).drop("large")
    shard = F.pmod(F.xxhash64("around"), F.col("shards")).cast("int")
    dealt = dealt.withColumn("shard", shard).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    pair = F.xxhash64("anchor", F.least("shard", "with"), F.greatest("shard", "with"))
    dealt = dealt.select(pair.alias("pair"), "anchor", "around", "left", "part")

    def refined(batches):
        # The last pair begins at held[begun]; the ones before it have ``earlier`` bytes.
        held, size, begun, earlier = [], 0, 0, 0

        def found(rows):
            pairs, names, arounds, lefts, parts = zip(*rows)
            groups = np.unique(np.array(pairs), return_inverse=True)[1]
            i, low, high = repeated_starts(parts, np.array(lefts), groups)
            names, arounds = np.array(names), np.array(arounds)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (names[i], arounds[i], low, high)], ["anchor", "around", "low", "high"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != held[-1][0]:
                    if size > _FLUSH:
                        yield found(held)
                        held, size = [], 0
                    begun, earlier = len(held), size
                if begun and size + len(row[4]) > 1 << BITS:
                    yield found(held[:begun])
                    held, size, begun = held[begun:], size - earlier, 0
                held.append(row)
                size += len(row[4])
        if held:
            yield found(held)

    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(refined, "anchor long, around long, low long, high long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, text and spans (byte ranges that repeat: start, end) of every document.

    A byte is in a span if a 200-byte string that covers it also starts at any other
    place of the corpus, in the same text or another. Strings don't cross documents.
    Null texts are empty; texts of under 200 bytes have no spans; repeated rows
    repeat each other.
    """
    texts = _text_rows(docs)
    places = _anchor_rows(texts)
    again = places.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") < F.max("around")).alias("varied")).where("n > 1")
    again = stored(again.select("anchor", "varied"), "shared-anchors")
    places = stored(places.join(again, "anchor"), "shared-places")
    # Where all surroundings of an anchor are equal, or equal ones occur twice, they repeat as a whole.
    kinds = places.where("varied").groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "place")).alias("at"))
    kinds = stored(kinds.select("anchor", "around", "n", "at.*"), "surroundings")
    ranges = F.collect_set(F.struct("low", "high"))
    compared = stored(_compared(_surroundings(kinds, texts)), "repeats").join(kinds.where("n = 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    compared = compared.groupBy("anchor", "around").agg(ranges.alias("ranges"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(REACH).cast("long").alias("high")))
    varied = stored(compared.unionByName(kinds.where("n > 1").select("anchor", "around", whole.alias("ranges"))), "ranges")
    found = places.where("varied").select("doc_id", "text_hash", "place", "anchor", "around").join(varied, ["anchor", "around"]).select("doc_id", "text_hash", "place", "ranges")
    found = found.unionByName(places.where("not varied").select("doc_id", "text_hash", "place", whole.alias("ranges")))
    by_text = found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("place", "ranges")).alias("found"))

    def merged(batches):
        for batch in batches:
            spans = []
            for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
                size = len(text.as_py().encode("utf-8")) if found else 0
                out = []
                for start, end in sorted((max(0, x["place"] - r["high"]), min(size, x["place"] - r["low"] + LENGTH)) for x in found or () for r in x["ranges"]):
                    if out and start <= out[-1][1]:
                        out[-1][1] = max(out[-1][1], end)
                    else:
                        out.append([start, end])
                spans.append([{"start": a, "end": b} for a, b in out])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(spans, kind)], ["doc_id", "text", "spans"])

    rows = texts.join(by_text, ["doc_id", "text_hash"], "left").select("doc_id", "text", "found")
    return rows.mapInArrow(merged, "doc_id long, text string, spans array<struct<start:long,end:long>>")


def _kept(data: bytes, spans: list[dict]) -> bytes:
    at, out = 0, []
    for span in spans:
        out.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*out, data[at:]])


def unrepeated_documents(docs: DataFrame) -> DataFrame:
    """The documents without their repeated spans, with all columns; n_chars follows the text.

    Documents of which nothing is left are dropped. A character that a span cuts
    goes with the span.
    """
    spans = repeated_spans(docs).where("size(spans) > 0").groupBy("doc_id", F.xxhash64("text").alias("_hash")).agg(F.first("spans").alias("_spans"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
            out.append(_kept(text.encode("utf-8"), cuts).decode("utf-8", "ignore") if cuts else text)
        return pa.array(out, pa.string())

    names = docs.columns
    rows = docs.withColumn("_hash", F.xxhash64("text")).join(spans, ["doc_id", "_hash"], "left")
    rows = rows.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans")))
    if "n_chars" in names:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.where("_spans is null or length(text) > 0").select(*names)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""

    def summed(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_py().encode("utf-8")
                rows.append((len(data), sum(s["end"] - s["start"] for s in spans), len(spans), hashlib.sha256(_kept(data, spans)).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeated_spans(table(spark, base_dir, "documents")).mapInArrow(summed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
