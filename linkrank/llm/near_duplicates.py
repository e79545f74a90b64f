"""Near-duplicate documents by similarity sketches of their word shingles.

Each document's set of five-word shingles is reduced to a short sketch. Rounds
of hashing throw the shingles into the bins of the sketch until every bin is
filled; the later rounds force one bin each, so filling is guaranteed. Bands of
equal sketch entries propose pairs, and the full sets confirm them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import SubstringHashes, mixed, stored, table
from linkrank.operators.components import component_ids

SHINGLE = 5
#: Two documents are linked if 100 * shared shingles >= SIMILAR * all their shingles.
SIMILAR = 75
BINS, BANDS = 128, 32
#: Counters that give shingles an order from rare to frequent; their number bounds what tasks hold.
COUNTER_BITS = 18


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as a-z."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE, len(words)) - 1
    return np.unique(SubstringHashes(data).between(starts[: len(starts) - last], ends[last:]))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """BINS values of a non-empty set; two sets agree in each with a chance of their similarity."""
    out, empty = np.zeros(BINS, np.uint64), np.ones(BINS, bool)
    for turn in range(2 * BINS):
        drawn = mixed(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        if turn < BINS:
            drawn = np.sort(drawn)  # the bin is in the leading bits, so each bin's smallest value comes first
            bins = (drawn >> np.uint64(57)).astype(np.int64)
            first = np.flatnonzero(np.diff(bins, prepend=-1))
            first = first[empty[bins[first]]]
            out[bins[first]] = drawn[first]
            empty[bins[first]] = False
        elif empty[turn - BINS]:
            out[turn - BINS], empty[turn - BINS] = drawn.min(), False
        if not empty.any():
            break
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of a sketch."""
    rows = values.reshape(BANDS, -1)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(rows.shape[1]):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, n (set size), same (digest of the set, null if empty) and bands of every document."""

    def signed(batches):
        for batch in batches:
            sizes, same, bands = [], [], []
            for text in batch.column("text"):
                found = shingle_hashes(text.as_py())
                sizes.append(len(found))
                same.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(band_keys(sketch(found)) if len(found) else None)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "same", "bands"])

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id long, n long, same binary, bands array<long>")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def similar(batches):
        for batch in batches:
            keep, last, one = [], None, None
            for a, left, right in zip(batch.column("a").to_pylist(), batch.column("left"), batch.column("right")):
                if a != last:
                    last, one = a, shingle_hashes(left.as_py())
                other = shingle_hashes(right.as_py())
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= SIMILAR * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    found = pairs.join(texts.withColumnsRenamed({"doc_id": "b", "text": "right"}), "b")
    found = found.join(texts.withColumnsRenamed({"doc_id": "a", "text": "left"}), "a")
    return stored(found.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long"), "similar")


def _rare_pairs(open_: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of different parts that share a rare shingle; none that is similar enough is missed.

    Two sets that share three quarters of their union share one of the rarest
    quarter (and one more) of either set, in any fixed order of all shingles.
    ``open_`` has doc_id, n and part.
    """
    spark = docs.sparkSession
    texts = stored(docs.select("doc_id", "text").join(open_, "doc_id"), "open-texts")
    slot = lambda hashes: (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)

    def counted(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(total, slot(shingle_hashes(text.as_py())), 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["slot", "n"])

    counts = texts.select("text").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    order = np.zeros(1 << COUNTER_BITS, np.int64)
    order[counts["slot"].to_numpy(np.int64)] = counts["n"]
    held = spark.sparkContext.broadcast(order)

    def rare(batches):
        for batch in batches:
            found, rows, places = [], [], []
            for i, text in enumerate(batch.column("text")):
                hashes = shingle_hashes(text.as_py())
                often = held.value[slot(hashes)]
                first = np.lexsort((hashes, often))[: len(hashes) - -(-SIMILAR * len(hashes) // 100) + 1]
                place = np.flatnonzero(often[first] > 1)  # a shingle that occurs once is shared with none
                first = first[place]
                places.append(place)
                found.append(hashes[first].view(np.int64))
                rows.append(np.full(len(first), i))
            rows = pa.array(np.concatenate(rows) if rows else [], pa.int64())
            columns = [batch.column(c).take(rows) for c in ("doc_id", "n", "part")]
            found, places = (pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (found, places))
            yield pa.RecordBatch.from_arrays([found, places, *columns], ["shingle", "place", "doc_id", "n", "part"])

    rows = stored(texts.mapInArrow(rare, "shingle long, place long, doc_id long, n long, part long"), "rare-shingles")
    split = rows.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("shingle")
    rows = stored(rows.join(stored(split, "split-shingles"), "shingle", "left_semi"), "split-members")
    other = rows.select("shingle", F.col("doc_id").alias("b"), F.col("n").alias("b_n"), F.col("part").alias("b_part"), F.col("place").alias("b_place"))
    # After its first shared shingle, each set must still have as many as the two need to share.
    enough = (100 + SIMILAR) * F.least(F.col("n") - F.col("place"), F.col("b_n") - F.col("b_place")) >= SIMILAR * (F.col("n") + F.col("b_n"))
    across = rows.join(other, "shingle").where((F.col("part") < F.col("b_part")) & enough)
    return stored(across.select(F.col("doc_id").alias("a"), "b").distinct(), "pairs-across")


def _near(a: str, b: str):
    return 100 * F.least(a, b) >= SIMILAR * F.greatest(a, b)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their shingle sets are similar enough; component_id is
    the smallest doc_id that can be reached over links, and the document of that id
    is kept. A text shorter than a shingle is one shingle; null, empty and blank
    texts have none and stay alone. Rows that repeat a doc_id share its component.

    Equal sets are one node from the start. In each band, documents are compared
    with the smallest id of their bucket. Where that leaves a bucket in several
    components, its documents are compared across these wherever they share a rare
    shingle, so no link that would join two components is missed.
    """
    signed = stored(_signed(docs), "shingles")
    sets = signed.where("same is not null").groupBy("same").agg(F.min_by(F.struct("doc_id", "n", "bands"), "doc_id").alias("first"))
    sets = stored(sets.select("same", "first.*"), "shingle-sets")
    banded = sets.select("doc_id", "n", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("size")).where("size > 1").select("band", "head"), "bands")
    members = stored(banded.join(shared, "band"), "band-members")
    heads = sets.select(F.col("doc_id").alias("head"), F.col("n").alias("head_n"))
    pairs = members.where("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"), "n").distinct()
    pairs = stored(pairs, "pairs").join(heads, F.col("a") == F.col("head")).where(_near("n", "head_n")).select("a", "b")
    links = _confirmed(pairs, docs)
    parts = stored(component_ids(links), "parts")

    placed = members.join(parts, members.doc_id == parts.id, "left").select("band", "doc_id", "n", F.coalesce("component", "doc_id").alias("part"))
    placed = stored(placed, "band-parts")
    split = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("band")
    open_ = placed.join(stored(split, "open-bands"), "band", "left_semi").select("doc_id", "n", "part").distinct()
    links = links.unionByName(_confirmed(_rare_pairs(stored(open_, "open-members"), docs), docs))
    parts = stored(component_ids(links), "components")

    of_set = sets.join(parts, sets.doc_id == parts.id, "left").select("same", F.coalesce("component", "doc_id").alias("component"))
    found = signed.select("doc_id", "n", "same").join(stored(of_set, "set-components"), "same", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all columns.

    Texts alone decide, so rows may share a doc_id or have none: copies of a text
    are one group under any ids, and different texts under one id all stay. The row
    with the smallest doc_id is kept, and one without an id only if no other has one.
    Every row without words stays.
    """
    # The key is written with the rows, since it would not be the same if they were read anew.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = stored(near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id"), "row-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(stored(kept.select("_row"), "kept-rows"), "_row", "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(table(spark, base_dir, "documents"))
