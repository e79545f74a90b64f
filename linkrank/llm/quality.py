"""Judge text quality by perplexity under a word model of trusted text.

An interpolated modified Kneser-Ney model of word pairs is fitted on trusted
documents. Words and pairs go by 64-bit hashes, and all of them count. Their
table grows with the documents, so it is never held whole: the words and pairs
of the texts are dealt to the shards of the table, looked up there, and summed
per document. Trusted documents that the model has not seen set the highest
perplexity that each language may have.

A probability is a sum of logarithms: that of an unseen word, what the word alone
gains over it, what the context leaves to words it was not seen with, and the gain
of the pair. So the table has one number for each word and pair, and what is not
in it adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import SubstringHashes, discard, mixed, stored, table
from linkrank.llm.words import groups

#: So many of the most frequent words and pairs are held by every task; all others are looked up in shards.
FREQUENT = 1 << 20
#: The counts of so many frequent words go to every task, so that only pairs with a rarer word are shuffled to meet theirs.
FREQUENT_WORDS = 1 << 17
#: Every task holds a filter of two to this power bits, which spares most lookups of what is not in the table.
FILTER_BITS = 27
_SLICE = 1 << 16
#: Documents are scored in so many rounds, since what a round sends to the shards lies on the executors' disks until it ends.
ROUNDS = 2
#: Inside a shard, keys go by so many of their bytes. Of a million keys there, one in a million others is taken for one of them.
_KEY_BYTES = 5
#: One in so many trusted documents is kept from the model, to set the thresholds.
HELD_OUT = 5
#: Documents pass up to this quantile of the held-out ones of their language, times the margin.
QUANTILE, MARGIN = 0.995, 1.3
#: Every text is scored with so many words of average trusted text added, so that a few odd words don't condemn a short one.
ADDED = 60
#: The table has so many shards for each million documents that are scored.
SHARDS = 32
#: Up to so many ids of trusted documents are held by every task; more are joined.
BROADCAST_IDS = 1_000_000
#: Documents that are read at once, at most; long texts make smaller groups.
_READ = 2000


@dataclass
class WordModel:
    """What every task holds of the model; its size is bounded by the constants above."""

    unseen: float  # log2 probability of a word that the model has not seen
    keys: np.ndarray  # the most frequent words and pairs, sorted, and their gains
    gains: np.ndarray
    filter: np.ndarray  # a bit for the leading bits of each key of the table


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(" ".join(words).encode("utf-8"), np.uint8)
    ends = np.append(np.flatnonzero(data == 32), len(data))
    return SubstringHashes(data).between(np.append(0, ends[:-1] + 1), ends)


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """64-bit hashes of word pairs. After the last word of a text stands 0."""
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + after)


def text_keys(words: np.ndarray) -> np.ndarray:
    """The keys whose gains make up a text's probability: each word, and its pair with what follows."""
    return np.stack([words, pair_keys(words, np.append(words[1:], np.uint64(0)))], 1).ravel()


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4.

    Half is taken off where small tables lack some of these.
    """
    off = [0.0]
    for i in (1, 2, 3):
        known = seen[0] and seen[i - 1] and seen[i]
        taken = i - (i + 1) * seen[0] / (seen[0] + 2 * seen[1]) * seen[i] / seen[i - 1] if known else i / 2
        off.append(float(np.clip(taken, 0.1, i - 0.1)))
    return np.array(off)


def lookup(keys: np.ndarray, gains: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the asked keys are in the sorted ones, and the gains of these."""
    if not len(keys):
        return np.zeros(len(asked), bool), np.empty(0, np.float32)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    there = keys[at] == asked
    return there, gains[at[there]]


def shortened(keys: np.ndarray) -> bytes:
    """The low bytes of keys."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()


def restored(data: bytes) -> np.ndarray:
    """Keys from their low bytes; the others are 0."""
    keys = np.zeros((len(data) // _KEY_BYTES, 8), np.uint8)
    keys[:, :_KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _KEY_BYTES)
    return keys.view(np.uint64).ravel()


def neighbours(batches):
    """before, after and n of the word pairs in each few texts, so that memory doesn't grow with the batches."""
    for batch in groups(batches):
        read = [word_hashes(text.as_py()) for text in batch.column("text")]
        before, after = (np.concatenate([np.empty(0, np.uint64), *(x[part] for x in read)]) for part in (slice(-1), slice(1, None)))
        _, first, n = np.unique(pair_keys(before, after), return_index=True, return_counts=True)
        columns = [pa.array(x.view(np.int64)) for x in (before[first], after[first], n)]
        yield pa.RecordBatch.from_arrays(columns, ["before", "after", "n"])


def count_pairs(docs: DataFrame) -> DataFrame:
    """before, after (hashes) and n of every pair of neighbouring words of the texts."""
    return docs.select("text").mapInArrow(neighbours, "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of the largest n, ``most`` at most. Rows of about the same n are in or out together."""
    level = F.floor(8 * F.log2("n"))
    # A few hundred rows, whereas sorting with a limit would send the driver that many rows of every task.
    sizes = sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("k")).collect(), key=lambda r: -r.level)
    fit_in = np.cumsum([r.k for r in sizes]) <= most
    return counts.where(level >= sizes[fit_in.sum() - 1].level if fit_in.any() else F.lit(False))


def count_words(pairs: DataFrame) -> DataFrame:
    """Of every word of the pairs: how many words it follows, how often it is a context (n), and in how many pairs (k), k1 to k4 of which occur 1 to 4 times."""
    kinds = [F.count_if(F.col("n") == i).alias(f"k{i}") for i in (1, 2, 3, 4)]
    contexts = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("n").alias("n"), F.count("*").alias("k"), *kinds)
    followers = pairs.groupBy(F.col("after").alias("word")).agg(F.count("*").alias("follows"))
    return contexts.join(followers, "word", "full").na.fill(0)


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits of which those are set that the leading bits of a key (column ``key``) name."""

    def marked(batches):
        bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for batch in batches:
            at = np.unique(batch.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            first = np.flatnonzero(np.diff(at >> 3, prepend=-1))
            if len(first):
                bits[at[first] >> 3] |= np.bitwise_or.reduceat((1 << (at & 7)).astype(np.uint8), first)
        for i in range(0, len(bits), _SLICE):
            if bits[i : i + _SLICE].any():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([bits[i : i + _SLICE].tobytes()], pa.binary())], ["at", "bits"])

    def merged(batches):
        held = {}
        for batch in batches:
            for at, bits in zip(batch.column("at").to_pylist(), batch.column("bits").to_pylist()):
                held[at] = held.get(at, np.uint8(0)) | np.frombuffer(bits, np.uint8)
        for at, bits in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([bits.tobytes()], pa.binary())], ["at", "bits"])

    slices = stored(keys.mapInArrow(marked, "at long, bits binary").repartition("at").mapInArrow(merged, "at long, bits binary"), "key-filter")
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in slices.collect():
        out[row["at"] : row["at"] + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    discard(slices)
    return out


def fit(docs: DataFrame) -> tuple[WordModel, DataFrame]:
    """The model of the texts, and its whole table (key, gain, and n, how often the key occurs).

    Texts without any pair give a model in which all words are equally likely.
    """
    pairs = stored(count_pairs(docs).sortWithinPartitions("before"), "word-pairs")
    words = stored(count_words(pairs), "words")
    sums = [F.sum(c) for c in ("follows", "k1", "k2", "k3", "k4")]
    total, *seen = (x or 0 for x in words.agg(*sums).first())
    once = [F.count_if(F.col("follows") == i) for i in (1, 2, 3, 4)]
    size, some, *follows = words.agg(F.count("*"), F.count_if(F.col("follows") > 0), *once).first()

    # Words alone count by the number of words they follow. What is taken off is spread over all words and one unseen.
    off = discounts(np.array(follows))
    taken = float(off[1:] @ [follows[0], follows[1], some - follows[0] - follows[1]])
    unseen = taken / (size + 1) / total if total else 1.0
    by_count = lambda c, off: F.when(F.col(c) == 0, 0.0).when(F.col(c) == 1, float(off[1])).when(F.col(c) == 2, float(off[2])).otherwise(float(off[3]))
    alone = (F.col("follows") - by_count("follows", off)) / float(total or 1) + unseen
    off = discounts(np.array(seen))
    freed = float(off[1]) * F.col("k1") + float(off[2]) * F.col("k2") + float(off[3]) * (F.col("k") - F.col("k1") - F.col("k2"))
    left = F.when(F.col("n") > 0, F.log2(freed / F.col("n"))).otherwise(0.0)
    shares = words.select("word", "n", alone.alias("alone"), freed.alias("freed"), left.alias("left"))

    def keyed(batches):
        for batch in batches:
            before, after = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "after"))
            yield pa.RecordBatch.from_arrays([pa.array(pair_keys(before, after).view(np.int64)), *batch.columns[2:]], ["key", *batch.schema.names[2:]])

    def met(pairs, words, how):
        """The pairs with what is freed by their first word, and what their second has alone."""
        first = words.select(F.col("word").alias("before"), "freed")
        second = words.select(F.col("word").alias("after"), "alone")
        return pairs.join(how(first), "before", "left").join(how(second), "after", "left")

    frequent = stored(most_frequent(shares.where("n > 0"), FREQUENT_WORDS), "frequent-words")
    quick = met(pairs, frequent, F.broadcast)
    both = F.col("freed").isNotNull() & F.col("alone").isNotNull()
    rows = quick.where(both).unionByName(met(quick.where(~both).select("before", "after", "n"), shares, lambda words: words))
    gain = F.log2(1 + (F.col("n") - by_count("n", off)) / (F.col("freed") * F.col("alone")))
    of_pairs = rows.select("before", "after", gain.cast("float").alias("gain"), "n")
    of_words = shares.select(F.col("word").alias("key"), (F.log2(F.col("alone") / unseen) + F.col("left")).cast("float").alias("gain"), "n")
    # Nothing follows the last word of a text, so what it leaves to other words is taken back.
    last = shares.where("n > 0").select(F.col("word").alias("before"), F.lit(0).cast("long").alias("after"), (-F.col("left")).cast("float").alias("gain"), F.lit(1).cast("long").alias("n"))
    gains = stored(of_words.unionByName(of_pairs.unionByName(last).mapInArrow(keyed, "key long, gain float, n long")), "gains")
    discard(pairs, words, frequent)

    held = most_frequent(gains.where("n > 0"), FREQUENT).select("key", "gain").toArrow()
    keys, gain = held["key"].to_numpy().view(np.uint64), held["gain"].to_numpy()
    order = np.argsort(keys)
    return WordModel(float(np.log2(unseen)), keys[order], gain[order], key_filter(gains.select("key"))), gains


_ROWS = "name long, sums binary, doc_id array<long>, lang array<string>, words array<long>, bits array<double>"
_TYPES = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.float64())]


def _batch(rows: list[tuple], types: list, schema: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in schema.split(", ")])


def text_bits(docs: DataFrame, model: WordModel | Broadcast, gains: DataFrame) -> DataFrame:
    """doc_id, lang, words and bits (negative log2 probability) of every row of ``docs``.

    Null and empty texts have no words and 0 bits. Documents are read in groups.
    A group sends each shard the keys to look up there; the shard returns one sum
    for each document of the group.
    """
    held = model if isinstance(model, Broadcast) else docs.sparkSession.sparkContext.broadcast(model)
    shards = SHARDS * (1 + docs.count() // 1_000_000)
    shard_of = lambda keys: ((keys >> np.uint64(8 * _KEY_BYTES)) % np.uint64(shards)).astype(np.int32)
    sent = "part int, kind int, keys binary, places binary, " + _ROWS
    sent_types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), *_TYPES]

    def dealt(batches):
        model = held.value
        read_at_once = (batch.slice(i, _READ) for batch in groups(batches) for i in range(0, len(batch), _READ))
        for name, batch in enumerate(read_at_once, TaskContext.get().partitionId() << 32):
            read = [text_keys(word_hashes(text.as_py())) for text in batch.column("text")]
            sizes = np.array([len(x) // 2 for x in read], np.int64)
            keys = np.concatenate([np.empty(0, np.uint64), *read])
            place = np.repeat(np.arange(len(read), dtype=np.int32), 2 * sizes)
            known, gain = lookup(model.keys, model.gains, keys)
            bits = -model.unseen * sizes - np.bincount(place[known], gain, len(read))
            keys, place = keys[~known], place[~known]
            at = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            maybe = (model.filter[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            keys, place = keys[maybe], place[maybe]
            rows = [(name % shards, 1, None, None, name, None, batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist(), sizes, bits)]
            shard = shard_of(keys)
            order = np.argsort(shard, kind="stable")
            ends = np.cumsum(np.bincount(shard, minlength=shards))
            for i, part in enumerate(np.split(order, ends[:-1])):
                if len(part):
                    # Steps from document to document are small numbers, which compress well.
                    steps = np.diff(place[part], prepend=0).astype(np.uint16)
                    rows.append((i, 1, shortened(keys[part]), steps.tobytes(), name, None, None, None, None, None))
            yield _batch(rows, sent_types, sent)

    def tabled(batches):
        for batch in batches:
            keys, gain = batch.column("key").to_numpy().view(np.uint64), batch.column("gain").to_numpy()
            shard = shard_of(keys)
            order = np.argsort(shard, kind="stable")
            ends = np.cumsum(np.bincount(shard, minlength=shards))
            rows = [(i, 0, shortened(keys[part]), gain[part].tobytes(), *[None] * 6) for i, part in enumerate(np.split(order, ends[:-1])) if len(part)]
            yield _batch(rows, sent_types, sent)

    def looked_up(batches):
        part, parts, keys, gains = None, [], None, None
        for batch in batches:
            rows = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != part:
                    part, parts, keys = row[0], [], None
                if row[1] == 0:
                    parts.append(row[2:4])
                elif row[2] is None:
                    rows.append(row[4:])
                else:
                    if keys is None:
                        keys, gains = restored(b"".join(x[0] for x in parts)), np.frombuffer(b"".join(x[1] for x in parts), np.float32)
                        order = np.argsort(keys)
                        keys, gains, parts = keys[order], gains[order], []
                    known, gain = lookup(keys, gains, restored(row[2]))
                    sums = np.bincount(np.cumsum(np.frombuffer(row[3], np.uint16))[known], gain)
                    rows.append((row[4], sums.astype(np.float32).tobytes(), None, None, None, None))
            yield _batch(rows, _TYPES, _ROWS)

    def summed(part: pa.Table) -> pa.Table:
        sums = part.column("sums").to_pylist()
        base = part.slice(sums.index(None), 1)
        doc_id, lang, words, bits = (base.column(c).combine_chunks().flatten() for c in ("doc_id", "lang", "words", "bits"))
        bits = bits.to_numpy(zero_copy_only=False).copy()
        for x in sums:
            gain = np.frombuffer(x or b"", np.float32)
            bits[: len(gain)] -= gain
        return pa.table({"doc_id": doc_id, "lang": lang, "words": words, "bits": bits})

    asked = docs.select("doc_id", "lang", "text").mapInArrow(dealt, sent).unionByName(gains.select("key", "gain").mapInArrow(tabled, sent))
    found = asked.repartition("part").sortWithinPartitions("part", "kind").mapInArrow(looked_up, _ROWS)
    return found.groupBy("name").applyInArrow(summed, "doc_id long, lang string, words long, bits double")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents judged good and not toxic."""
    return labels.groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t")).where("q = 1 and t = 0").select("doc_id")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity (per word), threshold and kept of every row of ``docs``.

    A document is rejected if its perplexity passes the threshold of its language;
    where no document of a language is trusted, the highest threshold counts.
    Texts without words have no perplexity and are kept, and so is everything if
    nothing is trusted.
    """
    trusted = stored(trusted_ids(labels), "trusted")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    fitted = trusted.where(~held_out)
    # So few ids go to every task, which spares a shuffle of the texts.
    fitted = F.broadcast(fitted) if trusted.count() <= BROADCAST_IDS else fitted
    model, gains = fit(docs.select("doc_id", "text").join(fitted, "doc_id", "left_semi"))
    held = docs.sparkSession.sparkContext.broadcast(model)
    turn = F.pmod(F.xxhash64("doc_id", F.lit("turn")), F.lit(ROUNDS))
    scores = reduce(DataFrame.unionByName, [stored(text_bits(docs.where(turn == i), held, gains), "text-bits") for i in range(ROUNDS)])
    held.destroy()
    discard(gains)
    good = scores.where("words > 0").join(trusted.where(held_out), "doc_id", "left_semi")
    mean = good.agg(F.sum("bits") / F.sum("words")).first()[0] or 0.0
    perplexity = F.when(F.col("words") > 0, F.pow(F.lit(2.0), (F.col("bits") + ADDED * mean) / (F.col("words") + ADDED)))
    limit = F.percentile_approx(perplexity, QUANTILE, 10_000) * MARGIN
    limits = stored(good.groupBy(F.col("lang").alias("of")).agg(limit.alias("threshold")), "limits")
    overall = F.lit(limits.agg(F.max("threshold")).first()[0]).cast("double")
    found = scores.withColumn("perplexity", perplexity).join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
    found = found.select("doc_id", "lang", "perplexity", F.coalesce("threshold", overall).alias("threshold"))
    return found.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns. Rows that share a doc_id pass together if one does."""
    rejected = judged(docs, labels).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(stored(rejected, "rejected"), "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document and whether it passes the threshold of its language."""
    return judged(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
