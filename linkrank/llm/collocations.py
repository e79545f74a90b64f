"""Find phrases of two to four words whose words belong together, in each language.

Phrases grow by one word in each step: two frequent phrases of k words that
overlap in all but one word make a phrase of k + 1. What is frequent is ranked
anew in each step. Pairs among the top ranks fall into tiles of a grid, in which
a task counts by position in a dense array; tiles that get few pairs, and all
pairs with a lower rank, are sorted and counted as coordinates. A filter of what
is frequent keeps other pairs from being counted; it may let some pass, whose
exact count then drops them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.common import mixed, stored, table
from linkrank.llm.quality import key_filter, most_frequent
from linkrank.llm.words import byte_kinds, groups, split_words

#: Phrases have at most so many words and occur at least so often.
LONGEST, LEAST = 4, 30
#: Phrases that are reported for each language.
TOP = 2000
#: A phrase is part of a longer one if that makes up so many hundredths of its occurrences.
COVERED = 80
#: So many of the most frequent phrases have a place in the grid, whose tiles are so wide.
RANKED, TILE = 2048, 256
#: A tile is counted in a dense array if a group of texts has a pair for so many of its places.
DENSE = 16
#: Pairs that a task holds before it counts them as coordinates.
HELD = 3 << 20

KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
_LEFT = np.uint64(0x9E3779B97F4A7C15)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of their first and last k words."""
    return mixed(left * _LEFT + right)


def word_keys(batch: pa.RecordBatch):
    """The words of a group of texts, and their keys, which differ between languages."""
    words = split_words(batch.column("text"), KINDS)
    langs = batch.column("lang").dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
    of_row = np.array(codes, np.uint64)[langs.indices.to_numpy()]
    return words, mixed(words.hashes() + of_row[words.row])


def count_words(docs: DataFrame) -> DataFrame:
    """key, lang, word and n of every word of each language."""

    def counted(batches):
        for batch in groups(batches):
            words, keys = word_keys(batch)
            key, first, n = np.unique(keys, return_index=True, return_counts=True)
            lang = batch.column("lang").take(pa.array(words.row[first]))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), lang, words.texts(first), pa.array(n)], ["key", "lang", "word", "n"])

    return docs.mapInArrow(counted, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


class PairCounts:
    """Counts pairs of keys in a task: dense tiles for pairs of top ranks, coordinates for others."""

    def __init__(self, ranked: np.ndarray):
        self.by_rank = ranked
        self.order = np.argsort(ranked)
        self.keys = ranked[self.order]
        self.tiles: dict[int, np.ndarray] = {}
        self.held: list[np.ndarray] = []
        self.size = 0

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def add(self, keys: np.ndarray, first: np.ndarray) -> None:
        """Count the pairs of keys at the places ``first`` and the places after them."""
        ranks = self.ranks(keys)
        left, right = ranks[first], ranks[first + 1]
        across = RANKED // TILE
        tile = np.where((left < 0) | (right < 0), across * across, left // TILE * across + right // TILE)
        dense = np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] * DENSE >= TILE * TILE)
        in_dense = np.isin(tile, dense)
        for t in dense:
            part = tile == t
            counts = np.bincount(left[part] % TILE * TILE + right[part] % TILE, minlength=TILE * TILE)
            self.tiles[t] = self.tiles.get(t, 0) + counts
        rest = first[~in_dense]
        self.held.append(np.stack([keys[rest], keys[rest + 1]], 1))
        self.size += len(rest)

    def coordinates(self) -> pa.RecordBatch:
        """The counts of the pairs held as coordinates, which are then forgotten."""
        pairs = np.concatenate([np.empty((0, 2), np.uint64), *self.held])
        self.held, self.size = [], 0
        _, first, n = np.unique(joined(pairs[:, 0], pairs[:, 1]), return_index=True, return_counts=True)
        return _pairs(pairs[first, 0], pairs[first, 1], n)

    def dense_tiles(self):
        """The counts of every dense tile."""
        across = RANKED // TILE
        for t, counts in self.tiles.items():
            cell = np.flatnonzero(counts)
            yield _pairs(self.by_rank[t // across * TILE + cell // TILE], self.by_rank[t % across * TILE + cell % TILE], counts[cell])


def _pairs(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n.astype(np.int64))], ["left", "right", "n"])


def count_longer(docs: DataFrame, frequent: DataFrame, size: int, least: int) -> DataFrame:
    """left, right and n of frequent phrases of ``size`` + 1 words.

    ``frequent`` has key and n of the frequent phrases of ``size`` words; left and
    right are the keys of those that the longer one begins and ends with.
    """
    top = most_frequent(frequent.select("key", "n"), RANKED).toPandas().sort_values(["n", "key"], ascending=[False, True])
    context = docs.sparkSession.sparkContext
    held = context.broadcast((top["key"].to_numpy(np.int64).view(np.uint64), key_filter(frequent)))

    def counted(batches):
        ranked, known = held.value
        shift = np.uint64(64 - (len(known) * 8 - 1).bit_length())
        counts = PairCounts(ranked)
        for batch in groups(batches):
            words, keys = word_keys(batch)
            for _ in range(size - 1):
                keys = joined(keys[:-1], keys[1:])
            if len(keys) > 1:
                bit = (keys >> shift).astype(np.int64)
                good = (known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                counts.add(keys, np.flatnonzero(good[:-1] & good[1:] & (words.run[: len(keys) - 1] == words.run[size:])))
            if counts.size > HELD:
                yield counts.coordinates()
        yield counts.coordinates()
        yield from counts.dense_tiles()

    pairs = docs.mapInArrow(counted, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
    return pairs.where(F.col("n") >= least)


def _keyed(pairs: DataFrame) -> DataFrame:
    """Add the key of the phrase that left and right make up."""

    def keyed(batches):
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            yield pa.RecordBatch.from_arrays([pa.array(joined(left, right).view(np.int64)), *batch.columns], ["key", *batch.schema.names])

    return pairs.mapInArrow(keyed, "key long, left long, right long, n long")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """The words of ``docs`` (key, lang, word, n), and its frequent phrases of two words and more.

    A phrase has its key, size, n, lang, the keys of its words, the counts of its
    beginnings and endings from one word on, and left and right: the keys of the
    phrases that are one word shorter.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(count_words(docs), "phrase-words")
    level = words.where(F.col("n") >= least).select("key", "n", "lang", F.array("key").alias("words"), F.array("n").alias("begins"), F.array("n").alias("ends"))
    found = []
    for size in range(1, longest):
        pairs = stored(_keyed(count_longer(docs, level, size, least)), "phrases")
        left = level.select(F.col("key").alias("left"), "lang", "words", "begins")
        right = level.select(F.col("key").alias("right"), F.element_at("words", -1).alias("last"), "ends")
        made = pairs.join(left, "left").join(right, "right").select(
            "key", "n", "lang", F.concat("words", F.array("last")).alias("words"),
            F.concat("begins", F.array("n")).alias("begins"), F.concat("ends", F.array("n")).alias("ends"), "left", "right")
        level = stored(made, "phrases")
        found.append(level.withColumn("size", F.lit(size + 1)))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return words, phrases


def collocations(docs: DataFrame, top: int = TOP, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; null texts are empty and a null lang is ``und``.
    Words are compared in lower case (A-Z only) and phrases don't cross punctuation
    or line ends. a counts the phrase, l and r the parts at its weakest cut, n all
    words of the language; the score is two million times a / (l + r), rounded
    down. Phrases that mostly occur within a longer one are left out. Equal scores
    go to the larger a, then to the phrase that sorts first. Empty tables give no rows.
    """
    words, phrases = frequent_phrases(docs, longest, least)
    whole = "cast({} as decimal(38, 0))"
    share = f"cast({whole.format('2000000 * ' + whole.format('n'))} div (element_at(begins, k) + element_at(ends, size - k)) as long)"
    cuts = f"transform(sequence(1, size - 1), k -> struct({share} as score, k as k, element_at(begins, k) as l, element_at(ends, size - k) as r))"
    scored = phrases.withColumn("cut", F.expr(f"array_min({cuts})"))
    shorter = phrases.where("size > 2").select(F.explode(F.array("left", "right")).alias("key"), "n")
    longer = shorter.groupBy("key").agg(F.max("n").alias("most"))
    kept = scored.join(longer, "key", "left").where(F.expr(f"most is null or 100 * {whole.format('most')} < {COVERED} * {whole.format('n')}"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"))
    chosen = stored(kept.withColumn("place", F.rank().over(best)).where(F.col("place") <= top).select("key", "lang", F.col("n").alias("a"), "cut", "words"), "chosen")
    # Only now do phrases get their text.
    spelled = chosen.select(F.col("key").alias("phrase"), F.posexplode("words").alias("at", "key")).join(words.select("key", "word"), "key")
    spelled = spelled.groupBy(F.col("phrase").alias("key")).agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = chosen.join(spelled, "key").withColumn("phrase", F.concat_ws(" ", "spelled.word"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    final = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two thousand best phrases of each language of the documents."""
    return collocations(table(spark, base_dir, "documents"))
