"""Token counts of documents, from the pieces of each distinct pre-token.

Pre-tokens are the parts of a text that a tokenizer never merges across. Each
distinct one is encoded once for the whole corpus. Its piece count then reaches
the documents in two ways: the most frequent pre-tokens by a table of bounded
size that every task holds, all others by a join on the pre-token.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import stored, table
from linkrank.llm.pretokens import PieceIds, word_pieces

#: So many of the most frequent pre-tokens, of at most 64 characters, are held by every task.
FREQUENT = 1 << 17
TOKEN_LIMIT = 2048
_FLUSH = 300_000


def piece_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every distinct pre-token of the texts: word, how often it occurs, and its number of pieces."""

    def counted(batches):
        words = Counter()
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                words.update(word_pieces(text.as_py() or ""))
                if len(words) > _FLUSH:
                    yield batch_of()
                    words.clear()
        yield batch_of()

    def encoded(batches):
        pieces = PieceIds(tokenizer_path)
        for batch in batches:
            sizes = [len(pieces.ids(w)) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], ["word", "n", "pieces"])

    words = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(words.mapInArrow(encoded, "word string, n long, pieces long"), "pieces")


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of doc_id, text.

    Counts are those of the tokenizer without added begin and end tokens. Null and
    empty texts have none. Repeated rows are counted one by one.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    pieces = piece_table(docs, tokenizer_path)
    common = pieces.where(F.length("word") <= 64).orderBy(F.desc("n"), "word").limit(FREQUENT)
    held = spark.sparkContext.broadcast({r.word: r.pieces for r in common.select("word", "pieces").collect()})

    def summed(batches):
        known = held.value
        names, types = ["row", "doc_id", "n_bytes", "word", "n"], [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                text, total, rare = text or "", 0, Counter()
                for word in word_pieces(text):
                    count = known.get(word)
                    if count is None:
                        rare[word] += 1
                    else:
                        total += count
                # No pre-token holds a line break, so this row meets nothing in the join.
                rows.append((row, doc_id, len(text.encode("utf-8")), f"\n{row}", total))
                rows.extend((row, None, None, word, n) for word, n in rare.items())
                if len(rows) > _FLUSH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(summed, "row long, doc_id long, n_bytes long, word string, n long")
    found = rows.join(pieces.select("word", "pieces"), "word", "left")
    tokens = F.sum(F.col("n") * F.coalesce("pieces", F.lit(1)))
    return found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), tokens.alias("n_tokens")).drop("row")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document in the lower-case vocabulary, and whether they pass the limit."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(table(spark, base_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
