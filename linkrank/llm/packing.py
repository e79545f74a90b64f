"""Pack documents into training sequences under several limits at once.

A sequence is limited in tokens, in segments and in tokens that bear loss. Each
next document is the one whose needs point most in the direction of the room
that is left (the dot-product rule of vector bin packing). Where no document fits whole,
one is cut, so sequences come out full. What is left at the end of a task fills
sequences whose length is a power of two, which need no padding.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import table
from linkrank.llm.pretokens import PieceIds

TOKENS = 1024
END_ID = 0
#: Documents that wait for a place at a time.
WAITING = 512


class Packer:
    """Places documents one sequence at a time. ``out`` gets (document, start, length, sequence, offset)."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        self.limits = np.array([tokens, segments, loss_tokens], np.float64)
        self.waiting, self.needs, self.out, self.sequence = [], np.zeros((0, 3)), [], 0

    def add(self, documents: list[tuple[object, int, int]]) -> None:
        """Documents as (name, tokens, leading tokens without loss)."""
        self.waiting += [[name, 0, n, quiet] for name, n, quiet in documents if n]
        self.needs = np.array([self._need(x) for x in self.waiting], np.float64).reshape(-1, 3)

    @staticmethod
    def _need(item: list) -> tuple[int, int, int]:
        _, start, end, quiet = item
        return end - start, 1, end - max(start, min(quiet, end))

    def fill(self, size: int) -> None:
        """Make one sequence of at most ``size`` tokens."""
        room, offset = np.minimum(self.limits, [size, np.inf, np.inf]), 0
        while room[0] >= 1 and room[1] >= 1 and self.waiting:
            match = self.needs / self.limits @ (room / self.limits)
            fits = (self.needs <= room).all(axis=1)
            pick = int(np.argmax(np.where(fits, match, -1))) if fits.any() else int(np.argmax(match))
            name, start, end, quiet = self.waiting[pick]
            length = int(min(end - start, room[0], max(quiet - start, 0) + room[2]))
            if length < 1:
                break
            self.out.append((name, start, length, self.sequence, offset))
            room = room - [length, 1, start + length - max(start, min(quiet, start + length))]
            offset += length
            self.waiting[pick][1] += length
            if self.waiting[pick][1] == end:
                self.waiting[pick] = self.waiting[-1]
                self.needs[pick] = self.needs[-1]
                self.waiting.pop()
                self.needs = self.needs[:-1]
            else:
                self.needs[pick] = self._need(self.waiting[pick])
        self.sequence += 1

    def drain(self, keep: int) -> None:
        """Make full sequences until few documents, or less than one sequence, wait."""
        size = int(self.limits[0])
        while len(self.waiting) > keep and self.needs[:, 0].sum() >= size:
            self.fill(size)

    def finish(self) -> None:
        self.drain(0)
        while self.waiting:
            self.fill(1 << int(self.needs[:, 0].sum()).bit_length() - 1)


def pack(docs: DataFrame, tokenizer_path: str, tokens: int = TOKENS, segments: int = 256, loss_tokens: int = TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences, one row each, with their token ids.

    ``docs`` has doc_id and text, and may have quiet: how many leading tokens bear
    no loss (a prompt). Each document is its ids and ``end_id``; null text is
    empty. Rows: doc_id, start, length, doc_tokens, sequence_id, offset, ids
    (little-endian 32-bit). Repeated rows are packed one by one; an empty table
    gives no rows. Every task packs its own documents, so nothing is shuffled.
    """
    quiet = F.coalesce(F.col("quiet"), F.lit(0)).cast("long") if "quiet" in docs.columns else F.lit(0).cast("long")
    kinds = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    names = [x.split()[0] for x in kinds.split(", ")]
    types = [*[pa.int64()] * 6, pa.binary()]
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches):
        pieces, packer, held = PieceIds(tokenizer_path), Packer(tokens, segments, loss_tokens), {}
        base, number = TaskContext.get().partitionId() << 40, 0

        def rows():
            placed, packer.out = packer.out, []
            out = []
            for name, start, length, sequence, offset in placed:
                doc_id, ids = held[name]
                out.append((doc_id, start, length, len(ids) // 4, base + sequence, offset, ids[4 * start : 4 * (start + length)]))
            waiting = {x[0] for x in packer.waiting}
            for name in {x[0] for x in placed} - waiting:
                del held[name]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "text", "quiet")]
            for at in range(0, batch.num_rows, WAITING):
                new = []
                for doc_id, text, silent in zip(*(c[at : at + WAITING] for c in columns)):
                    held[number] = doc_id, pieces.encode(text or "") + end
                    new.append((number, len(held[number][1]) // 4, silent))
                    number += 1
                packer.add(new)
                packer.drain(WAITING // 4)
                yield rows()
        packer.finish()
        yield rows()

    return docs.select("doc_id", "text", quiet.alias("quiet")).mapInArrow(packed, kinds)


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens, with a checksum of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    return packed_documents(table(spark, base_dir, "documents"))
