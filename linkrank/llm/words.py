"""Split texts into words and hash them, a few megabytes at a time, without Python objects for words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkrank.llm.common import SubstringHashes

#: Texts are read in groups of about so many bytes. A longer text makes a group of its own.
GROUP_BYTES = 1 << 20

#: Lower case of A-Z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: What a byte is to the splitter.
INSIDE, SPACE, BREAK = 0, 1, 2


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """For every byte whether it belongs to a word, parts words, or also ends a run of neighbouring words."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = SPACE, BREAK
    return kinds


WHITE_SPACE = byte_kinds(b" \t\n\x0b\x0c\r")


@dataclass
class Words:
    """All words of a group of texts, in order."""

    data: np.ndarray  # the texts' bytes in lower case
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # the text that a word is in
    run: np.ndarray  # words of equal numbers follow each other without a break

    def hashes(self) -> np.ndarray:
        return SubstringHashes(self.data).between(self.start, self.end)

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at some places as strings."""
        size = self.end[at] - self.start[at]
        offsets = np.append(0, np.cumsum(size))
        taken = np.repeat(self.start[at] - offsets[:-1], size) + np.arange(offsets[-1])
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[taken])]
        return pa.Array.from_buffers(pa.string(), len(at), buffers)


def groups(batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about GROUP_BYTES of text."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def split_words(texts: pa.Array, kinds: np.ndarray = WHITE_SPACE) -> Words:
    """The words of some texts; null has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = LOWER[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    kind = kinds[data]
    # One more place than bytes, so that both ends of the data and of every text count as outside.
    inside = kind == INSIDE
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.append(False, inside), np.append(inside, False)
    start = np.flatnonzero(after & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~after))
    row = np.searchsorted(offsets[1:], start, "right")
    run = np.cumsum(kind == BREAK)[start] + row
    return Words(data, start, end, row, run)
