"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from linkrank.sources import fs


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``base_dir``."""
    return spark.read.parquet(fs.join(base_dir, f"{name}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder on the storage that all executors share."""
    return fs.join(fs.checkpoint_root(spark), "linkrank-llm", f"{name}-{uuid.uuid4().hex}")


#: With this setting, Spark removes the shuffle files of a write as soon as it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``stored`` has made in this process, by name.
_FOLDERS: dict[str, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files, which outlive lost executors, and a join
    on the result can split skewed keys, since no aggregation stands before it.
    What was shuffled for it is not needed again and leaves the executors' disks.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    _FOLDERS[path.rsplit("/", 1)[1]] = path
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned, once no later step reads them."""
    for df in tables:
        for name in {path.split("/")[-2] for path in df.inputFiles()} & _FOLDERS.keys():
            fs.delete_own(df.sparkSession, _FOLDERS.pop(name))


_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) <= n:
        size = 1 << max(16, int(n).bit_length())
        for key, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


_BYTE_VALUES = np.random.default_rng(20260601).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class SubstringHashes:
    """64-bit hashes of any substrings of one byte string, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[: len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end], elementwise."""
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by start."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:n]) * self.down[:n])
