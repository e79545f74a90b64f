"""Restartable storage for iterative jobs.

Each finished round is written as a Parquet table under the session's
checkpoint folder, followed by a small marker that names it. Reading a round
back cuts the lineage (the plan never grows with the round count), the files
survive the loss of any executor, and a job started again with the same key
continues after the last round that has a marker. A round whose write was
interrupted has no marker and is simply computed again into a new folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkrank.sources import fs


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back, for steps that don't restart."""
    path = fs.join(fs.checkpoint_root(df.sparkSession), job, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_place(df: DataFrame, parts: int, keys: list) -> DataFrame:
    """``df`` cached in the order that joins on ``keys`` need, so that they neither shuffle nor sort it."""
    return df.repartition(parts, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)


class RoundStore:
    def __init__(self, spark: SparkSession, key: str, base: str | None = None):
        self.spark = spark
        self.key = key
        self.root = fs.join(base or fs.checkpoint_root(spark), "linkrank-state", key)

    def _marker(self, name: str) -> str:
        return fs.join(self.root, "_done", f"{name}.json")

    def finished(self, name: str):
        """The saved metadata of a finished step, or None."""
        return fs.read_json(self.spark, self._marker(name))

    def save(self, name: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write ``df`` as step ``name`` and mark it finished; return it read back."""
        path = fs.join(self.root, name, uuid.uuid4().hex)
        df.write.parquet(path)
        record = dict(meta or {})
        record["path"] = path
        record["schema"] = df.schema.json()
        fs.write_json(self.spark, self._marker(name), record)
        return self.spark.read.schema(df.schema).parquet(path)

    def note(self, name: str, step: str, meta: dict) -> None:
        """Mark ``name`` finished, with the table of the finished ``step`` and ``meta``."""
        fs.write_json(self.spark, self._marker(name), {**self.finished(step), **meta})

    def load(self, name: str) -> DataFrame | None:
        record = self.finished(name)
        if record is None:
            return None
        # With the schema at hand, no job has to look into the files.
        return self.spark.read.schema(StructType.fromJson(json.loads(record["schema"]))).parquet(record["path"])

    def save_or_load(self, name: str, build) -> DataFrame:
        """Return the stored step, computing and saving it first if needed."""
        found = self.load(name)
        if found is not None:
            return found
        return self.save(name, build())

    def last_round(self, prefix: str = "round-") -> int:
        """The highest round number with a marker, or 0."""
        best = 0
        for name in fs.list_names(self.spark, fs.join(self.root, "_done")):
            if name.startswith(prefix) and name.endswith(".json"):
                try:
                    best = max(best, int(name[len(prefix):-5]))
                except ValueError:
                    continue
        return best
