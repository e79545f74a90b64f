"""Small file-system helpers over Hadoop's FileSystem API.

They work for every scheme Spark itself can read and write (local files, HDFS,
object stores), so job state and markers live on the same storage as the data.
Only tiny marker files are read or written through the driver.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(hconf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it is missing."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an older version of the same marker."""
    fs = _fs(spark, path)
    out = fs.create(_jvm_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_json(spark: SparkSession, path: str, value) -> None:
    write_text(spark, path, json.dumps(value, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a finished folder its final name; fails if that is taken."""
    if exists(spark, to) or not _fs(spark, path).rename(_jvm_path(spark, path), _jvm_path(spark, to)):
        raise FileExistsError(f"cannot move {path} to {to}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself in the current run."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + str(part).strip("/")
    return out


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory.

    On a cluster this is the shared location named by ``spark.checkpoint.dir``
    (or set with ``SparkContext.setCheckpointDir``). A session without one
    cannot keep restartable state, so this raises instead of guessing a
    machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random child folder; keep state beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
        "or call SparkContext.setCheckpointDir before running iterative jobs"
    )


def output_root(spark: SparkSession) -> str:
    """Where jobs called without an explicit output folder write their files."""
    configured = spark.conf.get("linkrank.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return join(checkpoint_root(spark), "linkrank-output")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the output root."""
    return join(output_root(spark), kind, uuid.uuid4().hex)


def fingerprint(*parts) -> str:
    """Stable short digest of job parameters, used to name restartable state."""
    text = json.dumps([str(p) for p in parts])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def file_versions(spark: SparkSession, files: list[str]) -> list[str]:
    """Path, size and modification time of each file, sorted."""
    jvm = spark.sparkContext._jvm
    wanted = {str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toUri().getPath()) for f in files}
    out = []
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
            name = str(status.getPath().toUri().getPath())
            if name in wanted:
                out.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return sorted(out)


def frame_fingerprint(df: DataFrame) -> str:
    """Identify what a DataFrame holds, alike in every session.

    It covers the plan without its running numbers, and the path, size and time
    of each input file, so a table replaced in place gives a new value. Rows that
    don't come from files are summed up by a hash of their contents.
    """
    plan = re.sub(r"#\d+L?|plan_id=\d+", "", df._jdf.queryExecution().analyzed().toString())
    files = list(df.inputFiles())
    parts = [plan, *file_versions(df.sparkSession, files)]
    if not files or re.search(r"LocalRelation|LogicalRDD|ExternalRDD", plan):
        rows = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        parts += list(rows)
    return fingerprint(*parts)
