"""Reading saved rank-run folders back.

A run folder ``<root>/<run>/Iteration<T>/`` holds ``part-*`` files of
``(id,rank)`` lines, an empty ``_SUCCESS`` once the run finished, and
``Dummy/part-00000`` with the line ``(0,D)``, the saved dangling mass.
The operators take a file table (path, content, written_at): either a
catalogued listing or folders read with ``read_text_files``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import RANK_LINE_PATTERN, lines

DEFAULT_ROOT = "/data/rankruns"


def run_files(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Tag each file with run, iteration and its path below ``Iteration<T>/``.

    Files outside ``<root>/<run>/Iteration<T>/`` are dropped.
    """
    prefix = re.escape(root.rstrip("/"))
    pattern = rf"^{prefix}/([^/]+)/Iteration(\d+)/(.*)$"
    tagged = files.select(
        "path",
        "content",
        "written_at",
        F.regexp_extract("path", pattern, 1).alias("run"),
        F.regexp_extract("path", pattern, 2).alias("_t"),
        F.regexp_extract("path", pattern, 3).alias("rel"),
    ).where(F.col("run") != "")
    return tagged.withColumn("iteration", F.col("_t").cast("int")).drop("_t")


def is_rank_file(rel) -> F.Column:
    return F.regexp_like(rel, F.lit(r"^part-[^/]*$"))


def complete_runs(tagged: DataFrame) -> DataFrame:
    """(run, iteration, finished_at) of every run folder holding ``_SUCCESS``."""
    return (
        tagged.where(F.col("rel") == "_SUCCESS")
        .groupBy("run", "iteration")
        .agg(F.max("written_at").alias("finished_at"))
    )


def parse_rank_lines(df: DataFrame, content: str = "content") -> DataFrame:
    """Explode file text into (…, id, rank) rows for lines shaped ``(id,rank)``.

    Lines are trimmed of surrounding white space; other lines are skipped.
    The double is parsed by the JVM, exactly as it was printed.
    """
    keep = [c for c in df.columns if c != content]
    exploded = df.select(*keep, F.explode(lines(F.col(content))).alias("_line"))
    trimmed = exploded.withColumn("_line", F.trim(F.col("_line"), F.lit(" \t\r\n\f\u000b")))
    matched = trimmed.where(F.regexp_like("_line", F.lit(RANK_LINE_PATTERN)))
    return matched.select(
        *keep,
        F.regexp_extract("_line", RANK_LINE_PATTERN, 1).cast("bigint").alias("id"),
        F.regexp_extract("_line", RANK_LINE_PATTERN, 2).cast("double").alias("rank"),
    )


def saved_rank_lines(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """run, iteration, id, rank for rank files of finished runs only."""
    tagged = run_files(files, root)
    done = complete_runs(tagged).select("run", "iteration")
    rank_files = tagged.where(is_rank_file(F.col("rel"))).join(done, ["run", "iteration"], "left_semi")
    return parse_rank_lines(rank_files.select("run", "iteration", "content")).select("run", "iteration", "id", "rank")


def saved_dangling_mass(tagged: DataFrame) -> DataFrame:
    """run, iteration, dangling_mass from ``Dummy/part-00000``."""
    dummy = tagged.where(F.col("rel") == "Dummy/part-00000").select("run", "iteration", "content")
    with_pos = dummy.select("run", "iteration", F.posexplode(lines(F.col("content"))).alias("pos", "_line"))
    trimmed = with_pos.withColumn("_line", F.trim(F.col("_line"), F.lit(" \t\r\n\f\u000b")))
    shaped = trimmed.where(F.regexp_like("_line", F.lit(RANK_LINE_PATTERN)))
    parsed = shaped.where(F.regexp_extract("_line", RANK_LINE_PATTERN, 1).cast("decimal(38,0)") == 0).select(
        "run",
        "iteration",
        "pos",
        F.regexp_extract("_line", RANK_LINE_PATTERN, 2).cast("double").alias("dangling_mass"),
    )
    return parsed.groupBy("run", "iteration").agg(F.min_by("dangling_mass", "pos").alias("dangling_mass"))
