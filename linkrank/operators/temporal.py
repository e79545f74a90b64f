"""Paths through a graph whose links come and go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rounds import stored

JOB = "linkrank-temporal"


def earliest_arrivals(spells: DataFrame, starts: DataFrame, begin: dt.datetime) -> DataFrame:
    """id and reached_at of every page that a visitor can reach who is at the ``starts`` (id) from ``begin`` on.

    ``spells`` has src, dst, valid_from and valid_to (null: still valid); a link can
    be followed while it is valid and takes no time. The visitor may wait anywhere.
    Only pages whose arrival moved forward are looked at again.
    """
    spells = stored(spells.select("src", "dst", "valid_from", "valid_to"), JOB)
    known = stored(starts.select("id").distinct().select("id", F.lit(begin).cast("timestamp").alias("reached_at"), F.lit(True).alias("new")), JOB)
    while known.where("new").limit(1).count():
        ahead = known.where("new").select(F.col("id").alias("src"), "reached_at").join(spells, "src")
        ahead = ahead.withColumn("at", F.greatest("reached_at", "valid_from")).where("valid_to is null or at < valid_to")
        found = ahead.groupBy(F.col("dst").alias("id")).agg(F.min("at").alias("at"))
        sooner = F.col("at").isNotNull() & (F.col("reached_at").isNull() | (F.col("at") < F.col("reached_at")))
        known = stored(known.join(found, "id", "full").select("id", F.least("reached_at", "at").alias("reached_at"), sooner.alias("new")), JOB)
    return known.select("id", "reached_at")
