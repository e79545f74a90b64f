"""Strongly connected components of a directed graph, by trimming, bypassing and colouring.

A page without in-links or without out-links is a component of its own. A page
with one of each is bypassed: its predecessor links to its successor instead, and
it belongs to them if they turn out to share a component. No two neighbours are
bypassed at once, so a path or cycle of any length shrinks by a third in each
round. What is left is coloured: every page takes the strongest page that reaches
it, and those that reach it in turn are its component. The strongest pages have
the most in- and out-links, so the largest component usually falls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import component_ids
from linkrank.operators.rounds import stored

#: Trimming and bypassing go on while they remove at least this share of the pages.
WORTHWHILE = 0.05
JOB = "linkrank-strong"


def _ends(edges: DataFrame) -> DataFrame:
    """id, o and i (out- and in-links), before and after (the largest predecessor and successor) of every page in a link."""
    none = F.lit(None).cast("bigint")
    out = edges.select(F.col("src").alias("id"), none.alias("before"), F.col("dst").alias("after"))
    into = edges.select(F.col("dst").alias("id"), F.col("src").alias("before"), none.alias("after"))
    both = out.unionByName(into).groupBy("id")
    return both.agg(F.count("after").alias("o"), F.count("before").alias("i"), F.max("before").alias("before"), F.max("after").alias("after"))


def _without(edges: DataFrame, gone: DataFrame) -> DataFrame:
    """The links between pages that are not in ``gone``."""
    return edges.join(gone.select(F.col("id").alias("src")), "src", "left_anti").join(gone.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst")


def _coloured(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """id and colour: the strongest page that reaches each page, itself included."""
    colours = stored(pages.select("id", F.struct((F.col("o") * F.col("i")).alias("strength"), "id").alias("colour"), F.lit(True).alias("new")), JOB)
    while colours.where("new").limit(1).count():
        sent = colours.where("new").select(F.col("id").alias("src"), "colour").join(edges, "src")
        best = sent.groupBy(F.col("dst").alias("id")).agg(F.max("colour").alias("sent"))
        stronger = F.coalesce(F.col("sent") > F.col("colour"), F.lit(False))
        colours = colours.join(best, "id", "left").select("id", F.when(stronger, F.col("sent")).otherwise(F.col("colour")).alias("colour"), stronger.alias("new"))
        colours = stored(colours, JOB)
    return colours.select("id", F.col("colour.id").alias("colour"))


def reached(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The pages that links lead to from the ``starts`` (id), themselves included."""
    spark = edges.sparkSession
    new = found = stored(starts.select("id").distinct(), JOB)
    paths = []
    while new.limit(1).count():
        paths += new.inputFiles()
        found = spark.read.schema(new.schema).parquet(*paths)
        ahead = new.withColumnRenamed("id", "src").join(edges, "src").select(F.col("dst").alias("id")).distinct()
        new = stored(ahead.join(found, "id", "left_anti"), JOB)
    return found


def strong_components(edges: DataFrame, worthwhile: float = WORTHWHILE) -> DataFrame:
    """id and component (the smallest id in it) of every page in a link (src, dst) to another.

    Repeated links and links of a page to itself change nothing; rows with a null
    are left out.
    """
    links = left = stored(edges.select("src", "dst").where("src <> dst").distinct(), JOB)
    labels, bypassed, turn = [], [], 0
    while True:
        pages = stored(_ends(left), JOB)
        alone = (F.col("o") == 0) | (F.col("i") == 0)
        strength = lambda c: F.xxhash64(F.lit(turn), c)
        between = (F.col("o") == 1) & (F.col("i") == 1) & (strength("id") > strength("before")) & (strength("id") > strength("after"))
        total, gone = pages.agg(F.count("*"), F.count_if(alone | between)).first()
        if not total:
            break
        turn += 1
        if gone >= worthwhile * total:
            labels.append(pages.where(alone).select("id", F.col("id").alias("root")))
            passed = pages.where(between).select("id", "before", "after")
            bypassed.append(passed)
            linked = passed.where("before <> after").select(F.col("before").alias("src"), F.col("after").alias("dst"))
            left = stored(_without(left.unionByName(linked), pages.where(alone | between)).distinct(), JOB)
            continue
        colours = _coloured(left, pages)
        at = lambda side: colours.select(F.col("id").alias(side), F.col("colour").alias(f"{side}_colour"))
        inner = left.join(at("src"), "src").join(at("dst"), "dst").where("src_colour = dst_colour")
        inner = stored(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")), JOB)
        own = reached(inner, colours.where("id = colour"))
        done = stored(own.join(colours, "id").select("id", F.col("colour").alias("root")), JOB)
        labels.append(done)
        left = stored(_without(left, done), JOB)
    known = links.select(F.col("src").alias("id"), F.col("src").alias("root")).limit(0)
    for more in labels:
        known = known.unionByName(more)
    # Pages that lost all their neighbours are alone.
    named = known.select("id")
    for passed in bypassed:
        named = named.unionByName(passed.select("id"))
    lost = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct().join(named, "id", "left_anti")
    known = stored(known.unionByName(lost.select("id", F.col("id").alias("root"))), JOB)
    # Neighbours of a bypassed page went later than it, so they are known by now.
    for passed in reversed(bypassed):
        side = lambda c: known.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root"))
        placed = passed.join(side("before"), "before").join(side("after"), "after")
        known = stored(known.unionByName(placed.select("id", F.when(F.col("before_root") == F.col("after_root"), F.col("before_root")).otherwise(F.col("id")).alias("root"))), JOB)
    smallest = known.groupBy("root").agg(F.min("id").alias("component"))
    return known.join(smallest, "root").select("id", "component")


def bow_tie(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """id, component and region of every page: the ends of ``edges`` (src, dst) and ``pages`` (id).

    The core is the largest strong component, that with the smallest id among equals.
    Pages that reach it are ``in``, pages that it reaches ``out``; others are
    ``tendril`` if they hang together with it at all, else ``disconnected``.
    """
    links = stored(edges.select("src", "dst").where("src <> dst").distinct(), JOB)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    every = pages.select("id").unionByName(ends).where("id is not null").distinct()
    found = stored(every.join(strong_components(links), "id", "left").select("id", F.coalesce("component", "id").alias("component")), JOB)
    core = found.groupBy("component").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "component").first()
    if core is None:
        return found.withColumn("region", F.lit("core"))
    inside = stored(found.where(F.col("component") == core.component).select("id"), JOB)
    out = reached(links, inside)
    into = reached(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), inside)
    joined = component_ids(links)
    near = joined.join(joined.where(F.col("id") == core.component).select("component"), "component", "left_semi")
    sets = [into.select("id", F.lit(1).alias("of")), out.select("id", F.lit(2).alias("of")), near.select("id", F.lit(3).alias("of"))]
    of = sets[0].unionByName(sets[1]).unionByName(sets[2]).groupBy("id").agg(F.min("of").alias("of"))
    region = F.when(F.col("component") == core.component, "core").when(F.col("of") == 1, "in").when(F.col("of") == 2, "out").when(F.col("of") == 3, "tendril").otherwise("disconnected")
    return found.join(of, "id", "left").select("id", "component", region.alias("region"))
