"""Operators on the link log: validation, the live edge set and page degrees.

All of them are single hash aggregations or unions of narrow projections.
Partial (map-side) aggregation runs before every shuffle, so a portal page
that is the target of a large share of all rows sends only one partial row per
input partition across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPS = ("add", "del")
#: Stands for a missing time, which comes before all others.
NEVER = -(1 << 62)


def usable(col_src: str = "src", col_dst: str = "dst", col_op: str = "op") -> Column:
    """A link row can change the graph: both endpoints known, op exactly add/del."""
    return (
        F.col(col_src).isNotNull()
        & F.col(col_dst).isNotNull()
        & F.col(col_op).isNotNull()
        & F.col(col_op).isin(*OPS)
    )


def _decision(at: str, removes: Column) -> Column:
    """Time and removal in one number, so that the greatest decides. Numbers, unlike structs, are aggregated without a sort."""
    return F.coalesce(F.unix_micros(at), F.lit(NEVER)) * 2 + removes.cast("long")


def _removed(decision: str) -> Column:
    return F.col(decision).bitwiseAND(F.lit(1)) == 1


def _decided(rows: DataFrame, at: str, removes: Column) -> DataFrame:
    found = rows.groupBy("src", "dst").agg(F.max(_decision(at, removes)).alias("d"))
    last_seen = F.timestamp_micros(F.nullif(F.shiftright("d", 1), F.lit(NEVER)))
    return found.select("src", "dst", last_seen.alias("last_seen"), _removed("d").alias("removed"))


def link_decisions(links: DataFrame) -> DataFrame:
    """Latest decision per (src, dst): ``last_seen`` and whether it removes the pair.

    The row with the greatest ``fetched_at`` decides; among rows sharing that
    instant a removal wins. One ``max`` expresses both rules, and being
    idempotent it ignores redelivered rows and arrival order.
    """
    return _decided(links.where(usable()), "fetched_at", F.col("op") == "del")


def live_at(links: DataFrame, moments: dict[str, Column | None]) -> DataFrame:
    """src, dst and, for each of the named ``moments``, whether rows fetched before it leave the pair live.

    All rows count for a moment that is None. The log is read once for all moments.
    """
    decision = _decision("fetched_at", F.col("op") == "del")
    latest = lambda moment: F.max(decision if moment is None else F.when(F.col("fetched_at") < moment, decision))
    found = links.where(usable()).groupBy("src", "dst").agg(*[latest(moment).alias(name) for name, moment in moments.items()])
    return found.select("src", "dst", *[F.coalesce(~_removed(name), F.lit(False)).alias(name) for name in moments])


def current_links(links: DataFrame) -> DataFrame:
    """Live edges: pairs whose deciding observation adds them. Columns src, dst, last_seen."""
    return link_decisions(links).where(~F.col("removed")).select("src", "dst", "last_seen")


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """One decision per pair, by the same rule, from rows of src, dst, last_seen, removed."""
    return _decided(decisions, "last_seen", F.col("removed"))


def link_spells(links: DataFrame) -> DataFrame:
    """src, dst, valid_from, valid_to of every time span in which a pair was live.

    All rows of a pair at one instant decide together, and a removal wins. A spell
    begins with the first 'add' while the pair isn't live and ends with the next
    'del'; valid_to is null while it lasts.
    """
    decided = links.where(usable()).groupBy("src", "dst", "fetched_at").agg(F.bool_or(F.col("op") == "del").alias("off"))
    in_time = Window.partitionBy("src", "dst").orderBy("fetched_at")
    turns = decided.withColumn("was_off", F.lag("off", 1, True).over(in_time)).where("off <> was_off")
    spells = turns.select("src", "dst", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "off")
    return spells.where("not off").drop("off")


def validate_links(links: DataFrame) -> DataFrame:
    """Tag every link row with the first reason that applies.

    ``null_endpoint``, then ``bad_op``, then ``repeated_delivery`` for every
    copy of a link_id but one, else ``accepted``. Copies of one link_id are
    identical, so which copy is kept does not matter; the one with the least
    row id is.
    """
    tagged = links.withColumn("_row", F.monotonically_increasing_id())
    first = tagged.groupBy("link_id").agg(F.min("_row").alias("_first"))
    joined = tagged.join(first, "link_id", "left")
    reason = (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit("null_endpoint"))
        .when(F.col("op").isNull() | ~F.col("op").isin(*OPS), F.lit("bad_op"))
        .when(F.col("_row") != F.col("_first"), F.lit("repeated_delivery"))
        .otherwise(F.lit("accepted"))
    )
    return joined.withColumn("reason", reason).drop("_row", "_first")


def page_degrees(edges: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Every page with its degrees.

    Pages are the endpoints of ``edges`` (src, dst; every row counts) plus the
    ids of ``catalog`` (page_id). Returns page_id, out_degree, in_degree,
    in_catalog. One union and one aggregation, with no join.
    """
    parts = [
        edges.select(F.col("src").alias("page_id"), F.lit(1).alias("o"), F.lit(0).alias("i"), F.lit(False).alias("c")),
        edges.select(F.col("dst").alias("page_id"), F.lit(0).alias("o"), F.lit(1).alias("i"), F.lit(False).alias("c")),
    ]
    if catalog is not None:
        parts.append(
            catalog.select(
                F.col("page_id"), F.lit(0).alias("o"), F.lit(0).alias("i"), F.lit(True).alias("c")
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.where(F.col("page_id").isNotNull())
    return rows.groupBy("page_id").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
        F.max("c").alias("in_catalog"),
    )


def adjacency(edges: DataFrame) -> DataFrame:
    """Sorted out-neighbour list per source: src, dsts, out_degree.

    A report operator: one row holds a whole list, so a page with an
    unbounded out-degree makes one large row. The rank loops never use it;
    they keep edges flat.
    """
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("dsts"), F.count(F.lit(1)).alias("out_degree")
    )


def current_verdicts(labels: DataFrame) -> DataFrame:
    """Current spam verdict per page: the latest labeled_at decides, true wins ties."""
    decided = (
        labels.where(F.col("is_spam").isNotNull() & F.col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(F.max(F.struct(F.col("labeled_at"), F.col("is_spam"))).alias("d"))
    )
    return decided.select("page_id", F.col("d.is_spam").alias("is_spam"), F.col("d.labeled_at").alias("decided_at"))
