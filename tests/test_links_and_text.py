"""Live-edge rules, validation, degrees, text parsing and writers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkrank.operators import links as L

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)
LINK_SCHEMA = "link_id BIGINT, src BIGINT, dst BIGINT, op STRING, fetched_at TIMESTAMP, ingested_at TIMESTAMP"


def at(h):
    return T0 + dt.timedelta(hours=h)


def made_up_links(spark):
    # Made-up link observations covering the odd cases of the log.
    rows = [
        (1, 1, 2, "add", at(1), at(1)),
        (1, 1, 2, "add", at(1), at(1)),  # redelivered copy
        (2, 1, 2, "del", at(2), at(2)),
        (3, 1, 2, "add", at(0), at(50)),  # late add older than the del
        (4, 2, 3, "add", at(5), at(5)),
        (5, 2, 3, "del", at(5), at(6)),  # del at the same instant wins
        (6, 3, 3, "add", at(1), at(1)),  # self-loop kept
        (7, None, 4, "add", at(1), at(1)),
        (8, 4, 5, "Add", at(1), at(1)),  # case matters
        (9, 4, 5, " add", at(1), at(1)),
        (10, 5, 6, "add", at(3), at(3)),
        (11, 5, 6, "add", at(9), at(9)),
        (12, 6, 7, None, at(1), at(1)),
    ]
    return spark.createDataFrame(rows, LINK_SCHEMA)


def test_links_at_several_moments(spark):
    moments = {"early": F.lit(at(2)), "late": F.lit(at(6)), "now": None}
    found = {(r.src, r.dst): (r.early, r.late, r.now) for r in L.live_at(made_up_links(spark), moments).collect()}
    assert found == {(1, 2): (True, False, False), (2, 3): (False, False, False), (3, 3): (True, True, True), (5, 6): (False, True, True)}


def test_links_are_decided_without_a_sort(spark):
    plan = L.current_links(made_up_links(spark))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_current_links_rules(spark):
    live = {(r.src, r.dst): r.last_seen for r in L.current_links(made_up_links(spark)).collect()}
    assert set(live) == {(3, 3), (5, 6)}
    assert live[(5, 6)] == at(9)


def test_validation_reasons(spark):
    tagged = L.validate_links(made_up_links(spark))
    counts = {r.reason: r["count"] for r in tagged.groupBy("reason").count().collect()}
    assert counts == {"accepted": 8, "repeated_delivery": 1, "null_endpoint": 1, "bad_op": 3}


def test_page_degrees(spark):
    edges = spark.createDataFrame([(1, 2), (2, 2), (3, 2)], "src BIGINT, dst BIGINT")
    catalog = spark.createDataFrame([(9,), (1,)], "page_id BIGINT")
    rows = {r.page_id: (r.out_degree, r.in_degree, r.in_catalog) for r in L.page_degrees(edges, catalog).collect()}
    assert rows == {1: (1, 0, True), 2: (1, 3, False), 3: (1, 0, False), 9: (0, 0, True)}


def test_verdicts_latest_and_true_wins_ties(spark):
    rows = [
        (1, False, at(1), "manual"),
        (1, True, at(1), "heuristic"),
        (2, True, at(1), "manual"),
        (2, False, at(2), "manual"),
        (3, None, at(5), "manual"),
    ]
    df = spark.createDataFrame(rows, "page_id BIGINT, is_spam BOOLEAN, labeled_at TIMESTAMP, source STRING")
    got = {r.page_id: r.is_spam for r in L.current_verdicts(df).collect()}
    assert got == {1: True, 2: False}


LINES = [
    ("1,2", [(1, 2)]),
    ("1,2,3", [(1, 2)]),
    ("1,2,3,4", [(1, 2), (3, 4)]),
    ("-1,2", [(1, 2)]),
    ("x007,08y", [(7, 8)]),
    ("9,10\r", [(9, 10)]),
    ("1, 2", []),
    ("src,dst", []),
    ("1\t2", []),
    ("", []),
    ("(5,0.25)", [(5, 0)]),
    ("(7,1.0E-4)", [(7, 1)]),
    ("١٠,٢", []),
]
