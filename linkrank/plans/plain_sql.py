"""Plain SQL statements of what the jobs compute, for checking them with DuckDB.

Each constant reads the tables as views named after them (``web_links``,
``web_pages``, ``lineitem``, ...) and returns the same columns as the job of
the same name. Rank loops are unrolled into one materialised step per round.
Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

# Live edges: the latest fetched_at per pair decides; a 'del' wins ties.
LIVE_EDGES = """
SELECT l.src, l.dst, l.last_seen
FROM (
    SELECT src, dst, max(fetched_at) AS last_seen
    FROM web_links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND op IN ('add', 'del')
    GROUP BY src, dst
) l
JOIN web_links w
  ON w.src = l.src AND w.dst = l.dst AND w.fetched_at = l.last_seen AND w.op IN ('add', 'del')
GROUP BY l.src, l.dst, l.last_seen
HAVING NOT bool_or(w.op = 'del')
"""

CURRENT_LINKS = f"""
SELECT src, dst, timezone('UTC', last_seen) AS last_seen FROM ({LIVE_EDGES})
"""

LINK_HISTORY = """
WITH d AS (
    SELECT src, dst, fetched_at AS t, bool_or(op = 'del') AS off FROM web_links
    WHERE src IS NOT NULL AND dst IS NOT NULL AND op IN ('add', 'del') GROUP BY ALL
),
begun AS (
    SELECT a.src, a.dst, a.t FROM d a LEFT JOIN d b ON a.src = b.src AND a.dst = b.dst AND b.t < a.t
    WHERE NOT a.off GROUP BY a.src, a.dst, a.t HAVING coalesce(arg_max(b.off, b.t), true)
)
SELECT s.src, s.dst, timezone('UTC', s.t) AS valid_from, timezone('UTC', min(e.t)) AS valid_to
FROM begun s LEFT JOIN d e ON s.src = e.src AND s.dst = e.dst AND e.off AND e.t > s.t
GROUP BY s.src, s.dst, s.t
"""

CRAWL_PAGES = f"""
SELECT page_id AS id FROM web_pages
UNION SELECT src FROM ({LIVE_EDGES})
UNION SELECT dst FROM ({LIVE_EDGES})
"""

PAGE_SET = f"""
WITH live AS ({LIVE_EDGES}),
pages AS ({CRAWL_PAGES}),
o AS (SELECT src AS id, count(*) AS c FROM live GROUP BY src),
i AS (SELECT dst AS id, count(*) AS c FROM live GROUP BY dst)
SELECT p.id AS page_id,
       coalesce(o.c, 0)::BIGINT AS out_degree,
       coalesce(i.c, 0)::BIGINT AS in_degree,
       p.id IN (SELECT page_id FROM web_pages) AS in_catalog
FROM pages p LEFT JOIN o ON o.id = p.id LEFT JOIN i ON i.id = p.id
"""

GRAPH_SUMMARY = f"""
WITH ps AS ({PAGE_SET}), live AS ({LIVE_EDGES})
SELECT (SELECT count(*) FROM live)::BIGINT AS live_edges,
       count(*)::BIGINT AS pages,
       (SELECT count(DISTINCT page_id) FROM web_pages)::BIGINT AS catalog_pages,
       count(*) FILTER (WHERE out_degree = 0)::BIGINT AS dangling,
       count(*) FILTER (WHERE in_degree = 0)::BIGINT AS no_in_links,
       (SELECT count(*) FROM live WHERE src = dst)::BIGINT AS self_loops,
       min(page_id) AS smallest_id,
       max(page_id) AS largest_id
FROM ps
"""

ADJACENCY_LISTS = f"""
SELECT src, list(dst ORDER BY dst) AS dsts, count(*)::BIGINT AS out_degree
FROM ({LIVE_EDGES}) GROUP BY src
"""

DEGREE_HISTOGRAM = f"""
WITH ps AS ({PAGE_SET})
SELECT 'out' AS direction, out_degree AS degree, count(*)::BIGINT AS pages FROM ps GROUP BY out_degree
UNION ALL
SELECT 'in', in_degree, count(*)::BIGINT FROM ps GROUP BY in_degree
"""

RECIPROCAL_LINKS = f"""
WITH live AS ({LIVE_EDGES})
SELECT a.src AS page_a, a.dst AS page_b
FROM live a JOIN live b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

CRAWL_FRONTIER = f"""
SELECT dst AS page_id, count(*)::BIGINT AS in_links
FROM ({LIVE_EDGES})
WHERE dst NOT IN (SELECT page_id FROM web_pages)
GROUP BY dst
"""


def pagerank_sql(edges: str, pages: str, rounds: int, teleport: float = 0.15) -> str:
    """Unrolled PageRank over a multiset of edges (src, dst) and extra pages (id).

    Returns rows (id, rank) after ``rounds`` rounds and, in ``trace`` form,
    the dangling mass per round via ``pagerank_trace_sql``.
    """
    return _pagerank_ctes(edges, pages, rounds, teleport) + f"SELECT id, rank FROM r{rounds}"


def pagerank_trace_sql(edges: str, pages: str, rounds: int, teleport: float = 0.15) -> str:
    body = " UNION ALL ".join(
        f"SELECT {t}::INTEGER AS iteration, (SELECT d FROM d{t}) AS dangling_mass" for t in range(1, rounds + 1)
    )
    return _pagerank_ctes(edges, pages, rounds, teleport) + body


def _pagerank_ctes(edges: str, pages: str, rounds: int, teleport: float) -> str:
    a = float(teleport)
    parts = [
        f"e AS ({edges})",
        "deg AS (SELECT src, count(*)::DOUBLE AS outdeg FROM e GROUP BY src)",
        "w AS (SELECT e.src, e.dst, 1.0::DOUBLE / deg.outdeg AS w FROM e JOIN deg USING (src))",
        f"allp AS (SELECT src AS id FROM e UNION SELECT dst FROM e UNION SELECT id FROM ({pages}))",
        "pg AS (SELECT allp.id, deg.outdeg IS NULL AS dangling FROM allp LEFT JOIN deg ON deg.src = allp.id)",
        "n AS (SELECT count(*)::DOUBLE AS n FROM pg)",
        "r0 AS MATERIALIZED (SELECT pg.id, pg.dangling, 1.0::DOUBLE / n.n AS rank FROM pg, n)",
    ]
    for t in range(1, rounds + 1):
        parts.append(f"d{t} AS MATERIALIZED (SELECT coalesce(sum(rank), 0.0)::DOUBLE AS d FROM r{t-1} WHERE dangling)")
        parts.append(
            f"m{t} AS MATERIALIZED (SELECT w.dst AS id, sum(r.rank * w.w) AS m FROM r{t-1} r JOIN w ON w.src = r.id GROUP BY w.dst)"
        )
        parts.append(
            f"r{t} AS MATERIALIZED (SELECT pg.id, pg.dangling, "
            f"{1.0 - a}::DOUBLE * (coalesce(m{t}.m, 0.0) + d{t}.d / n.n) + {a}::DOUBLE / n.n AS rank "
            f"FROM pg CROSS JOIN n CROSS JOIN d{t} LEFT JOIN m{t} ON m{t}.id = pg.id)"
        )
    return "WITH " + ",\n".join(parts) + "\n"


NO_PAGES = "SELECT NULL::BIGINT AS id WHERE false"
LIVE_PAIRS = f"SELECT src, dst FROM ({LIVE_EDGES})"
CATALOG_PAGES = "SELECT page_id AS id FROM web_pages"

LINK_RANK = f"SELECT id AS page_id, rank FROM ({pagerank_sql(LIVE_PAIRS, CATALOG_PAGES, 10)})"
LINK_RANK_TRACE = pagerank_trace_sql(LIVE_PAIRS, CATALOG_PAGES, 10)

RANK_ONE_ROUND = (
    _pagerank_ctes(LIVE_PAIRS, CATALOG_PAGES, 1, 0.15)
    + "SELECT r1.id AS page_id, coalesce(m1.m, 0.0) AS incoming_mass, r1.rank FROM r1 LEFT JOIN m1 ON m1.id = r1.id"
)

TOP_RANKED_PAGES = f"""
SELECT row_number() OVER (ORDER BY rank DESC, page_id)::INTEGER AS position, r.page_id, p.url, r.rank
FROM ({LINK_RANK}) r LEFT JOIN web_pages p USING (page_id)
ORDER BY rank DESC, page_id LIMIT 100
"""

PURCHASE_LINKS = """
SELECT a.l_partkey::BIGINT AS src, b.l_partkey::BIGINT AS dst
FROM lineitem a JOIN lineitem b
  ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
WHERE a.l_quantity >= 45 AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL
"""

PURCHASE_LINKS_UNFILTERED = """
SELECT a.l_partkey::BIGINT AS src, b.l_partkey::BIGINT AS dst
FROM lineitem a JOIN lineitem b
  ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
WHERE a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL
"""


def scaled_score_sql(edges: str) -> str:
    ranks = pagerank_sql(edges, NO_PAGES, 10)
    return f"SELECT id, round(rank * (SELECT count(*) FROM ({ranks})), 6) AS score FROM ({ranks})"


PURCHASE_LINK_RANK = scaled_score_sql(PURCHASE_LINKS)
PURCHASE_LINK_RANK_UNFILTERED = scaled_score_sql(PURCHASE_LINKS_UNFILTERED)

PURCHASE_GRAPH_SUMMARY = f"""
WITH e AS ({PURCHASE_LINKS}),
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM e)::BIGINT AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e))::BIGINT AS distinct_edges,
       (SELECT count(*) FROM ids)::BIGINT AS pages,
       (SELECT count(*) FROM ids WHERE id NOT IN (SELECT src FROM e))::BIGINT AS dangling,
       (SELECT count(*) FROM ids WHERE id NOT IN (SELECT dst FROM e))::BIGINT AS no_in_links,
       (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS self_loops,
       (SELECT min(id) FROM ids) AS smallest_id
"""

SPAM_LABEL_CURRENT = """
WITH t AS (
    SELECT page_id, max(labeled_at) AS decided_at FROM spam_labels
    WHERE is_spam IS NOT NULL AND page_id IS NOT NULL GROUP BY page_id
)
SELECT t.page_id, bool_or(s.is_spam) AS is_spam, timezone('UTC', t.decided_at) AS decided_at
FROM t JOIN spam_labels s ON s.page_id = t.page_id AND s.labeled_at = t.decided_at AND s.is_spam IS NOT NULL
GROUP BY t.page_id, t.decided_at
"""

LATE_LINK_REPORT = """
WITH once AS (SELECT DISTINCT link_id, fetched_at, ingested_at FROM web_links)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 3600000000)::BIGINT AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(fetched_at)) / 1e6)::DOUBLE AS max_delay_seconds
FROM once GROUP BY 1
"""

LINK_VALIDATION = """
WITH t AS (
    SELECT CASE
        WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
        WHEN op IS NULL OR op NOT IN ('add', 'del') THEN 'bad_op'
        ELSE 'ok' END AS r, link_id
    FROM web_links
)
SELECT r AS reason, count(*)::BIGINT AS rows FROM t WHERE r <> 'ok' GROUP BY r
UNION ALL
SELECT 'accepted', count(DISTINCT link_id)::BIGINT FROM t WHERE r = 'ok' HAVING count(*) > 0
UNION ALL
SELECT 'repeated_delivery', (count(*) - count(DISTINCT link_id))::BIGINT FROM t WHERE r = 'ok'
HAVING count(*) > count(DISTINCT link_id)
"""

HEAVY_LINKED_TARGETS = """
WITH c AS (SELECT DISTINCT link_id, dst FROM web_links WHERE op = 'add' AND dst IS NOT NULL),
m AS (SELECT count(*) AS m FROM c)
SELECT dst, count(*)::DOUBLE AS links FROM c GROUP BY dst HAVING count(*) >= 0.01 * (SELECT m FROM m)
"""

URL_DUPLICATES = """
WITH s AS (SELECT url, min(page_id) AS canonical_id FROM web_pages GROUP BY url HAVING count(DISTINCT page_id) > 1)
SELECT p.page_id, s.canonical_id FROM web_pages p JOIN s USING (url)
"""

NORMALIZED_HOST = "regexp_replace(lower(trim(host)), '\\.$', '')"

PAGE_CATALOG_VALIDATION = f"""
WITH s AS (SELECT url FROM web_pages GROUP BY url HAVING count(DISTINCT page_id) > 1),
f AS (
    SELECT list_filter([
        CASE WHEN host <> {NORMALIZED_HOST} THEN 'host_not_normalized' END,
        CASE WHEN {NORMALIZED_HOST} <> lower(regexp_extract(url, '://([^/?#]*)', 1)) THEN 'host_mismatch' END,
        CASE WHEN url IN (SELECT url FROM s) THEN 'shared_url' END,
        CASE WHEN http_status IS NULL THEN 'never_fetched' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM web_pages
)
SELECT reason, count(*)::BIGINT AS pages
FROM (SELECT unnest(CASE WHEN len(reasons) = 0 THEN ['ok'] ELSE reasons END) AS reason FROM f)
GROUP BY reason
"""

PAGE_HOSTS = f"SELECT page_id, {NORMALIZED_HOST} AS host FROM web_pages"

RANK_BY_HOST = f"""
SELECT h.host, count(*)::BIGINT AS pages, sum(r.rank) AS rank_sum
FROM ({LINK_RANK}) r LEFT JOIN ({PAGE_HOSTS}) h USING (page_id)
GROUP BY h.host
"""

HOST_EDGES = f"""
SELECT a.host AS src_host, b.host AS dst_host
FROM ({LIVE_EDGES}) l
JOIN ({PAGE_HOSTS}) a ON a.page_id = l.src
JOIN ({PAGE_HOSTS}) b ON b.page_id = l.dst
"""

HOST_LINKS = f"SELECT src_host, dst_host, count(*)::BIGINT AS links FROM ({HOST_EDGES}) GROUP BY ALL"

HOST_RANK = (
    "SELECT id AS host, rank FROM ("
    + pagerank_sql(
        f"SELECT DISTINCT src_host AS src, dst_host AS dst FROM ({HOST_EDGES}) WHERE src_host <> dst_host",
        f"SELECT DISTINCT host AS id FROM ({PAGE_HOSTS})",
        10,
    )
    + ")"
)

DUMP_EDGES = r"""
WITH lines AS (
    SELECT path, unnest(string_split(content, chr(10))) AS line FROM link_dumps
),
m AS (SELECT path, line, regexp_extract_all(line, '(\d+),(\d+)', 0) AS ms FROM lines),
ok AS (
    SELECT path, ms FROM m
    WHERE NOT list_bool_or(list_transform(ms, lambda x:
        length(ltrim(split_part(x, ',', 1), '0')) > 19
        OR (length(ltrim(split_part(x, ',', 1), '0')) = 19 AND ltrim(split_part(x, ',', 1), '0') > '9223372036854775807')
        OR length(ltrim(split_part(x, ',', 2), '0')) > 19
        OR (length(ltrim(split_part(x, ',', 2), '0')) = 19 AND ltrim(split_part(x, ',', 2), '0') > '9223372036854775807')))
       OR len(ms) = 0
)
SELECT path, CAST(split_part(x, ',', 1) AS BIGINT) AS src, CAST(split_part(x, ',', 2) AS BIGINT) AS dst
FROM (SELECT path, unnest(ms) AS x FROM ok)
"""

EDGE_FILE_INGEST = DUMP_EDGES

DUMP_LINK_RECONCILE = f"""
WITH d AS (SELECT DISTINCT src, dst FROM ({DUMP_EDGES})),
l AS (SELECT src, dst FROM ({LIVE_EDGES}))
SELECT status, count(*)::BIGINT AS pairs FROM (
    SELECT CASE WHEN d.src IS NOT NULL AND l.src IS NOT NULL THEN 'both'
                WHEN d.src IS NOT NULL THEN 'dump_only' ELSE 'live_only' END AS status
    FROM d FULL OUTER JOIN l ON d.src = l.src AND d.dst = l.dst
) GROUP BY status
"""

LIVE_EDGES_EXPORT = f"SELECT src, dst FROM ({LIVE_EDGES})"

RUN_FILES = r"""
SELECT path, content, written_at,
       regexp_extract(path, '^/data/rankruns/([^/]+)/Iteration(\d+)/(.*)$', 1) AS run,
       CAST(NULLIF(regexp_extract(path, '^/data/rankruns/([^/]+)/Iteration(\d+)/(.*)$', 2), '') AS INTEGER) AS iteration,
       regexp_extract(path, '^/data/rankruns/([^/]+)/Iteration(\d+)/(.*)$', 3) AS rel
FROM rank_dumps
WHERE regexp_matches(path, '^/data/rankruns/([^/]+)/Iteration(\d+)/(.*)$')
"""

RANK_OUTPUT_READBACK = rf"""
WITH f AS ({RUN_FILES}),
done AS (SELECT DISTINCT run, iteration FROM f WHERE rel = '_SUCCESS'),
lines AS (
    SELECT f.run, f.iteration, trim(unnest(string_split(f.content, chr(10))), ' ' || chr(9) || chr(13) || chr(12) || chr(11)) AS line
    FROM f JOIN done USING (run, iteration)
    WHERE regexp_matches(f.rel, '^part-[^/]*$')
)
SELECT run, iteration,
       CAST(regexp_extract(line, '^\((\d+),(.*)\)$', 1) AS BIGINT) AS id,
       CAST(regexp_extract(line, '^\((\d+),(.*)\)$', 2) AS DOUBLE) AS rank
FROM lines
WHERE regexp_matches(line, '^\((\d+),([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|NaN|-?Infinity)\)$')
"""

RUN_SUMMARY = rf"""
WITH f AS ({RUN_FILES}),
done AS (SELECT run, iteration, max(written_at) AS finished_at FROM f WHERE rel = '_SUCCESS' GROUP BY ALL),
r AS ({RANK_OUTPUT_READBACK}),
t AS (SELECT run, iteration, count(*) AS pages, sum(rank) AS rank_sum FROM r GROUP BY ALL),
dm AS (
    SELECT run, iteration, CAST(regexp_extract(trim(line), '^\((\d+),(.*)\)$', 2) AS DOUBLE) AS dangling_mass
    FROM (SELECT run, iteration, unnest(string_split(content, chr(10))) AS line FROM f WHERE rel = 'Dummy/part-00000')
    WHERE regexp_matches(trim(line), '^\(0+,')
)
SELECT done.run, done.iteration, coalesce(t.pages, 0)::BIGINT AS pages, coalesce(t.rank_sum, 0.0) AS rank_sum,
       dm.dangling_mass, timezone('UTC', done.finished_at) AS finished_at
FROM done LEFT JOIN t USING (run, iteration) LEFT JOIN dm USING (run, iteration)
"""

INCOMPLETE_RUNS = rf"""
WITH f AS ({RUN_FILES}),
done AS (SELECT DISTINCT run, iteration FROM f WHERE rel = '_SUCCESS')
SELECT run, iteration,
       count(*) FILTER (WHERE regexp_matches(rel, '^part-[^/]*$'))::BIGINT AS part_files,
       count(*) FILTER (WHERE starts_with(rel, '_temporary/'))::BIGINT AS temporary_files,
       timezone('UTC', max(written_at)) AS last_written
FROM f WHERE (run, iteration) NOT IN (SELECT (run, iteration) FROM done)
GROUP BY run, iteration
"""

CHAIN_K = 100
CHAIN_GRAPH_WRITE = f"""
SELECT id::BIGINT AS src, (id + 1)::BIGINT AS dst FROM range(1, {CHAIN_K * CHAIN_K + 1}) t(id) WHERE id % {CHAIN_K} <> 0
"""
CHAIN_GRAPH_RANK_K = 1000
CHAIN_GRAPH_RANK = pagerank_sql(
    f"SELECT id::BIGINT AS src, (id + 1)::BIGINT AS dst FROM range(1, {CHAIN_GRAPH_RANK_K ** 2 + 1}) t(id) WHERE id % {CHAIN_GRAPH_RANK_K} <> 0",
    f"SELECT id::BIGINT AS id FROM range(1, {CHAIN_GRAPH_RANK_K ** 2 + 1}) t(id)",
    10,
)
# The whole k-chain graph ranked directly; equals the one-chain shortcut.
CHAIN_RANK_RUN = pagerank_sql(
    f"SELECT id::BIGINT AS src, (id + 1)::BIGINT AS dst FROM range(1, {CHAIN_K * CHAIN_K + 1}) t(id) WHERE id % {CHAIN_K} <> 0",
    f"SELECT id::BIGINT AS id FROM range(1, {CHAIN_K * CHAIN_K + 1}) t(id)",
    10,
)

STREAM_OUT_DEGREE = f"SELECT src, count(*)::BIGINT AS out_degree FROM ({LIVE_EDGES}) GROUP BY src"

LINK_STREAM_INGEST = """
SELECT DISTINCT link_id, src, dst, op, timezone('UTC', fetched_at) AS fetched_at, timezone('UTC', ingested_at) AS ingested_at
FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL AND op IN ('add', 'del')
"""

STREAM_IN_LINK_COUNTS_HOURLY = """
WITH c AS (
    SELECT DISTINCT link_id, dst, (epoch_us(fetched_at) // 3600000000) * 3600000000 AS w_us, ingested_at
    FROM web_links WHERE op = 'add' AND src IS NOT NULL AND dst IS NOT NULL
)
SELECT make_timestamp(w_us) AS window_start, dst, count(*)::BIGINT AS links FROM c
WHERE epoch_us(ingested_at) <= w_us + 25 * 3600000000
GROUP BY w_us, dst
"""


def live_edges_before(instant: str) -> str:
    """Live edges computed only from rows fetched before a UTC instant."""
    rows = f"(SELECT * FROM web_links WHERE fetched_at < TIMESTAMPTZ '{instant} 00:00:00+00')"
    return LIVE_EDGES.replace("FROM web_links", f"FROM {rows}").replace("JOIN web_links w", f"JOIN {rows} w")


MONTHLY_SNAPSHOTS = ("2026-07-01", "2026-08-01", "2026-09-01")

MONTHLY_LINK_RANK = "\nUNION ALL\n".join(
    f"SELECT TIMESTAMP '{s} 00:00:00' AS snapshot, id AS page_id, rank FROM ("
    + pagerank_sql(
        f"SELECT src, dst FROM ({live_edges_before(s)})",
        f"SELECT page_id AS id FROM web_pages WHERE discovered_at < TIMESTAMPTZ '{s} 00:00:00+00'",
        10,
    )
    + ")"
    for s in MONTHLY_SNAPSHOTS
)

# Breadth-first hops from the portal home page; the depth bound is far above
# the graph's depth, and only the least hop count per page is kept.
HOP_DISTANCE = f"""
WITH RECURSIVE live AS ({LIVE_EDGES}),
walk(id, hops) AS (
    SELECT page_id, 0 FROM web_pages WHERE url = 'https://portal.example/'
    UNION
    SELECT l.dst, w.hops + 1 FROM walk w JOIN live l ON l.src = w.id WHERE w.hops < 64
)
SELECT id AS page_id, min(hops)::INTEGER AS hops FROM walk GROUP BY id
"""


def seeded_pagerank_sql(edges: str, pages: str, seeds: str, rounds: int, teleport: float = 0.15) -> str:
    """Unrolled PageRank whose teleport and dangling mass go to seeds (id, p); rows with rank > 0."""
    a = float(teleport)
    parts = [
        f"e AS ({edges})",
        f"s AS ({seeds})",
        "deg AS (SELECT src, count(*)::DOUBLE AS outdeg FROM e GROUP BY src)",
        "w AS (SELECT e.src, e.dst, 1.0::DOUBLE / deg.outdeg AS w FROM e JOIN deg USING (src))",
        f"allp AS (SELECT src AS id FROM e UNION SELECT dst FROM e UNION SELECT id FROM ({pages}) UNION SELECT id FROM s)",
        "pg AS (SELECT allp.id, deg.outdeg IS NULL AS dangling, coalesce(s.p, 0.0) AS p FROM allp "
        "LEFT JOIN deg ON deg.src = allp.id LEFT JOIN s ON s.id = allp.id)",
        "r0 AS MATERIALIZED (SELECT id, dangling, p, p AS rank FROM pg)",
    ]
    for t in range(1, rounds + 1):
        parts.append(f"d{t} AS MATERIALIZED (SELECT coalesce(sum(rank), 0.0)::DOUBLE AS d FROM r{t-1} WHERE dangling)")
        parts.append(
            f"m{t} AS MATERIALIZED (SELECT w.dst AS id, sum(r.rank * w.w) AS m FROM r{t-1} r JOIN w ON w.src = r.id GROUP BY w.dst)"
        )
        parts.append(
            f"r{t} AS MATERIALIZED (SELECT pg.id, pg.dangling, pg.p, "
            f"{1.0 - a}::DOUBLE * (coalesce(m{t}.m, 0.0) + d{t}.d * pg.p) + {a}::DOUBLE * pg.p AS rank "
            f"FROM pg CROSS JOIN d{t} LEFT JOIN m{t} ON m{t}.id = pg.id)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM r{rounds} WHERE rank > 0"


TRUSTED_SEEDS = f"""
SELECT page_id AS id, 1.0::DOUBLE / count(*) OVER () AS p
FROM ({SPAM_LABEL_CURRENT}) WHERE NOT is_spam
"""

TRUST_RANK = (
    "SELECT id AS page_id, rank AS trust FROM ("
    + seeded_pagerank_sql(LIVE_PAIRS, CATALOG_PAGES, TRUSTED_SEEDS, 10)
    + ")"
)
