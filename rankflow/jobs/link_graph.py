"""Jobs on the structure of the crawler link graph (tables links, url_ids).

The edge set is always the cleaned feed: one edge per distinct link_id with
both endpoints; repeated links between the same pages and self-links count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankflow.operators import clustering, graph, related, urls
from rankflow.plans.regions import web_regions as regions_of
from rankflow.session import fresh_dir
from rankflow.sources import links as link_feed
from rankflow.sources.writers import export_edge_list as write_edge_lines
from rankflow.jobs.sql import WS_CHARS
from rankflow.tables import load


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges (src, dst) of the cleaned crawler feed."""
    return link_feed.link_edges(load(spark, data_dir, "links"))


def clean_links(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean link table and the quarantine of rows missing an end;
    return the clean table read back."""
    out = output_dir or fresh_dir(spark, "clean-links")
    result = link_feed.clean_links(load(spark, data_dir, "links"))
    result.links.write.mode("errorifexists").parquet(f"{out}/links")
    result.rejects.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/links")


def late_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_feed.late_links(load(spark, data_dir, "links"))


def edge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertices(link_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.out_degrees(link_edges(spark, data_dir))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degrees(link_edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency(link_edges(spark, data_dir))


def sink_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.sink_nodes(link_edges(spark, data_dir))


def source_only_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.source_only_nodes(link_edges(spark, data_dir))


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.self_loops(link_edges(spark, data_dir))


def edge_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_multiplicity(link_edges(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_histogram(link_edges(spark, data_dir))


def page_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly the pages around each page are linked with each other."""
    return clustering.page_clustering(link_edges(spark, data_dir))


def web_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages can all reach each other, and where the others lie around the largest such group."""
    return regions_of(link_edges(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, up to ten others that are linked from mostly the same pages."""
    return related.related_pages(link_edges(spark, data_dir))


def top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_in_degree(link_edges(spark, data_dir), k=10)


def approx_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.approx_node_count(link_edges(spark, data_dir))


def approx_top_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.heavy_in_degree(link_edges(spark, data_dir), share=0.01)


def export_edge_list(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cleaned links as ``src TAB dst`` lines; return the lines read back."""
    out = output_dir or fresh_dir(spark, "edge-list")
    write_edge_lines(link_edges(spark, data_dir), out)
    return spark.read.text(out)


def unlinked_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return urls.unlinked_urls(load(spark, data_dir, "url_ids"), link_edges(spark, data_dir))


def url_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return urls.url_aliases(load(spark, data_dir, "url_ids"))


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return urls.host_link_graph(link_edges(spark, data_dir), load(spark, data_dir, "url_ids"))


# DuckDB statements of the results above, over the tables as views.

CLEAN_LINK_ROWS_SQL = """
SELECT link_id, src, dst, seen_at, ingested_at, anchor, rel FROM (
    SELECT *, row_number() OVER (PARTITION BY link_id) AS copy
    FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
) WHERE copy = 1
"""

LINK_EDGES_SQL = f"SELECT src, dst FROM ({CLEAN_LINK_ROWS_SQL})"

CLEAN_LINKS_SQL = CLEAN_LINK_ROWS_SQL

LATE_LINKS_SQL = """
SELECT link_id, seen_at, ingested_at, (epoch_us(ingested_at) - epoch_us(seen_at)) / 1e6 AS lag_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY link_id) AS copy FROM links)
WHERE copy = 1 AND epoch_us(ingested_at) - epoch_us(seen_at) > 86400000000
"""

EDGE_VERTICES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}) SELECT src AS node FROM e UNION SELECT dst FROM e
"""

OUT_DEGREES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}), v AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT v.node, count(e.src)::BIGINT AS out_degree FROM v LEFT JOIN e ON e.src = v.node GROUP BY v.node
"""

IN_DEGREES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}), v AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT v.node, count(e.dst)::BIGINT AS in_degree FROM v LEFT JOIN e ON e.dst = v.node GROUP BY v.node
"""

ADJACENCY_LISTS_SQL = f"""
SELECT src AS node, list_sort(list(dst)) AS neighbors FROM ({LINK_EDGES_SQL}) GROUP BY src
"""

SINK_NODES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}) SELECT DISTINCT dst AS node FROM e WHERE dst NOT IN (SELECT src FROM e)
"""

SOURCE_ONLY_NODES_SQL = f"""
WITH e AS ({LINK_EDGES_SQL}) SELECT DISTINCT src AS node FROM e WHERE src NOT IN (SELECT dst FROM e)
"""

SELF_LOOPS_SQL = f"""
SELECT src AS node, count(*)::BIGINT AS loop_count FROM ({LINK_EDGES_SQL}) WHERE src = dst GROUP BY src
"""

EDGE_MULTIPLICITY_SQL = f"""
SELECT src, dst, count(*)::BIGINT AS edge_count FROM ({LINK_EDGES_SQL}) GROUP BY src, dst HAVING count(*) >= 2
"""

DEGREE_HISTOGRAM_SQL = f"""
SELECT out_degree, count(*)::BIGINT AS node_count FROM ({OUT_DEGREES_SQL}) GROUP BY out_degree
"""

TOP_IN_DEGREE_SQL = f"""
SELECT row_number() OVER (ORDER BY in_degree DESC, node)::BIGINT AS position, node, in_degree
FROM ({IN_DEGREES_SQL}) ORDER BY in_degree DESC, node LIMIT 10
"""

APPROX_TOP_IN_DEGREE_SQL = f"""
WITH e AS ({LINK_EDGES_SQL})
SELECT dst AS node, count(*)::BIGINT AS in_degree_estimate FROM e GROUP BY dst
HAVING count(*) >= 0.01 * (SELECT count(*) FROM e)
"""

EXPORT_EDGE_LIST_SQL = f"""
SELECT src::VARCHAR || chr(9) || dst::VARCHAR AS value FROM ({LINK_EDGES_SQL})
"""

UNLINKED_URLS_SQL = f"""
SELECT node_id, url FROM url_ids WHERE node_id NOT IN ({EDGE_VERTICES_SQL})
"""

HOST_KEYS_SQL = f"""
SELECT node_id AS node, nullif(regexp_replace(lower(trim(host, {WS_CHARS})), '^www\\.', ''), '') AS host
FROM url_ids
"""

URL_ALIASES_SQL = f"""
WITH t AS (SELECT node_id, trim(url, {WS_CHARS}) AS u FROM url_ids WHERE url IS NOT NULL),
p AS (
    SELECT node_id, CASE WHEN regexp_matches(u, '(?s)^(.*?)://([^/]*)(.*)$') THEN
        (CASE WHEN lower(regexp_extract(u, '(?s)^(.*?)://([^/]*)(.*)$', 1)) = 'http' THEN 'https'
              ELSE lower(regexp_extract(u, '(?s)^(.*?)://([^/]*)(.*)$', 1)) END)
        || '://' || lower(regexp_extract(u, '(?s)^(.*?)://([^/]*)(.*)$', 2))
        || regexp_extract(u, '(?s)^(.*?)://([^/]*)(.*)$', 3)
        ELSE u END AS f
    FROM t
),
n AS (SELECT DISTINCT node_id, regexp_replace(f, '/$', '') AS url FROM p)
SELECT url, list_sort(list(node_id)) AS node_ids, count(*)::BIGINT AS id_count FROM n GROUP BY url HAVING count(*) >= 2
"""

HOST_LINK_GRAPH_SQL = f"""
WITH h AS ({HOST_KEYS_SQL})
SELECT s.host AS src_host, d.host AS dst_host, count(*)::BIGINT AS link_count
FROM ({LINK_EDGES_SQL}) e JOIN h s ON s.node = e.src JOIN h d ON d.node = e.dst
WHERE s.host IS NOT NULL AND d.host IS NOT NULL
GROUP BY s.host, d.host
"""

PAGE_CLUSTERING_SQL = f"""
WITH pair AS (SELECT DISTINCT src AS a, dst AS b FROM ({LINK_EDGES_SQL}) WHERE src <> dst),
near AS (SELECT a, b FROM pair UNION SELECT b, a FROM pair),
degree AS (SELECT a AS node, count(*) AS k FROM near GROUP BY a),
closed AS (
    SELECT x.a AS node, count(*) AS n FROM near x JOIN near y ON y.a = x.b JOIN near z ON z.a = y.b AND z.b = x.a
    WHERE x.b < y.b GROUP BY x.a
)
SELECT v.node, coalesce(k, 0)::BIGINT AS neighbours, coalesce(n, 0)::BIGINT AS triangles,
       CASE WHEN k > 1 THEN coalesce(n, 0) / (k * (k - 1) / 2) END AS clustering
FROM ({EDGE_VERTICES_SQL}) v LEFT JOIN degree USING (node) LEFT JOIN closed USING (node)
"""

RELATED_PAGES_SQL = f"""
WITH link AS (SELECT DISTINCT src, dst FROM ({LINK_EDGES_SQL}) WHERE src <> dst),
size AS (SELECT dst, count(*) AS n FROM link GROUP BY dst),
met AS (
    SELECT a.dst AS node, b.dst AS related, count(*) AS shared
    FROM link a JOIN link b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL
),
near AS (
    SELECT node, related, shared, shared / (x.n + y.n - shared) AS similarity
    FROM met JOIN size x ON x.dst = node JOIN size y ON y.dst = related WHERE 3 * shared >= x.n + y.n
)
SELECT node, row_number() OVER (PARTITION BY node ORDER BY similarity DESC, shared DESC, related) AS position,
       related, shared::BIGINT AS shared_linkers, similarity
FROM near QUALIFY position <= 10
"""
