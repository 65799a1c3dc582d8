"""Ranking jobs on the crawler link graph (tables links, url_ids)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.jobs.link_graph import (
    CLEAN_LINK_ROWS_SQL,
    HOST_KEYS_SQL,
    HOST_LINK_GRAPH_SQL,
    LINK_EDGES_SQL,
    URL_ALIASES_SQL,
    link_edges,
)
from rankflow.jobs.sql import TRACE_SELECT, rank_rule_sql, textbook_rule_sql
from rankflow.operators import backlinks, graph as structure, results, urls
from rankflow.plans.click_depth import click_depth as depths_from
from rankflow.plans.harmonic import harmonic_centrality as nearness
from rankflow.plans.hubs import hubs_and_authorities as hub_scores
from rankflow.plans.pagerank import RankResult, pagerank, prepare_graph, textbook_pagerank
from rankflow.plans.personalized import personalized_rank as rank_from
from rankflow.plans.refresh import refresh_ranks
from rankflow.session import fresh_dir
from rankflow.sources import links as link_feed
from rankflow.sources.writers import read_rank_folder, read_top_file, write_ranks as write_rank_lines
from rankflow.sources.writers import write_top_k as write_top_file
from rankflow.tables import load

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("iterations", T.LongType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("node_count", T.LongType()),
        T.StructField("edge_count", T.LongType()),
        T.StructField("sink_count", T.LongType()),
    ]
)


def rank_link_graph(spark: SparkSession, data_dir: str, **options) -> RankResult:
    """Rank the cleaned crawler graph; options as in :func:`pagerank`."""
    return pagerank(link_edges(spark, data_dir), **options)


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_link_graph(spark, data_dir).ranks


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_link_graph(spark, data_dir).trace


def run_outcome(result: RankResult, edges: DataFrame) -> DataFrame:
    """One row: iterations, converged, node_count, edge_count, sink_count."""
    spark = edges.sparkSession
    counts = edges.agg(
        F.count(F.lit(1)).alias("edge_count"), F.count_distinct("src").alias("sources")
    ).first()
    row = (
        result.iterations,
        result.converged,
        result.node_count,
        int(counts["edge_count"]),
        result.node_count - int(counts["sources"]),
    )
    return spark.createDataFrame([row], OUTCOME_SCHEMA)


def rank_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = link_edges(spark, data_dir)
    return run_outcome(pagerank(edges), edges)


def rank_fixed_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_link_graph(spark, data_dir, tol=0.0, max_iter=20).ranks


def rank_custom_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_link_graph(spark, data_dir, damping=0.85, tol=0.001).ranks


def textbook_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return textbook_pagerank(link_edges(spark, data_dir)).ranks


def probability_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_link_graph(spark, data_dir)
    return results.probability_ranks(ranked.ranks, ranked.node_count)


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.rank_positions(link_rank(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.top_k(link_rank(spark, data_dir), k=10)


def top_k_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.top_k(link_rank(spark, data_dir), k=10, pad=True)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.score_summary(link_rank(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.score_quantiles(link_rank(spark, data_dir))


def write_ranks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the scores as ``node TAB score`` lines; return them read back."""
    out = output_dir or fresh_dir(spark, "ranks")
    write_rank_lines(link_rank(spark, data_dir), out)
    return read_rank_folder(spark, out)


def write_top_k(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the top ten as one ordered file; return it read back."""
    out = output_dir or fresh_dir(spark, "top10")
    write_top_file(top_k(spark, data_dir), out)
    return read_top_file(spark, out)


def top_pages_with_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    top = top_k(spark, data_dir)
    return urls.attach_urls(top, load(spark, data_dir, "url_ids")).select("position", "node", "score", "url")


def top_pages_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = urls.with_hosts(link_rank(spark, data_dir), load(spark, data_dir, "url_ids"))
    return results.top_per_group(scored, "host", k=3)


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites over the host link graph, each pair weighing link_count edges."""
    hosts = urls.host_link_graph(link_edges(spark, data_dir), load(spark, data_dir, "url_ids"))
    graph = prepare_graph(hosts, src="src_host", dst="dst_host", count="link_count")
    try:
        ranked = pagerank(graph)
    finally:
        graph.release()
    return ranked.ranks.select(F.col("node").alias("host"), "score")


def followed_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the cleaned graph without links marked nofollow, ugc or sponsored."""
    clean = link_feed.clean_links(load(spark, data_dir, "links")).links
    return pagerank(clean.where(link_feed.is_followed()).select("src", "dst")).ranks


def anchor_weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the cleaned graph where a link with anchor text counts as two links."""
    clean = link_feed.clean_links(load(spark, data_dir, "links")).links
    weighted = clean.select("src", "dst", F.when(link_feed.has_anchor_text(), 2).otherwise(1).alias("weight"))
    graph = prepare_graph(weighted, count="weight")
    try:
        return pagerank(graph).ranks
    finally:
        graph.release()


def host_link_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    return urls.host_link_locality(link_edges(spark, data_dir), load(spark, data_dir, "url_ids"))


def rank_links(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """End-to-end job on the crawler feed.

    Writes under ``output_dir``: ``clean/`` (one row per link), ``quarantine/``
    (rows missing an end), ``state/iteration=<k>/`` (every iteration, so a
    stopped run can resume), ``all/`` (node TAB score), ``top10/`` (position
    TAB node TAB score), ``trace/`` and ``outcome/`` (iterations and
    convergence). Returns the scores read back from ``all/``.
    """
    out = output_dir or fresh_dir(spark, "rank-links")
    cleaned = link_feed.clean_links(load(spark, data_dir, "links"))
    cleaned.links.write.mode("errorifexists").parquet(f"{out}/clean")
    cleaned.rejects.write.mode("errorifexists").parquet(f"{out}/quarantine")
    edges = spark.read.parquet(f"{out}/clean").select("src", "dst")
    result = pagerank(edges, state_dir=f"{out}/state")
    write_rank_lines(result.ranks, f"{out}/all")
    write_top_file(results.top_k(result.ranks, k=10), f"{out}/top10")
    result.trace.coalesce(1).write.mode("errorifexists").parquet(f"{out}/trace")
    run_outcome(result, edges).coalesce(1).write.mode("errorifexists").parquet(f"{out}/outcome")
    return read_rank_folder(spark, f"{out}/all")


def personalized_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for a surfer who always restarts at one of the ten most linked-to pages."""
    edges = link_edges(spark, data_dir)
    return rank_from(edges, structure.top_in_degree(edges, k=10))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many links lead from the most linked-to page to each page; null if none do."""
    edges = link_edges(spark, data_dir)
    return depths_from(edges, structure.top_in_degree(edges, k=1))


def backlink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked page's score, how much points to it, and the anchor text used most."""
    clean = link_feed.clean_links(load(spark, data_dir, "links")).links
    return backlinks.backlink_report(clean, load(spark, data_dir, "url_ids"), link_rank(spark, data_dir))


def anchor_search_index(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """For each word in anchor texts, the pages it is used for, with their scores.

    Written to ``output_dir`` by word, and within a word by score, highest first.
    """
    out = output_dir or fresh_dir(spark, "anchor-index")
    clean = link_feed.clean_links(load(spark, data_dir, "links")).links
    scored = backlinks.anchor_terms(clean).join(link_rank(spark, data_dir), "node").select("term", "node", "link_count", "score")
    scored.orderBy("term", F.desc("score"), "node").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merged_page_rank(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rank pages by the joint links of all node ids that are spellings of one address.

    The smallest of these ids stands for the page. Writes under ``output_dir``:
    ``pages/`` (node and page, for ids with other spellings), ``state/``,
    ``all/`` (node TAB score) and ``top10/`` (position TAB node TAB score).
    Returns the scores read back from ``all/``.
    """
    out = output_dir or fresh_dir(spark, "merged-page-ranks")
    aliases = urls.url_aliases(load(spark, data_dir, "url_ids"))
    pages = aliases.select(F.explode("node_ids").alias("node"), F.array_min("node_ids").alias("page"))
    pages.write.mode("errorifexists").parquet(f"{out}/pages")
    merged = structure.merge_nodes(link_edges(spark, data_dir), spark.read.schema(pages.schema).parquet(f"{out}/pages"))
    graph = prepare_graph(merged, count="edge_count")
    try:
        result = pagerank(graph, state_dir=f"{out}/state")
    finally:
        graph.release()
    write_rank_lines(result.ranks, f"{out}/all")
    write_top_file(results.top_k(result.ranks, k=10), f"{out}/top10")
    return read_rank_folder(spark, f"{out}/all")


def refresh_scores(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring scores up to date with the links of the last crawl day (in UTC).

    Publishes the textbook scores of all earlier links to ``old/``, and starts
    from that folder to publish those of all links to ``new/`` (node TAB score).
    Returns node, old_score (null for new pages) and new_score.
    """
    out = output_dir or fresh_dir(spark, "refreshed-scores")
    clean = link_feed.clean_links(load(spark, data_dir, "links")).links
    day = F.floor(F.unix_micros("seen_at") / F.lit(86_400_000_000)).alias("day")
    clean.select("src", "dst", day).write.mode("errorifexists").parquet(f"{out}/edges")
    edges = spark.read.parquet(f"{out}/edges")
    last = edges.agg(F.max("day")).first()[0]
    earlier = edges.where(F.col("day") < F.lit(last))
    write_rank_lines(textbook_pagerank(earlier).ranks, f"{out}/old")
    old = read_rank_folder(spark, f"{out}/old")
    write_rank_lines(refresh_ranks(old, earlier, edges), f"{out}/new")
    new = read_rank_folder(spark, f"{out}/new").withColumnRenamed("score", "new_score")
    return new.join(old.withColumnRenamed("score", "old_score"), "node", "left").select("node", "old_score", "new_score")


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's scores as a link list and as a target of good link lists."""
    return hub_scores(link_edges(spark, data_dir), rounds=20)


def harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How near each page is to all pages that lead to it, within a few percent."""
    return nearness(link_edges(spark, data_dir))


# DuckDB statements of the results above, over the tables as views.

_LINK_PAIRS = f"SELECT src, dst, 1 AS m FROM ({LINK_EDGES_SQL})"

LINK_RANK_SQL = rank_rule_sql(_LINK_PAIRS)

CONVERGENCE_TRACE_SQL = rank_rule_sql(_LINK_PAIRS, select=TRACE_SELECT)

RANK_OUTCOME_SQL = rank_rule_sql(
    _LINK_PAIRS,
    select="""
SELECT max(k)::BIGINT AS iterations,
       arg_max(c, k) < 0.01 AS converged,
       (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges))::BIGINT AS node_count,
       (SELECT count(*) FROM edges)::BIGINT AS edge_count,
       (SELECT count(*) FROM (SELECT dst FROM edges EXCEPT SELECT src FROM edges))::BIGINT AS sink_count
FROM it WHERE k > 0
""",
)

RANK_FIXED_ITERATIONS_SQL = rank_rule_sql(_LINK_PAIRS, tol=0.0, cap=20)

RANK_CUSTOM_DAMPING_SQL = rank_rule_sql(_LINK_PAIRS, damping=0.85, base=0.15, tol=0.001)

TEXTBOOK_RANK_SQL = textbook_rule_sql(_LINK_PAIRS)

PROBABILITY_RANKS_SQL = f"""
WITH r AS ({LINK_RANK_SQL}) SELECT node, score / (SELECT count(*) FROM r) AS probability FROM r
"""

RANK_POSITIONS_SQL = f"""
SELECT node, score, row_number() OVER (ORDER BY score DESC, node)::BIGINT AS position FROM ({LINK_RANK_SQL})
"""

TOP_K_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, node)::BIGINT AS position, node, score
FROM ({LINK_RANK_SQL}) WHERE score > 0 ORDER BY score DESC, node LIMIT 10
"""

TOP_K_PADDED_SQL = f"""
WITH t AS ({TOP_K_SQL}), slots AS (SELECT range::BIGINT AS position FROM range(1, 11))
SELECT s.position, coalesce(t.node, 0)::BIGINT AS node, coalesce(t.score, 0.0) AS score
FROM slots s LEFT JOIN t USING (position) WHERE (SELECT count(*) FROM t) > 0
"""

SCORE_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS node_count, coalesce(sum(score), 0.0) AS total_score, min(score) AS min_score,
       max(score) AS max_score, sum(score) / count(*) AS mean_score
FROM ({LINK_RANK_SQL})
"""

WRITE_RANKS_SQL = LINK_RANK_SQL

WRITE_TOP_K_SQL = TOP_K_SQL

RANK_LINKS_SQL = LINK_RANK_SQL

TOP_PAGES_WITH_URLS_SQL = f"""
SELECT t.position, t.node, t.score, u.url FROM ({TOP_K_SQL}) t LEFT JOIN url_ids u ON u.node_id = t.node
"""

TOP_PAGES_PER_HOST_SQL = f"""
SELECT host, position, node, score FROM (
    SELECT h.host, r.node, r.score,
           row_number() OVER (PARTITION BY h.host ORDER BY r.score DESC, r.node)::BIGINT AS position
    FROM ({LINK_RANK_SQL}) r JOIN ({HOST_KEYS_SQL}) h USING (node) WHERE h.host IS NOT NULL
) WHERE position <= 3
"""

HOST_RANK_SQL = rank_rule_sql(
    f"SELECT src_host AS src, dst_host AS dst, link_count AS m FROM ({HOST_LINK_GRAPH_SQL})",
    select="SELECT node AS host, score + leak AS score FROM it WHERE k = (SELECT max(k) FROM it) AND score IS NOT NULL",
)

FOLLOWED_LINK_RANK_SQL = rank_rule_sql(
    f"""SELECT src, dst, 1 AS m FROM ({CLEAN_LINK_ROWS_SQL})
    WHERE NOT list_has_any(string_split(lower(trim(regexp_replace(coalesce(rel, ''), '[\\s,]+', ' ', 'g'))), ' '),
                           ['nofollow', 'ugc', 'sponsored'])"""
)

HOST_LINK_LOCALITY_SQL = f"""
SELECT src_host AS host, sum(link_count)::BIGINT AS out_links,
       sum(CASE WHEN src_host = dst_host THEN link_count ELSE 0 END)::BIGINT AS internal_links,
       sum(CASE WHEN src_host = dst_host THEN link_count ELSE 0 END) / sum(link_count) AS internal_share
FROM ({HOST_LINK_GRAPH_SQL}) GROUP BY src_host
"""

# A character with the Unicode property White_Space.
UNICODE_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A link with anchor text is two edge rows.
ANCHOR_WEIGHTED_RANK_SQL = rank_rule_sql(
    r"""
    SELECT src, dst, 1 AS m FROM (SELECT DISTINCT link_id, src, dst, anchor FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
    CROSS JOIN (VALUES (1), (2)) AS weight (w)
    WHERE w = 1 OR regexp_matches(
        anchor, '[^\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
    """
)

MERGED_PAGE_RANK_SQL = rank_rule_sql(
    f"""
    SELECT coalesce(s.page, e.src) AS src, coalesce(d.page, e.dst) AS dst, 1 AS m
    FROM ({LINK_EDGES_SQL}) e
    LEFT JOIN (SELECT unnest(node_ids) AS node, list_min(node_ids) AS page FROM ({URL_ALIASES_SQL})) s ON s.node = e.src
    LEFT JOIN (SELECT unnest(node_ids) AS node, list_min(node_ids) AS page FROM ({URL_ALIASES_SQL})) d ON d.node = e.dst
    """
)

BACKLINK_REPORT_SQL = rf"""
WITH link AS (SELECT DISTINCT link_id, src, dst, anchor FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
host AS ({HOST_KEYS_SQL}),
said AS (
    SELECT dst, lower(regexp_replace(anchor, '^{UNICODE_SPACE}+|{UNICODE_SPACE}+$', '', 'g')) AS words FROM link
),
counts AS (SELECT dst, words, count(*) AS n FROM said WHERE words <> '' GROUP BY dst, words),
best AS (SELECT dst, words FROM counts QUALIFY row_number() OVER (PARTITION BY dst ORDER BY n DESC, words) = 1)
SELECT l.dst AS node, any_value(u.url) AS url, any_value(r.score) AS score, count(*)::BIGINT AS in_links,
       count(DISTINCT l.src)::BIGINT AS linking_pages, count(DISTINCT h.host)::BIGINT AS linking_hosts,
       any_value(b.words) AS top_anchor
FROM link l LEFT JOIN host h ON h.node = l.src LEFT JOIN url_ids u ON u.node_id = l.dst
LEFT JOIN ({LINK_RANK_SQL}) r ON r.node = l.dst LEFT JOIN best b ON b.dst = l.dst
GROUP BY l.dst
"""

ANCHOR_SEARCH_INDEX_SQL = rf"""
WITH link AS (SELECT DISTINCT link_id, dst, anchor FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
word AS (SELECT link_id, dst, unnest(regexp_extract_all(anchor, '[\p{{L}}\p{{M}}\p{{N}}]+')) AS word FROM link)
SELECT lower(word) AS term, dst AS node, count(DISTINCT link_id)::BIGINT AS link_count, any_value(r.score) AS score
FROM word JOIN ({LINK_RANK_SQL}) r ON r.node = dst GROUP BY lower(word), dst
"""
