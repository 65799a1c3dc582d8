"""Jobs on edge-list text files (table link_lines) and published score files
(table rank_lines), both stored one row per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.ranking import MAX_ITERATIONS, TOLERANCE
from rankflow.operators import ranking, results
from rankflow.plans.pagerank import RankResult, pagerank, resume_pagerank, trace_table
from rankflow.session import fresh_dir, path_exists, publish
from rankflow.sources import edge_lines
from rankflow.sources.rank_lines import parse_rank_lines
from rankflow.sources.writers import read_rank_folder, read_snapshots, read_top_file, write_ranks, write_top_k
from rankflow.jobs.sql import TRACE_SELECT, WS_CHARS, rank_rule_sql
from rankflow.tables import load

# Files left behind by a retried task repeat nodes with other scores.
RETRY_SUFFIX = ".attempt1"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "link_lines")


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_lines.parse_edges(lines(spark, data_dir))


def parse_edge_lines_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_lines.parse_edges(lines(spark, data_dir), id_type="string")


def edge_line_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the malformed lines to a quarantine table; return it read back."""
    out = output_dir or fresh_dir(spark, "edge-line-rejects")
    edge_lines.edge_line_rejects(lines(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def drop_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_lines.drop_comments(lines(spark, data_dir)).select("line_id", "value")


def edge_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_lines.edge_file_stats(lines(spark, data_dir))


def run_edge_file_job(
    spark: SparkSession,
    input_lines: DataFrame,
    output_dir: str,
    id_type: str = "long",
    pad: bool = False,
    pause_after: int | None = None,
    **options,
) -> RankResult:
    """Edge-list lines in; ``all/``, ``top10/``, ``rejects/``, ``trace/`` out.

    The text is parsed once: edge and malformed lines are staged as Parquet
    under ``lines/kind=edge`` and ``lines/kind=malformed`` in one job, so the
    rejects and the ranking read the small typed table instead of parsing the
    text again. Malformed lines are written to ``rejects/`` with file and line
    number. Scores are written as ``node TAB score`` lines ordered by node, and
    the top ten as one ordered file. An existing output folder is refused
    before any work starts.

    ``pause_after`` ends the run after so many iterations, without results if
    the scores have not settled. Such a run, and one that was stopped, goes on
    with :func:`continue_edge_file_job`.
    """
    if path_exists(spark, output_dir):
        raise FileExistsError(f"output folder exists: {output_dir}")
    return _rank_into(spark, input_lines, output_dir, id_type, pad, pause_after, **options)


def continue_edge_file_job(
    spark: SparkSession,
    input_lines: DataFrame,
    output_dir: str,
    id_type: str = "long",
    pad: bool = False,
    pause_after: int | None = None,
    **options,
) -> RankResult:
    """Let a paused or stopped :func:`run_edge_file_job` finish, with the same arguments.

    It goes on from the last completely saved iteration. Tables that are
    complete are kept, and what was only partly written is written again. The
    results are those of a run that was never stopped. A folder with complete
    results is refused and stays as it is.
    """
    if path_exists(spark, f"{output_dir}/trace"):
        raise FileExistsError(f"results are complete: {output_dir}")
    return _rank_into(spark, input_lines, output_dir, id_type, pad, pause_after, **options)


def _stage_lines(input_lines: DataFrame, output_dir: str, id_type: str) -> DataFrame:
    """The edge and malformed lines, parsed once."""
    spark, kind = input_lines.sparkSession, F.col("kind")
    classified = edge_lines.classify_lines(input_lines, id_type)
    kept = classified.where(kind.isin(edge_lines.EDGE, edge_lines.MALFORMED)).select(
        "line_id",
        "file_name",
        "line_no",
        F.when(kind == edge_lines.MALFORMED, F.col("value")).alias("value"),
        "src",
        "dst",
        "reason",
        "kind",
    )
    if not path_exists(spark, f"{output_dir}/lines"):
        publish(spark, kept.write.partitionBy("kind").parquet, f"{output_dir}/lines")
    # The schema is known, so an input without edges or rejects reads back empty.
    return spark.read.schema(kept.schema).parquet(f"{output_dir}/lines")


def _rank_into(
    spark: SparkSession,
    input_lines: DataFrame,
    output_dir: str,
    id_type: str,
    pad: bool,
    pause_after: int | None,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
    **options,
) -> RankResult:
    """Write what the output folder lacks, in order; ``trace/`` comes last."""

    def write(name: str, writer) -> None:
        if not path_exists(spark, f"{output_dir}/{name}"):
            publish(spark, writer, f"{output_dir}/{name}")

    staged = _stage_lines(input_lines, output_dir, id_type)
    rejects = staged.where(F.col("kind") == edge_lines.MALFORMED)
    write("rejects", rejects.select("line_id", "file_name", "line_no", "value", "reason").write.parquet)
    edges = staged.where(F.col("kind") == edge_lines.EDGE).select("src", "dst")

    state_dir = f"{output_dir}/state"
    saved = read_snapshots(spark, state_dir, id_type)
    before = saved_trace(saved)
    done = before[-1]["iteration"] if before else 0
    settled = bool(before) and before[-1]["max_change_rate"] < tol
    last = done if settled else max_iter if pause_after is None else min(max_iter, done + pause_after)
    if before:
        result = resume_pagerank(edges, saved, tol=tol, max_iter=last, state_dir=state_dir, **options)
    else:
        result = pagerank(edges, tol=tol, max_iter=last, state_dir=state_dir, **options)
    result.converged |= settled
    result.trace_rows = before + result.trace_rows
    result.trace = trace_table(spark, result.trace_rows)
    if result.converged or result.iterations >= max_iter:
        write("all", lambda path: write_ranks(result.ranks, path, ordered=True))
        write("top10", lambda path: write_top_k(results.top_k(result.ranks, k=10, pad=pad), path))
        write("trace", result.trace.coalesce(1).write.parquet)
    return result


def saved_trace(saved: DataFrame) -> list[dict]:
    """The trace of the iterations 1, 2, ... that are all saved; at most one row an iteration."""
    stats = ranking.rank_stats(saved).orderBy("iteration").collect()
    return [
        r.asDict() | {"leak": (r.node_count - r.total_score) / r.node_count if r.node_count else 0.0} for r in stats
    ]


def run_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    id_type: str = "long",
    pad: bool = False,
    resume: bool = False,
    **options,
) -> RankResult:
    """Edge-list text files (folders, globs, compressed files) in; ranked
    outputs under ``output_path`` as in :func:`run_edge_file_job`, or with
    ``resume`` as in :func:`continue_edge_file_job`."""
    job = continue_edge_file_job if resume else run_edge_file_job
    return job(spark, edge_lines.read_lines(spark, input_path), output_path, id_type, pad, **options)


def rank_edge_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or fresh_dir(spark, "edge-file-ranks")
    run_edge_file_job(spark, lines(spark, data_dir), out)
    return read_rank_folder(spark, f"{out}/all")


def rank_edge_files_text_ids(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or fresh_dir(spark, "edge-file-ranks-text")
    run_edge_file_job(spark, lines(spark, data_dir), out, id_type="string")
    return read_rank_folder(spark, f"{out}/all", schema="node string, score double")


def edge_files_trace(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or fresh_dir(spark, "edge-file-trace")
    run_edge_file_job(spark, lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/trace")


def init_state(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Starting state with neighbour lists, saved as the iteration 0 snapshot."""
    out = output_dir or fresh_dir(spark, "init-state")
    state = ranking.init_state(read_edge_list(spark, data_dir))
    state.write.mode("errorifexists").parquet(f"{out}/iteration=0")
    return spark.read.parquet(f"{out}/iteration=0")


def read_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rank_lines(load(spark, data_dir, "rank_lines")).select("line_id", "node", "score")


def sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.sort_ranks(read_ranks(spark, data_dir).select("node", "score"))


def top10_from_rank_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top ten candidates of a score folder, every valid line counting; written
    as one ordered file and returned read back."""
    out = output_dir or fresh_dir(spark, "top10-from-files")
    top = results.top_k(read_ranks(spark, data_dir), k=10, ties=("node", "line_id"))
    write_top_k(top, out)
    return read_top_file(spark, out)


def published_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a published folder, without retry leftovers; the greatest
    score of a node listed twice."""
    parsed = parse_rank_lines(load(spark, data_dir, "rank_lines"))
    return (
        parsed.where(~F.col("file_name").endswith(RETRY_SUFFIX))
        .groupBy("node")
        .agg(F.max("score").alias("score"))
    )


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    old = published_scores(spark, data_dir)
    new = rank_edge_files(spark, data_dir)
    return results.compare_scores(old, new)


# DuckDB statements of the results above, over the tables as views.

_LINE_KINDS = rf"""
WITH t AS (
    SELECT line_id, file_name, line_no, value,
           string_split_regex(trim(value, {WS_CHARS}), '[ \t\n\x0B\f\r]+') AS toks
    FROM link_lines
),
p AS (
    SELECT *, toks[1] AS t0, toks[2] AS t1, len(toks) >= 2 AS two,
           CASE WHEN regexp_full_match(toks[1], '[+-]?[0-9]+') THEN TRY_CAST(toks[1] AS BIGINT) END AS s,
           CASE WHEN regexp_full_match(toks[2], '[+-]?[0-9]+') THEN TRY_CAST(toks[2] AS BIGINT) END AS d
    FROM t
)
SELECT line_id, file_name, line_no, value, s AS src, d AS dst, t0, t1,
       CASE WHEN starts_with(value, '#') THEN 'comment'
            WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank'
            WHEN two AND NOT starts_with(t0, '#') AND s IS NOT NULL AND d IS NOT NULL THEN 'edge'
            ELSE 'malformed' END AS kind,
       CASE WHEN NOT two THEN 'fewer than two tokens'
            WHEN starts_with(t0, '#') THEN 'comment mark after white space'
            WHEN s IS NULL THEN 'source is not a 64-bit decimal id'
            ELSE 'target is not a 64-bit decimal id' END AS reason,
       CASE WHEN starts_with(value, '#') OR regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN NULL
            WHEN two AND NOT starts_with(t0, '#') THEN 'edge' ELSE 'malformed' END AS text_kind
FROM p
"""

READ_EDGE_LIST_SQL = f"SELECT line_id, src, dst FROM ({_LINE_KINDS}) WHERE kind = 'edge'"

PARSE_EDGE_LINES_TEXT_IDS_SQL = f"SELECT line_id, t0 AS src, t1 AS dst FROM ({_LINE_KINDS}) WHERE text_kind = 'edge'"

EDGE_LINE_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, value, reason FROM ({_LINE_KINDS}) WHERE kind = 'malformed'
"""

DROP_COMMENTS_SQL = "SELECT line_id, value FROM link_lines WHERE NOT starts_with(value, '#')"

EDGE_FILE_STATS_SQL = f"""
SELECT file_name, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE kind = 'comment')::BIGINT AS comment_lines,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE kind = 'edge')::BIGINT AS edge_lines,
       count(*) FILTER (WHERE kind = 'malformed')::BIGINT AS malformed_lines,
       count(*) FILTER (WHERE kind = 'edge' AND src = dst)::BIGINT AS self_loops
FROM ({_LINE_KINDS}) GROUP BY file_name
"""

_EDGE_FILE_PAIRS = f"SELECT src, dst, 1 AS m FROM ({READ_EDGE_LIST_SQL})"

RANK_EDGE_FILES_SQL = rank_rule_sql(_EDGE_FILE_PAIRS)

RANK_EDGE_FILES_TEXT_IDS_SQL = rank_rule_sql(f"SELECT src, dst, 1 AS m FROM ({PARSE_EDGE_LINES_TEXT_IDS_SQL})")

EDGE_FILES_TRACE_SQL = rank_rule_sql(_EDGE_FILE_PAIRS, select=TRACE_SELECT)

INIT_STATE_SQL = f"""
SELECT src AS node, 1.0::DOUBLE AS score, -1000000.0::DOUBLE AS prev_score, list_sort(list(dst)) AS neighbors
FROM ({READ_EDGE_LIST_SQL}) GROUP BY src
"""

READ_RANKS_SQL = r"""
WITH t AS (SELECT line_id, file_name, regexp_replace(value, '\r$', '') AS v FROM rank_lines),
p AS (
    SELECT line_id, file_name, v,
           CASE WHEN regexp_full_match(split_part(v, chr(9), 1), '[+-]?[0-9]+')
                THEN TRY_CAST(split_part(v, chr(9), 1) AS BIGINT) END AS node,
           CASE WHEN regexp_full_match(split_part(v, chr(9), 2), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(split_part(v, chr(9), 2) AS DOUBLE) END AS score
    FROM t WHERE regexp_full_match(v, '[^\t]*\t[^\t]*')
)
SELECT line_id, node, score FROM p WHERE node IS NOT NULL AND score IS NOT NULL AND isfinite(score)
"""

SORT_RANKS_SQL = f"SELECT node, score FROM ({READ_RANKS_SQL}) ORDER BY node, score"

TOP10_FROM_RANK_FILES_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, node, line_id)::BIGINT AS position, node, score
FROM ({READ_RANKS_SQL}) WHERE score > 0 ORDER BY score DESC, node, line_id LIMIT 10
"""

RANK_CHANGES_SQL = f"""
WITH r AS ({READ_RANKS_SQL.replace("SELECT line_id, node, score FROM p", "SELECT line_id, file_name, node, score FROM p")}),
old AS (SELECT node, max(score) AS score FROM r WHERE NOT ends_with(file_name, '.attempt1') GROUP BY node),
new AS ({RANK_EDGE_FILES_SQL})
SELECT coalesce(o.node, n.node) AS node, o.score AS old_score, n.score AS new_score, n.score - o.score AS change
FROM old o FULL JOIN new n ON o.node = n.node
"""
