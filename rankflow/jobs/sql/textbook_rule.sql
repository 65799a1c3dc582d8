-- Standard random-surfer ranking as one DuckDB query, filled in by
-- rankflow.jobs.sql; edges gives rows (src, dst, m). Every node starts
-- at 1.0; the score of nodes without out-links (sink mass D) is spread over
-- all N nodes in the same step: p(v) = (1 - d) + d * (inflow(v) + D / N).
-- Runs until the largest relative change is below the tolerance or the step cap.
WITH RECURSIVE
edges AS ({edges}),
deg AS (SELECT src, sum(m)::DOUBLE AS deg FROM edges GROUP BY src),
nodes AS (
    SELECT node, node NOT IN (SELECT src FROM deg) AS sink
    FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
),
fan AS (
    SELECT e.src AS node, e.dst AS target, d.deg AS deg, e.m::DOUBLE AS m, FALSE AS keep, FALSE AS sink
    FROM edges e JOIN deg d USING (src)
    UNION ALL
    SELECT node, node, NULL, NULL, TRUE, sink FROM nodes
),
it(k, node, score, c, spread) AS (
    SELECT 0, node, 1.0::DOUBLE, NULL::DOUBLE,
           (SELECT count(*) FILTER (WHERE sink) FROM nodes)::DOUBLE / (SELECT count(*) FROM nodes)
    FROM nodes
    UNION ALL
    SELECT k, node, score,
           max(abs((score - prev) / prev)) OVER (),
           coalesce(sum(CASE WHEN sink THEN score END) OVER (), 0.0) / count(*) OVER ()
    FROM (
        SELECT any_value(s.k) + 1 AS k, f.target AS node,
               {base}::DOUBLE + {damping}::DOUBLE * (
                   any_value(s.spread)
                   + coalesce(sum(CASE WHEN NOT f.keep THEN s.score / f.deg * f.m END), 0.0)) AS score,
               max(CASE WHEN f.keep THEN s.score END) AS prev,
               bool_or(f.keep AND f.sink) AS sink
        FROM it s JOIN fan f ON f.node = s.node
        WHERE s.k < {cap} AND (s.c IS NULL OR s.c >= {tol}::DOUBLE)
        GROUP BY f.target
    )
)
SELECT node, score FROM it WHERE k = (SELECT max(k) FROM it)
