-- The ranking rule as one DuckDB query, filled in by rankflow.jobs.sql.
--   edges: rows (src, dst, m), m the number of edge rows the pair stands for
--   start: rows (k, node, score, leak), the state the run starts from
--          (score NULL for a node without a value yet)
-- Each recursion step holds one iteration: every node's raw score with the
-- iteration's largest relative change (c) and leak on every row. A step runs
-- only while the iteration before it is below the cap and has c >= tolerance.
WITH RECURSIVE
edges AS ({edges}),
deg AS (SELECT src, sum(m)::DOUBLE AS deg FROM edges GROUP BY src),
start AS ({start}),
fan AS (
    SELECT e.src AS node, e.dst AS target, d.deg AS deg, e.m::DOUBLE AS m, FALSE AS keep
    FROM edges e JOIN deg d USING (src)
    UNION ALL
    SELECT node, node, NULL, NULL, TRUE
    FROM (SELECT src AS node FROM edges UNION SELECT dst FROM edges UNION SELECT node FROM start)
),
it(k, node, score, c, leak) AS (
    SELECT k, node, score, NULL::DOUBLE, leak FROM start
    UNION ALL
    SELECT k, node, score,
           max(abs((score - prev) / prev)) OVER (),
           (count(*) OVER () - sum(score) OVER ()) / count(*) OVER ()
    FROM (
        SELECT any_value(s.k) + 1 AS k, f.target AS node,
               {base}::DOUBLE + any_value(s.leak)
                   + coalesce(sum(CASE WHEN NOT f.keep THEN (s.score * {damping}::DOUBLE) / f.deg * f.m END), 0.0)
                   AS score,
               coalesce(max(CASE WHEN f.keep THEN s.score END), -1000000.0::DOUBLE) AS prev
        FROM it s JOIN fan f ON f.node = s.node
        WHERE s.k < {cap} AND (s.c IS NULL OR s.c >= {tol}::DOUBLE)
        GROUP BY f.target
    )
)
{select}
