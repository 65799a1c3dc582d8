"""DuckDB statements of what the jobs compute, used as independent checks.

``rank_rule.sql`` and ``textbook_rule.sql`` state the iterative ranking rules
with recursive common table expressions; :func:`rank_rule_sql` fills them in.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The six ASCII white-space characters, as a DuckDB string expression.
WS_CHARS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

FRESH_START = "SELECT 0 AS k, src AS node, 1.0::DOUBLE AS score, 0.0::DOUBLE AS leak FROM (SELECT DISTINCT src FROM edges)"

RANKS_SELECT = "SELECT node, score + leak AS score FROM it WHERE k = (SELECT max(k) FROM it) AND score IS NOT NULL"

TRACE_SELECT = (
    "SELECT k::BIGINT AS iteration, any_value(c) AS max_change_rate, count(*)::BIGINT AS node_count, "
    "sum(score) AS total_score, any_value(leak) AS leak FROM it WHERE k > (SELECT max(k) FROM start) GROUP BY k"
)


def rank_rule_sql(
    edges: str,
    start: str = FRESH_START,
    select: str = RANKS_SELECT,
    damping: float = 0.9,
    base: float = 0.1,
    tol: float = 0.01,
    cap: int = 200,
) -> str:
    template = (_HERE / "rank_rule.sql").read_text()
    return template.format(edges=edges, start=start, select=select, damping=repr(damping), base=repr(base), tol=repr(tol), cap=cap)


def textbook_rule_sql(edges: str, damping: float = 0.9, base: float = 0.1, tol: float = 1e-13, cap: int = 3000) -> str:
    template = (_HERE / "textbook_rule.sql").read_text()
    return template.format(edges=edges, damping=repr(damping), base=repr(base), tol=repr(tol), cap=cap)
