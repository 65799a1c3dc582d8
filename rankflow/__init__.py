"""rankflow: damped random-walk link ranking as Spark DataFrame operators.

A directed multigraph is any DataFrame with two id columns. The package parses
edge-list text, cleans crawler link feeds, derives graph statistics, iterates the
ranking until every score settles, and publishes score tables and top lists.
"""

from rankflow.plans.pagerank import RankResult, pagerank, prepare_graph, resume_pagerank

__all__ = ["RankResult", "pagerank", "prepare_graph", "resume_pagerank"]
