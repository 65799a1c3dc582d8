"""Scalar rules shared by the ranking operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Previous score of a node that had no value yet (first valued this iteration).
NO_PREVIOUS = -1000000.0

# Defaults of the ranking rule: damping, stop tolerance, iteration cap.
DAMPING = 0.9
TOLERANCE = 0.01
MAX_ITERATIONS = 200

# Edges per chunk: sources with more are split over chunks.
HUB_EDGES = 1 << 20


def base_score(damping: float) -> float:
    """The teleport term ``1 - damping``, computed in decimal so 0.9 gives exactly 0.1."""
    return float(Decimal(1) - Decimal(repr(float(damping))))


def change_rate(score: Column, prev: Column) -> Column:
    """Absolute relative change ``|(score - prev) / prev|``; null when prev is 0."""
    return F.abs(F.try_divide(score - prev, prev))


def leak(node_count: Column, total_score: Column) -> Column:
    """Score mass missing per node, ``(N - T) / N``; 0 for an empty graph."""
    return F.coalesce(F.try_divide(node_count - total_score, node_count), F.lit(0.0))
