"""The crawler link feed: validation, de-duplication and arrival lag.

The feed is at-least-once: a link can be delivered several times, always with
the same values under the same ``link_id``. Rows with a null endpoint cannot
be edges and are quarantined. Distinct ``link_id``s between the same pages are
real repeated links and stay separate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ("link_id", "src", "dst", "seen_at", "ingested_at", "anchor", "rel")

# Links that reach the feed more than this many seconds after being seen are late.
LATE_AFTER_SECONDS = 86_400


class CleanLinks(NamedTuple):
    links: DataFrame
    rejects: DataFrame


def has_endpoints():
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def clean_links(links: DataFrame) -> CleanLinks:
    """One row per distinct link_id with both ends, and the rows missing an end.

    Copies of one ``link_id`` are identical, so filtering before the
    de-duplication is equivalent and shrinks the shuffle. ``dropDuplicates``
    is a hash aggregate with a map-side partial step, so a link delivered
    very many times collapses before it is shuffled.
    """
    cols = list(LINK_COLUMNS)
    clean = links.where(has_endpoints()).select(*cols).dropDuplicates(["link_id"])
    rejects = links.where(~has_endpoints()).select(*cols)
    return CleanLinks(clean, rejects)


# rel values that ask crawlers not to pass ranking credit through a link.
UNFOLLOWED_REL = ("nofollow", "ugc", "sponsored")


def rel_tokens():
    """The rel attribute as lower-case tokens split on white space and commas."""
    return F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(F.col("rel"), F.lit("")), r"[\s,]+", " "))), " ")


def is_followed():
    """True unless rel carries nofollow, ugc or sponsored (any case or spacing)."""
    return ~F.arrays_overlap(rel_tokens(), F.array(*[F.lit(v) for v in UNFOLLOWED_REL]))


def has_anchor_text():
    """True if the anchor holds a character that is not Unicode white space."""
    return F.coalesce(F.col("anchor").rlike(r"(?U)\S"), F.lit(False))


def link_edges(links: DataFrame) -> DataFrame:
    """Edges (src, dst) of the cleaned feed, one per link."""
    return clean_links(links).links.select("src", "dst")


def lag_seconds():
    return (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("seen_at"))) / F.lit(1e6)


def late_links(links: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Distinct links that arrived more than a day after they were seen.

    Columns: link_id, seen_at, ingested_at, lag_seconds (with microseconds).
    The lag test runs before de-duplication, so only late rows are shuffled.
    """
    late_us = F.lit(late_after_seconds * 1_000_000)
    lag_us = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("seen_at"))
    return (
        links.where(lag_us > late_us)
        .select("link_id", "seen_at", "ingested_at")
        .dropDuplicates(["link_id"])
        .select("link_id", "seen_at", "ingested_at", lag_seconds().alias("lag_seconds"))
    )
