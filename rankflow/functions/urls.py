"""Column expressions over page addresses and host names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.text import ascii_trim

# scheme://authority followed by the rest (path, query, fragment).
_URL_PARTS = r"(?s)^(.*?)://([^/]*)(.*)\z"


def host_key(host: Column) -> Column:
    """Site key of a host: trimmed, lower-cased, one leading ``www.`` removed.

    Null and empty hosts have no key (null).
    """
    key = F.regexp_replace(F.lower(ascii_trim(host)), r"^www\.", "")
    return F.when(key != "", key)


def url_normal_form(url: Column) -> Column:
    """Spelling-insensitive form of an address.

    Trims white space, lower-cases the scheme and the host, writes ``http`` as
    ``https`` and removes one trailing ``/``. Path and query keep their case and
    encoding. An address without ``://`` is only trimmed and loses a trailing ``/``.
    """
    u = ascii_trim(url)
    has_parts = u.rlike(_URL_PARTS)
    scheme = F.lower(F.regexp_extract(u, _URL_PARTS, 1))
    scheme = F.when(scheme == "http", F.lit("https")).otherwise(scheme)
    host = F.lower(F.regexp_extract(u, _URL_PARTS, 2))
    rest = F.regexp_extract(u, _URL_PARTS, 3)
    joined = F.when(has_parts, F.concat(scheme, F.lit("://"), host, rest)).otherwise(u)
    return F.regexp_replace(joined, r"/\z", "")
