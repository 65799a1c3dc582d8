"""Column expressions for line-oriented text formats.

White space is the ASCII set only: space, tab, LF, VT, FF and CR. Other
Unicode spaces are ordinary characters, so ``1<NBSP>2`` is a single token.
All expressions run inside the JVM (regular expressions and casts), so they
stay within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters, as a Java regular-expression class.
WS = r"[ \t\n\x0B\f\r]"

# A decimal 64-bit id token: optional sign, ASCII digits.
LONG_TOKEN = r"^[+-]?[0-9]+\z"

# A decimal score token: optional sign, digits with an optional point, or a
# point with digits, then an optional exponent (1.5, 2., .5, 1.2E-5).
SCORE_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def ascii_trim(c: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+\z", "")


def is_blank(c: Column) -> Column:
    """True for an empty or all-white-space string."""
    return c.rlike(rf"^{WS}*\z")


def tokens(c: Column) -> Column:
    """Trim, then split on runs of white space."""
    return F.split(ascii_trim(c), f"{WS}+")


def to_long(token: Column) -> Column:
    """The token as a 64-bit integer, or null if it is not a decimal id that fits."""
    return F.when(token.rlike(LONG_TOKEN), token.try_cast("bigint"))


def to_finite_double(token: Column) -> Column:
    """The token as a finite double, or null if it is not a decimal number."""
    value = F.when(token.rlike(SCORE_TOKEN), token.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
