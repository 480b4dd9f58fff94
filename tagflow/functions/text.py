"""Text rules: Python-style stripping, presence tests and tag-list tokens."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The 29 characters Python's str.strip() removes, in code-point order:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. Spark's trim() removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace as Python's str.strip() does."""
    return F.btrim(_c(c), F.lit(WHITESPACE))


def present(c: Column | str) -> Column:
    """True when the value is neither NULL nor the empty string (whitespace counts as present)."""
    c = _c(c)
    return c.isNotNull() & (c != F.lit(""))


def blank(c: Column | str) -> Column:
    """True when the value is NULL or the empty string."""
    c = _c(c)
    return c.isNull() | (c == F.lit(""))


def norm_name(c: Column | str) -> Column:
    """Stripped, lower-cased form of a name, used to group spelling variants."""
    return F.lower(strip_ws(c))


def tag_tokens(c: Column | str) -> Column:
    """Array of the stripped, non-empty tokens of a comma-separated list, repeats kept.

    A NULL list gives NULL and an empty list an empty array; both explode to no rows.
    """
    parts = F.transform(F.split(_c(c), ",", -1), lambda t: strip_ws(t))
    return F.filter(parts, lambda t: t != F.lit(""))
