"""Text expressions for delimiter-separated values.

All of them compare text exactly and never trim, so that results do not depend on
collation or on which characters a value contains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def before_first(col: Column | str, sep: str) -> Column:
    """Text before the first ``sep``, or all of it when ``sep`` is absent. NULL stays NULL."""
    return F.substring_index(_c(col), sep, 1)


def after_first(col: Column | str, sep: str) -> Column:
    """Text after the first ``sep`` (later separators kept), or '' when ``sep`` is absent."""
    c = _c(col)
    pos = F.locate(sep, c)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(sep)))).when(c.isNotNull(), F.lit(""))


def count_occurrences(col: Column | str, sep: str) -> Column:
    """Number of non-overlapping occurrences of the literal ``sep`` in a value."""
    c = _c(col)
    return ((F.char_length(c) - F.char_length(F.replace(c, F.lit(sep), F.lit("")))) / len(sep)).cast("int")


def split_items(col: Column | str, sep: str, trim: bool) -> Column:
    """Distinct, non-empty pieces of a ``sep``-separated value as an array.

    ``trim`` removes spaces around each piece. NULL gives an empty array.
    """
    pieces = F.split(_c(col), _regex_literal(sep), -1)
    if trim:
        pieces = F.transform(pieces, lambda p: F.trim(p))
    pieces = F.filter(pieces, lambda p: p != F.lit(""))
    return F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
