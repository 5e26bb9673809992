"""Row-preserving table updates expressed as column rewrites.

An SQL ``UPDATE`` becomes a projection: every row is kept, a column is rewritten
where a predicate holds, and a NULL predicate leaves the row alone (as in SQL).
Assignments are cast back to the column's type. Updates from another table become a
left join to a source with one row per key, so unmatched rows pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import before_first


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, object]) -> DataFrame:
    """Set each ``column -> value`` of ``assignments`` on rows where ``cond`` is true.

    All assignments see the row as it was before the update, like one SQL statement.
    """
    types = dict(df.dtypes)
    new = {
        c: F.when(F.coalesce(cond, F.lit(False)), _lit(v).cast(types[c])).otherwise(F.col(c))
        for c, v in assignments.items()
    }
    return df.withColumns(new)


def update_from(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str],
    cond: Column | None = None,
) -> DataFrame:
    """Set ``column <- source_column`` on rows that match ``source`` on ``keys``.

    ``source`` must hold at most one row per key. Rows with a NULL key or no match,
    or where ``cond`` is not true, keep their values. The join is a left join on
    the keys: Spark broadcasts ``source`` only when its measured size is below the
    broadcast threshold, and otherwise shuffles both sides (with skew splitting
    under adaptive execution).
    """
    marker = "__matched"
    renamed = {s: f"__src_{s}" for s in assignments.values()}
    src = source.select(*keys, *[F.col(s).alias(r) for s, r in renamed.items()], F.lit(True).alias(marker))
    joined = df.join(src, on=list(keys), how="left")
    hit = F.coalesce(F.col(marker), F.lit(False))
    if cond is not None:
        hit = hit & F.coalesce(cond, F.lit(False))
    types = dict(df.dtypes)
    new = {c: F.when(hit, F.col(renamed[s]).cast(types[c])).otherwise(F.col(c)) for c, s in assignments.items()}
    return joined.withColumns(new).select(*df.columns)


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact values of ``col`` by ``mapping``; other values, NULL included, pass through."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def fill_from_first_token(df: DataFrame, col: str, source: str, sep: str, missing: str) -> DataFrame:
    """Where ``col`` equals ``missing``, take the text of ``source`` before its first ``sep``.

    Untrimmed; a NULL ``source`` gives NULL.
    """
    return update_where(df, F.col(col) == F.lit(missing), {col: before_first(source, sep)})
