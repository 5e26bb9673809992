"""Top-k and best-per-group selection.

Both rank *after* aggregating, so the window or sort sees one row per group rather
than raw rows. ``top_k`` is a global sort with a limit, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own k best rows, so no full
sort or single-task gather of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, score: str | Column, k: int, tie_break: Sequence[str | Column]) -> DataFrame:
    """The ``k`` rows with the largest ``score``; ties go to the smallest ``tie_break``."""
    s = F.col(score) if isinstance(score, str) else score
    return df.orderBy(s.desc_nulls_last(), *[c.asc_nulls_first() for c in _cols(tie_break)]).limit(k)


def best_per_group(df: DataFrame, group: Sequence[str], score: str | Column) -> DataFrame:
    """Rows whose ``score`` equals the largest ``score`` of their group, ties kept.

    Equivalent to ``DENSE_RANK() OVER (PARTITION BY group ORDER BY score DESC) = 1``,
    written as a join to the per-group maximum: the maximum is a partially
    aggregated group-by, so a group holding most of the rows never lands whole in
    one task, which a window partitioned by the group would do.
    """
    s = F.col(score) if isinstance(score, str) else score
    scored = df.withColumn("__score", s)
    best = scored.groupBy(*group).agg(F.max("__score").alias("__best"))
    kept = scored.join(best, on=list(group), how="inner").where(F.col("__score") == F.col("__best"))
    return kept.drop("__score", "__best")


def dense_rank_within(df: DataFrame, group: Sequence[str], score: str | Column, name: str) -> DataFrame:
    """Add ``name``: the dense rank of ``score`` (largest first) within ``group``.

    Meant for already aggregated input, where a group is a handful of rows.
    """
    s = F.col(score) if isinstance(score, str) else score
    w = Window.partitionBy(*group).orderBy(s.desc())
    return df.withColumn(name, F.dense_rank().over(w))
