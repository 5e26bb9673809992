"""Group statistics joined back to rows, shares of a total and conditional shares."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import percent


def compare_to_group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    op: Callable[[Column, Column], Column],
) -> DataFrame:
    """Rows whose ``value`` stands in relation ``op`` to the mean of their group, exactly.

    The group's sum and count come from a partially aggregated group-by joined back
    on ``keys`` (an inner join, so rows with a NULL key drop out, as in SQL). The
    comparison is made without division: ``op(value * count, sum)`` in decimal
    integers, so no rounding of the mean can flip it.
    """
    stats = df.groupBy(*keys).agg(
        F.sum(F.col(value).cast("decimal(38,0)")).alias("__sum"), F.count(F.col(value)).alias("__n")
    )
    joined = df.join(stats, on=list(keys), how="inner")
    scaled = F.col(value).cast("decimal(38,0)") * F.col("__n").cast("decimal(38,0)")
    return joined.where(op(scaled, F.col("__sum"))).drop("__sum", "__n")


def share_of_total(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Row count per group next to the total row count, as ``count_name`` and ``__total``.

    The total is an uncorrelated scalar subquery over the same input; the per-group
    counts are a partial aggregate, so nothing here grows with a hot group.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).withColumn("__total", total)


def conditional_share(df: DataFrame, cond: Column, among: Column, name: str) -> DataFrame:
    """One row: the percentage of rows meeting ``cond`` among rows meeting ``among``.

    Both counts come from one pass over the input.
    """
    return df.agg(
        percent(F.count_if(among & cond), F.count_if(among)).alias(name),
    )
