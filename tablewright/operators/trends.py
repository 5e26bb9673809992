"""Per-period means laid out side by side, and trend tests on them.

A period series is pivoted by conditional aggregation in one pass over the input,
instead of joining one aggregate per period: one shuffle instead of one per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_period(df: DataFrame, period: str) -> Column:
    """The largest ``period`` of the whole input, as a scalar subquery."""
    return df.select(F.max(period)).scalar()


def period_means(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    periods: dict[str, Column | int],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Mean of ``value`` per group for each named period, one column per period.

    ``periods`` maps an output column to the period it averages (a literal or a
    scalar expression). A group without rows in a period gets NULL there.
    """
    aggs = [
        F.avg(F.when(F.col(period) == (p if isinstance(p, Column) else F.lit(p)), F.col(value))).alias(name)
        for name, p in periods.items()
    ]
    return df.groupBy(*keys).agg(*aggs, *extra)


def non_decreasing(cols: Sequence[str], strict: bool = False) -> Column:
    """True when every listed column is present and each is >= (or >) the one before."""
    cond = F.lit(True)
    for a, b in zip(cols, cols[1:]):
        cond = cond & ((F.col(b) > F.col(a)) if strict else (F.col(b) >= F.col(a)))
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def sustained_growth(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    names: Sequence[str],
    latest: Column | None = None,
    strict: bool = False,
) -> DataFrame:
    """Groups whose mean ``value`` never falls over the last ``len(names)`` periods.

    ``names`` label the periods from oldest to newest; the newest is ``latest``
    (by default the largest period in ``df``). Every period must have rows.
    """
    m = latest if latest is not None else latest_period(df, period)
    n = len(names)
    periods = {name: m - (n - 1 - i) for i, name in enumerate(names)}
    recent = df.where(F.col(period) >= m - (n - 1))
    means = period_means(recent, keys, period, value, periods)
    return means.where(non_decreasing(list(names), strict))


def growth_streak(df: DataFrame, key: str, period: str, value: str, latest: Column) -> DataFrame:
    """For each ``key``: how many consecutive latest periods its mean has not fallen.

    Output ``key, streak, first_period``. A step from period p-1 to p counts when the
    key has rows in both and mean(p) >= mean(p-1); counting starts at ``latest`` and
    stops at the first step that does not count.
    """
    means = df.groupBy(key, period).agg(F.avg(value).alias("__mean"), F.first(latest).alias("__latest"))
    w = Window.partitionBy(key).orderBy(F.col(period).desc())
    steps = (
        means.withColumn("__prev_p", F.lead(period).over(w))
        .withColumn("__prev_m", F.lead("__mean").over(w))
        .withColumn(
            "__ok",
            (F.col("__prev_p") == F.col(period) - 1) & (F.col("__mean") >= F.col("__prev_m")),
        )
        .withColumn("__pos", F.row_number().over(w))
        # a key whose newest period is not the latest one has no step at all
        .withColumn("__ok", F.col("__ok") & (F.max(period).over(Window.partitionBy(key)) == F.col("__latest")))
        .withColumn(
            "__bad_before",
            F.sum(F.when(F.col("__ok"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    out = steps.groupBy(key).agg(
        F.count_if(F.col("__bad_before") == 0).cast("int").alias("streak"),
        F.first("__latest").alias("__latest"),
    )
    return out.select(key, "streak", (F.col("__latest") - F.col("streak")).cast("int").alias("first_year"))
