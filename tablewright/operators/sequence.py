"""Ordered scans within a key that stay balanced when one key is hot.

``lag`` or a running maximum over ``Window.partitionBy(key)`` sends every row of a key
to one task; in a feed where one key receives a third of all rows that task holds a
third of the data. These operators split each key into time buckets (any column
that does not decrease along the order, such as the minute of the first order
column), scan within ``(key, bucket)`` with a window, and carry the state across
bucket borders with a second window over one summary row per ``(key, bucket)``.
The only per-key window runs on the summary, whose size is bounded by the number
of buckets, not by the number of rows.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"
# A key is cut by the minute if it has more than one in HOT_SHARE of all rows; those of any other key fit one task.
HOT_SHARE = 1000
HOT_KEYS = 1000
# The only bucket of a key that is not cut, before any minute.
WHOLE = -(2**62)


def wall_clock_micros(col: str) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's time zone."""
    t = F.col(col)
    minutes = (F.datediff(t, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def minute_bucket(col: str) -> Column:
    """Default bucket: the minute of the timestamp, so that a burst of one key is spread too."""
    return F.floor(wall_clock_micros(col) / 60_000_000)


def hot_keys(df: DataFrame, key: str) -> list:
    """The keys with over a thousandth of all rows, at most ``HOT_KEYS``."""
    top = F.call_function("approx_top_k", F.col(key), F.lit(HOT_KEYS), F.lit(10 * HOT_KEYS))
    found = df.select(top.alias("top"), F.count(key).alias("rows")).first()
    return [r["item"] for r in found["top"] or [] if r["count"] * HOT_SHARE > found["rows"]]


def hot_bucket(key: str, hot: list, col: str) -> Column:
    """The minute of ``col`` for keys in ``hot``, and the bucket ``WHOLE`` for every other key.

    Most keys have few rows, each in a minute of its own. Cut by the minute, their bucket
    summary would be as large as the table. Scans over such buckets take ``whole_keys=True``:
    they summarise the cut keys only.
    """
    return F.when(F.col(key).isin(hot), minute_bucket(col)).otherwise(F.lit(WHOLE))


def cut_rows(df: DataFrame, key: str, bucket: Column) -> DataFrame:
    """The rows of the keys that ``bucket`` cuts, with their bucket."""
    return df.withColumn(BUCKET, bucket).where((F.col(BUCKET) != WHOLE) & F.col(key).isNotNull())


def _in_buckets(df: DataFrame, key: str, bucket: Column, distinct_on: str | None, whole_keys: bool) -> DataFrame:
    b = df.withColumn(BUCKET, bucket)
    if whole_keys:  # the outer join that follows would keep what belongs to no key or minute
        b = b.where(F.col(key).isNotNull() & F.col(BUCKET).isNotNull())
    b = b.repartition(key, BUCKET)
    return b if distinct_on is None else b.dropDuplicates([key, BUCKET, distinct_on])


def packed_order(time_col: str, id_col: str) -> Column:
    """One decimal(38,0) that orders exactly like ``(time_col, id_col)``.

    Microseconds since 1970 (see :func:`wall_clock_micros`) times
    2**64, plus the 64-bit id shifted to be non-negative. A maximum over it is an
    ordinary hash aggregate, where a maximum over a struct needs a sort.
    """
    micros = wall_clock_micros(time_col).cast("decimal(38,0)")
    shifted = F.col(id_col).cast("decimal(38,0)") + F.lit(decimal.Decimal(2**63)).cast("decimal(38,0)")
    return micros * F.lit(decimal.Decimal(2**64)).cast("decimal(38,0)") + shifted


def previous_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    bucket: Column,
    prev_name: str = "prev_value",
    first_name: str = "is_first",
    distinct_on: str | None = None,
    order_key: Column | None = None,
    keep_bucket: bool = False,
    whole_keys: bool = False,
) -> DataFrame:
    """Add ``prev_name``: ``value`` of the previous row of the same ``key`` by ``order``.

    ``first_name`` is true for the first row of each key, where ``prev_name`` is NULL.
    ``order`` must be unique within a key, and ``bucket`` must not decrease along it.
    Equivalent to ``lag(value) OVER (PARTITION BY key ORDER BY order)``.

    ``distinct_on`` names an id whose repeated rows are whole copies (equal in every
    column); they are dropped inside the same ``(key, bucket)`` partitioning, so
    de-duplication, the window and the bucket summary share one shuffle.

    ``order_key`` is an optional single column ordered like ``order`` (such as
    :func:`packed_order`); with it the bucket summary is a hash aggregate rather
    than a second sort of the input. ``keep_bucket`` keeps the bucket column, for
    :func:`join_per_bucket`. ``whole_keys`` says that ``bucket`` is a :func:`hot_bucket`.
    """
    b = _in_buckets(df, key, bucket, distinct_on, whole_keys)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    inner = b.withColumns({"__prev_in": F.lag(value).over(w), "__pos_in": F.row_number().over(w)})
    ordering = order_key if order_key is not None else F.struct(*order)
    last = (cut_rows(df, key, bucket) if whole_keys else b).groupBy(key, BUCKET).agg(F.max_by(value, ordering).alias("__last"))
    wb = Window.partitionBy(key).orderBy(BUCKET)
    carried = last.select(
        key,
        BUCKET,
        F.lag("__last").over(wb).alias("__carry"),
        (F.row_number().over(wb) == 1).alias("__first_bucket"),
    )
    j = inner.join(carried, on=[key, BUCKET], how="left" if whole_keys else "inner")
    at_start = F.col("__pos_in") == 1
    return j.withColumns(
        {
            prev_name: F.when(at_start, F.col("__carry")).otherwise(F.col("__prev_in")),
            first_name: at_start & F.coalesce("__first_bucket", F.lit(True)),
        }
    ).drop("__prev_in", "__pos_in", "__carry", "__first_bucket", *([] if keep_bucket else [BUCKET]))


def max_before_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str = "max_before",
    distinct_on: str | None = None,
    whole_keys: bool = False,
) -> DataFrame:
    """Add ``name``: the largest ``value`` over earlier rows of the same ``key`` by ``order``.

    NULL when no earlier row has a value. ``value`` may be a struct (compared field
    by field). Equivalent to ``max(value) OVER (PARTITION BY key ORDER BY order ROWS
    BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)``. ``distinct_on`` and
    ``whole_keys`` are as in :func:`previous_in_key`.
    """
    return _before_in_key(df, key, order, value, bucket, name, distinct_on, F.max, F.greatest, whole_keys)


def sum_before_in_key(
    df: DataFrame, key: str, order: Sequence[str], value: Column, bucket: Column, name: str = "sum_before"
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``key`` by ``order`` (0 if none)."""
    out = _before_in_key(df, key, order, value, bucket, name, None, F.sum, lambda a, b: a + b)
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def _before_in_key(df, key, order, value, bucket, name, distinct_on, agg, combine, whole_keys=False) -> DataFrame:
    b = _in_buckets(df, key, bucket, distinct_on, whole_keys).withColumn("__v", value)
    w = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("__in", agg("__v").over(w))
    # an unordered aggregate per bucket: a hash aggregate (no sort) for numeric values,
    # reading the same shuffle output as the window
    summarised = cut_rows(df, key, bucket).withColumn("__v", value) if whole_keys else b
    per_bucket = summarised.groupBy(key, BUCKET).agg(agg("__v").alias("__b"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, BUCKET, agg("__b").over(wb).alias("__carry"))
    j = inner.join(carried, on=[key, BUCKET], how="left" if whole_keys else "inner")
    both = F.when(F.col("__carry").isNull(), F.col("__in")).when(F.col("__in").isNull(), F.col("__carry"))
    return j.withColumn(name, both.otherwise(combine(F.col("__carry"), F.col("__in")))).drop(
        "__v", "__in", "__carry", BUCKET
    )


def last_before_in_key(placed: DataFrame, key: str, order: Sequence[str], values: dict[str, Column], order_key: Column) -> DataFrame:
    """Add each name in ``values``: its last non-null value over earlier rows of the same ``key``.

    ``placed`` has the column ``BUCKET`` of a :func:`hot_bucket` and is partitioned by it and ``key``.
    """
    w = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = placed.withColumns({n: F.last(v, ignorenulls=True).over(w) for n, v in values.items()})
    last = [F.max_by(v, F.when(v.isNotNull(), order_key)).alias(n) for n, v in values.items()]
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = placed.where(F.col(BUCKET) != WHOLE).groupBy(key, BUCKET).agg(*last)
    carried = summary.select(key, BUCKET, *[F.last(n, ignorenulls=True).over(wb).alias(f"__{n}") for n in values])
    j = inner.join(carried, on=[key, BUCKET], how="left")
    return j.withColumns({n: F.coalesce(n, f"__{n}") for n in values}).drop(*[f"__{n}" for n in values])


def join_per_bucket(scanned: DataFrame, rows: DataFrame, key: str, cut: DataFrame) -> DataFrame:
    """Inner-join ``rows`` (a table keyed by ``key``) to scanned rows that kept their :func:`hot_bucket`.

    ``scanned`` already sits in ``(key, bucket)`` partitions. Instead of moving it
    again by ``key`` alone, which would gather a hot key in one partition, each row
    of ``rows`` is copied to every bucket of its key in ``cut`` (:func:`cut_rows` of what was
    scanned) and the join is made on ``(key, bucket)``: only ``rows`` and the bucket list move.
    """
    copies = rows.join(cut.select(key, BUCKET).distinct(), on=key, how="inner")
    replicated = rows.withColumn(BUCKET, F.lit(WHOLE)).unionByName(copies)
    return scanned.join(replicated, on=[key, BUCKET], how="inner").drop(BUCKET)
