"""Change capture over a keyed table and a feed of ordered updates.

A feed row sets ``new_value`` for every base row whose ``key`` matches. Applying the
feed in ``order`` and logging each effective change is what a per-row update
trigger does; here it is a set computation:

* the value a row holds just before an update is the previous update's new value
  for that key, or the row's own base value before the key's first update, so the
  log is a keyed ``lag`` over the feed (skew-safe, see :mod:`.sequence`) joined to
  the base rows;
* the final state is the latest update per key (a partial ``max_by`` aggregate)
  joined back to the base rows;
* a restore puts back the earliest logged old value, per key or, as some legacy
  scripts do, one value for every logged key.

The log joins the base rows where the ordered scan left the feed: base rows are
copied to each (key, time bucket) that has updates, so the feed is not moved again
and a hot key stays spread. Other joins against the base table leave the strategy
to Spark: it broadcasts the base only when its measured size is under the broadcast
threshold, and otherwise shuffles both sides, with adaptive skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.sequence import cut_rows, join_per_bucket, previous_in_key
from tablewright.operators.updates import update_from


def latest_per_key(
    updates: DataFrame, key: str, order: Sequence[str], new_value: str, name: str, order_key: Column | None = None
) -> DataFrame:
    """One row per key: the ``new_value`` of its last update by ``order``.

    With ``order_key``, one column ordered like ``order``, this is a hash aggregate.
    """
    ordering = order_key if order_key is not None else F.struct(*order)
    return updates.groupBy(key).agg(F.max_by(new_value, ordering).alias(name))


def apply_updates(
    base: DataFrame, updates: DataFrame, key: str, value: str, new_value: str, order: Sequence[str],
    order_key: Column | None = None,
) -> DataFrame:
    """Every base row, with ``value`` set by the last update of its key; unknown keys do nothing."""
    latest = latest_per_key(updates, key, order, new_value, "__latest", order_key)
    return update_from(base, latest, [key], {value: "__latest"})


def change_log(
    base: DataFrame,
    updates: DataFrame,
    key: str,
    value: str,
    new_value: str,
    order: Sequence[str],
    bucket: Column,
    old_name: str,
    carry: Sequence[str] = (),
    distinct_on: str | None = None,
    order_key: Column | None = None,
) -> DataFrame:
    """One row per (update, matching base row) whose value actually changes.

    Columns: ``key``, ``carry`` (copied from the base row), ``old_name``,
    ``new_value`` and ``order``. ``updates`` must be valid (non-NULL new values);
    ``distinct_on`` drops repeated deliveries of one update. ``bucket`` splits a
    hot key's updates for the ordered scan (:func:`.sequence.hot_bucket`);
    ``order_key`` is an optional single column ordered like ``order``.
    """
    feed = updates.select(key, new_value, *order)
    seqd = previous_in_key(
        feed, key, order, new_value, bucket, "__prev", "__first",
        distinct_on=distinct_on, order_key=order_key, keep_bucket=True, whole_keys=True,
    )
    rows = base.select(key, F.col(value).alias("__base_value"), *carry)
    joined = join_per_bucket(seqd, rows, key, cut_rows(feed, key, bucket))
    old = F.when(F.col("__first"), F.col("__base_value")).otherwise(F.col("__prev"))
    out = joined.select(key, *carry, old.alias(old_name), new_value, *order)
    return out.where(~F.col(old_name).eqNullSafe(F.col(new_value)))


def restore_values(log: DataFrame, key: str, order: Sequence[str], old_name: str, scope: str) -> DataFrame:
    """One row per logged key with ``__restore``: the old value to put back.

    ``scope="per_key"``: the old value of the key's earliest log row by ``order``
    (the smallest if several rows share that update). ``scope="global"``: the old
    value of the earliest row of the whole log, for every logged key.
    """
    earliest = F.min(F.struct(*order, F.col(old_name).alias("__old")))["__old"]
    if scope == "per_key":
        return log.groupBy(key).agg(earliest.alias("__restore"))
    if scope == "global":
        p0 = log.select(earliest).scalar()
        return log.select(key).distinct().withColumn("__restore", p0)
    raise ValueError(f"scope must be 'per_key' or 'global', not {scope!r}")


def restore_from_log(
    df: DataFrame, log: DataFrame, key: str, value: str, order: Sequence[str], old_name: str, scope: str
) -> DataFrame:
    """Every row of ``df``; rows of a logged key get their restored value (see :func:`restore_values`)."""
    return update_from(df, restore_values(log, key, order, old_name, scope), [key], {value: "__restore"})
