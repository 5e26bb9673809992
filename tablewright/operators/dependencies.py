"""How far columns, alone or in pairs, determine the other columns of a table."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_BYTES = 16
# Rows that are counted together, on average.
PLACE_ROWS = 50_000
# Values with more rows than this, or than a thousandth of the table, are frequent.
FREQUENT_ROWS = 100_000
# Most rows with one dependent value in a group; without a group, sums over whole groups.
FOUND = "determinant long, dependent int, group binary, groups long, most long"


def _determinants(width: int) -> list[tuple[int, ...]]:
    return [d for size in (1, 2) for d in combinations(range(width), size)]


def _mask(members: tuple[int, ...]) -> int:
    return sum(1 << m for m in members)


def _numbered(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One number from 0 up for each different combination of values."""
    codes = pd.factorize(first)[0]
    for other in others:
        more, values = pd.factorize(other)
        codes = pd.factorize(codes * len(values) + more)[0]
    return codes


def _most_common(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each group, in ascending order, how often its most frequent value occurs."""
    width = values.max() + 1
    pairs = np.sort(groups * width + values)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(starts, append=len(pairs))
    return np.maximum.reduceat(counts, np.flatnonzero(np.diff(pairs[starts] // width, prepend=-1)))


def _count_place(home: int, digests: np.ndarray, frequent: np.ndarray) -> list[tuple]:
    """Rows of ``FOUND`` for all rows that have one of some rare values in column ``home``.

    A determinant's group is whole here if it has such a value; its first rare one counts it.
    Groups of frequent values are spread over many places. Here their most frequent value of
    ``home`` is found, as all rows with that value are here.
    """
    columns = range(digests.shape[1])
    codes = [_numbered(digests[:, c, 0], digests[:, c, 1]) for c in columns]
    found = []
    for members in _determinants(digests.shape[1]):
        others = [m for m in members if m != home and (home not in members or m < home)]
        rows = np.flatnonzero(frequent[:, others].all(axis=1))
        if not len(rows):
            continue
        groups = _numbered(*[codes[m][rows] for m in members])
        if home not in members:
            first = np.unique(groups, return_index=True)[1]
            keys = digests[rows[first]][:, list(members)]
            found += [(_mask(members), home, key.tobytes(), 1, n) for key, n in zip(keys, _most_common(groups, codes[home][rows]).tolist())]
            continue
        sizes = np.bincount(groups)
        alone = int((sizes == 1).sum())
        several = sizes[groups] > 1
        rows, groups = rows[several], groups[several]
        for c in columns:
            if c not in members:
                most = int(_most_common(groups, codes[c][rows]).sum()) if len(rows) else 0
                found.append((_mask(members), c, None, len(sizes), alone + most))
    return found


def _frequent_values(df: DataFrame, slots: list[Column], least: int) -> list[Column]:
    """For each column, whether the row's value is in a slot of more than ``least`` rows."""
    keyed = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), s.alias("slot")) for i, s in enumerate(slots)])).alias("key")
    found = df.select(keyed).groupBy("key.column", "key.slot").count().where(F.col("count") > least).collect()
    return [s.isin([r["slot"] for r in found if r["column"] == i]) for i, s in enumerate(slots)]


def _among_frequent(rows: DataFrame, width: int) -> DataFrame:
    """Rows of ``FOUND`` for determinants and dependents that are all frequent values."""

    def digest(member: Column) -> Column:
        return F.coalesce(F.substring("digests", member * DIGEST_BYTES + 1, F.lit(DIGEST_BYTES)), F.lit(b""))

    sets = [(_mask(s), *s, None)[:4] for size in (2, 3) for s in combinations(range(width), size)]
    known = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(s, ("long", "int", "int", "int"), "mabc")]) for s in sets])
    within = rows.select("digests", "frequent", F.explode(known).alias("s")).where(F.col("frequent").bitwiseAND(F.col("s.m")) == F.col("s.m")).select("digests", "s.*")
    keyed = within.select("m", "a", "b", "c", F.concat(*[digest(F.col(c)) for c in "abc"]).alias("values"))
    counted = keyed.groupBy("m", "a", "b", "c", "values").count()

    each = counted.select("*", F.posexplode(F.array_compact(F.array("a", "b", "c"))).alias("place", "dependent"))
    before = F.substring("values", F.lit(1), F.col("place") * DIGEST_BYTES)
    after = F.substring("values", (F.col("place") + 1) * DIGEST_BYTES + 1, F.lit(2 * DIGEST_BYTES))
    determinant = F.col("m") - F.expr("shiftleft(1L, dependent)")
    return each.select(determinant.alias("determinant"), "dependent", F.concat(before, after).alias("group"), F.lit(1).cast("long").alias("groups"), F.col("count").alias("most"))


def column_dependencies(df: DataFrame, columns: list[str], place_rows: int = PLACE_ROWS, frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """One row per determinant (a column or a pair) and column outside it.

    ``groups`` counts the determinant's different values. ``violations`` is the smallest
    number of rows to leave out so that equal determinants have equal dependents: in each
    group, all rows but those with its most frequent dependent value. NULL equals NULL.
    Values are compared by their 128-bit digests.

    A row is copied once for each of its rare values, to the place where all rows with that
    value meet, and every dependency with a rare value in it is counted there. Dependencies
    among frequent values alone have few groups; they are sums that combine before the
    shuffle. So a row moves at most once per column, and no value is too frequent for a task.
    """
    total = df.count()
    places = total // place_rows + 1
    # finer than places, so that few rare values share a slot with a frequent one
    slots = [F.pmod(F.xxhash64(F.col(f"`{c}`").cast("string")), F.lit(64 * places)) for c in columns]
    is_frequent = _frequent_values(df, slots, max(frequent_rows, total // 1000))
    digests = [F.coalesce(F.unhex(F.md5(F.col(f"`{c}`").cast("string").cast("binary"))), F.lit(bytes(DIGEST_BYTES))) for c in columns]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(is_frequent)), F.lit(0)).cast("long")
    rows = df.select(F.concat(*digests).alias("digests"), mask.alias("frequent"), F.array(*[s % places for s in slots]).alias("places"))

    width = len(columns)

    def count_place(key: tuple, place: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(place["digests"]), np.int64).reshape(-1, width, 2)
        frequent = (place["frequent"].to_numpy()[:, None] >> np.arange(width)) & 1 == 1
        return pd.DataFrame(_count_place(int(key[0]), values, frequent), columns=["determinant", "dependent", "group", "groups", "most"])

    homes = rows.select("*", F.explode(F.array(*map(F.lit, range(width)))).alias("home")).where("shiftright(frequent, home) % 2 = 0")
    placed = homes.select("digests", "frequent", "home", F.col("places")[F.col("home")].alias("place"))
    found = placed.groupBy("home", "place").applyInPandas(count_place, FOUND).union(_among_frequent(rows, width))

    spread = F.col("group").isNotNull()
    groups = found.groupBy("determinant", "dependent", "group").agg(F.sum("groups").alias("groups"), F.sum("most").alias("sum"), F.max("most").alias("max"))
    figures = groups.groupBy("determinant", "dependent").agg(
        F.sum(F.when(spread, 1).otherwise(F.col("groups"))).alias("groups"),
        (total - F.sum(F.when(spread, F.col("max")).otherwise(F.col("sum")))).alias("violations"),
    )
    pairs = [(_mask(d), c, ",".join(columns[m] for m in d), columns[c]) for d in _determinants(width) for c in range(width) if c not in d]
    names = df.sparkSession.createDataFrame(pairs, "determinant long, dependent int, name string, other string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("groups", "violations")]
    return names.join(figures, ["determinant", "dependent"], "left").select(F.col("name").alias("determinant"), F.col("other").alias("dependent"), *counts)
