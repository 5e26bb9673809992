"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should hold it. Among all rates that
give every source its target number of words, entropy balancing takes those closest to one:
they minimise the sum of ``sqrt(size) * (rate * log(rate) - rate)`` with rates up to
``MAX_COPIES``. The solution tilts exponentially, ``rate = min(MAX_COPIES, exp(tilt *
sqrt(size)))``, with one tilt per source, the multiplier of its word constraint. Newton steps
on this convex dual find all tilts at once; each step is one aggregation over the counts of
documents by source and size. Rates are then rounded to whole copies: each document gets
the whole part, and the remaining words of a source are filled from its documents in the
order of a hash over their fractional part, which takes each about as often as its rate asks.
What the next document in that order is too long for is filled with shorter ones, chosen so
that their words come as near to the target as whole copies can.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.llm.common import WORD, documents, stored, text_or_empty

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
NEWTON_STEPS = 40
PRECISION = 1e-7
ORDER_BUCKETS = 4096


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def _order_hash(id_column: str = "doc_id", text: str = "text") -> Column:
    """Fixed for a document, so that runs agree; documents equal in id and text share it."""
    return F.xxhash64(F.col(id_column), F.col(text))


def source_targets(cells: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Columns ``source``, ``source_size``, ``target``: all words shared by repeating weights.

    Sources are ranked by code point, null last. None gets over ``most`` times its own size;
    what it can't take goes to the others by weight. ``cells`` has ``source``, ``size``, ``docs``.
    """
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(0))
    ranked = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size") / F.col("weight"))
    # Sources reach their limit in this order. The common words per weight are right once the next limit is above them.
    full = Window.partitionBy(F.lit(0)).orderBy("limit", "weight", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(full), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    shared = ranked.withColumn("full", F.count("*").over(full)).withColumn("per_weight", left / open_weight)
    first = F.min(F.when(F.col("per_weight") <= F.col("limit"), F.struct("full", "per_weight"))).over(everything)
    shared = shared.withColumn("level", first["per_weight"])
    return shared.select(
        "source", "source_size", (F.col("weight") * F.least("limit", F.coalesce("level", "limit"))).alias("target")
    )


def _rate(size: str = "size") -> Column:
    return F.least(F.exp(F.least(F.col("tilt") * F.sqrt(size), F.lit(50.0))), F.lit(float(MAX_COPIES)))


def solve_tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` that gives each source its target, within ``PRECISION``.

    A Newton step that leaves the interval known to hold the solution is replaced by its middle.
    """
    least = cells.where("size > 0").groupBy("source").agg(F.sqrt(F.min("size")).alias("least"))
    least = least.withColumnRenamed("source", "own")
    share = F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-300)))
    top = math.log(MAX_COPIES)
    state = targets.join(least, F.col("source").eqNullSafe(F.col("own")), "left").select(
        "source",
        "source_size",
        "target",
        F.coalesce(F.least(share, F.lit(0.0)) / F.col("least"), F.lit(0.0)).alias("low"),
        F.coalesce(top / F.col("least"), F.lit(0.0)).alias("high"),
        F.lit(0.0).alias("tilt"),
    )
    state = stored(state, "tilts")
    words = F.col("size") * F.col("docs")
    for _ in range(NEWTON_STEPS):
        # the gradient and curvature of the dual at the present tilts, summed where the counts are
        joined = cells.withColumnRenamed("source", "own").join(state, F.col("source").eqNullSafe(F.col("own")))
        slope = F.when(F.col("tilt") * F.sqrt("size") < top, words * F.sqrt("size") * _rate()).otherwise(0.0)
        sums = joined.groupBy("source", "source_size", "target", "low", "high", "tilt").agg(
            F.sum(words * _rate()).alias("taken"), F.sum(slope).alias("slope")
        )
        off = F.when(F.col("target") > 0, F.log(F.col("taken") / F.col("target"))).otherwise(0.0)
        moved = sums.withColumn("off", off)
        moved = moved.withColumn("low", F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low")))
        moved = moved.withColumn("high", F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.col("off") * F.col("taken") / F.nullif(F.col("slope"), F.lit(0.0))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(F.abs("off") <= PRECISION, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(moved.select("source", "source_size", "target", "low", "high", step.alias("tilt"), F.abs("off").alias("off")), "tilts")
        worst = state.agg(F.max("off")).first()[0]
        if worst is None or worst <= PRECISION:
            break
    else:
        raise ArithmeticError(f"no tilts within {PRECISION} of the targets after {NEWTON_STEPS} steps (off by {worst})")
    return state.select("source", "source_size", "target", "tilt")


def _whole() -> Column:
    return F.floor(_rate() + 1e-9)


def _order() -> Column:
    """Where a document stands in its source's queue for one more copy; null: it takes no part."""
    part = _rate() - _whole()
    uniform = (F.pmod(F.col("hash"), F.lit(1 << 52)) + 1) / float(1 << 52)
    return F.when((part > 1e-9) & (F.col("size") > 0), uniform / part)


def best_fill(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size to take, so that their sum is the largest that is at most ``room``."""
    used = np.full(room + 1, -1, np.int64)  # the item that first reached each sum
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    items = []
    for i in np.argsort(sizes)[::-1]:
        left, many = min(counts[i], room // sizes[i]), 1
        while left and not reached[room]:
            many = min(many, left)  # 1, 2, 4, ... of a size give every number of it
            step = many * sizes[i]
            new = np.flatnonzero(reached[: room + 1 - step] & ~reached[step:]) + step
            used[new], reached[new] = len(items), True
            items.append((i, many))
            left, many = left - many, many * 2
    take, at = [0] * len(sizes), int(np.flatnonzero(reached)[-1])
    while at:
        i, many = items[used[at]]
        take[i] += many
        at -= many * sizes[i]
    return take


def fill_rest(queue: DataFrame) -> DataFrame:
    """Columns ``fill_source``, ``fill_hash``, ``extra``: copies added to bring each source to its target.

    ``queue`` has the ``copies`` taken so far. Only the number of documents of each size is
    gathered per source, and only sizes that fit the words missing. The documents themselves
    are joined by merging, as a broadcast would bring them all into the driver's memory.
    """
    short = queue.groupBy("source").agg(F.floor(F.max("target") - F.sum(F.col("size") * F.col("copies")) + 1e-6).alias("short"))
    short = short.withColumnRenamed("source", "short_source")
    open_rows = queue.join(short, F.col("source").eqNullSafe(F.col("short_source"))).where((F.col("size") > 0) & (F.col("size") <= F.col("short")))
    # rows equal in id and text are taken together
    documents = open_rows.groupBy("source", "hash").agg(F.sum("size").alias("words"), F.max("copies").alias("copies"), F.max("short").alias("short"))
    documents = documents.where((F.col("copies") < MAX_COPIES) & (F.col("words") <= F.col("short")))
    units = stored(documents.select("source", "hash", "words", "short", F.explode(F.sequence(F.lit(1), (MAX_COPIES - F.col("copies")).cast("int"))).alias("nth")), "fill")

    def choose(sizes: pd.DataFrame) -> pd.DataFrame:
        take = best_fill(sizes["words"].tolist(), sizes["units"].tolist(), int(sizes["short"].iloc[0]))
        return pd.DataFrame({"own": sizes["source"], "own_words": sizes["words"], "take": take})

    sizes = units.groupBy("source", "words").agg(F.count("*").alias("units"), F.max("short").alias("short"))
    chosen = sizes.groupBy("source").applyInPandas(choose, "own string, own_words long, take long")
    place = F.row_number().over(Window.partitionBy("source", "words").orderBy("nth", "hash"))
    wanted = units.join(chosen.hint("merge"), F.col("source").eqNullSafe(F.col("own")) & (F.col("words") == F.col("own_words"))).withColumn("place", place)
    filled = wanted.where(F.col("place") <= F.col("take")).groupBy(F.col("source").alias("fill_source"), F.col("hash").alias("fill_hash"))
    return stored(filled.agg(F.count("*").alias("extra")), "filled")


def round_rates(sized: DataFrame, tilts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tilts`` with ``last``, the end of each source's queue that is taken, and the copies added after it.

    Words queued are summed by stretches of the queue, and only the stretch in which the
    target is reached is put in order.
    """
    own = tilts.withColumnRenamed("source", "own")
    queue = stored(
        sized.join(own, F.col("source").eqNullSafe(F.col("own")))
        .select("source", "size", "hash", "target", _whole().alias("whole"), _order().alias("order"))
        .withColumn("stretch", F.floor(F.least(F.col("order") * ORDER_BUCKETS / 4, F.lit(ORDER_BUCKETS)))),
        "queue",
    )
    stretches = queue.groupBy("source", "stretch").agg(
        F.sum(F.col("size") * F.col("whole")).alias("whole_words"), F.sum("size").alias("words"), F.max("target").alias("target")
    )
    source = Window.partitionBy("source")
    missing = F.col("target") - F.sum("whole_words").over(source)
    upto = F.sum(F.when(F.col("stretch").isNotNull(), F.col("words")).otherwise(0)).over(source.orderBy(F.asc_nulls_first("stretch")))
    reached = (
        stretches.select("source", "stretch", "words", missing.alias("missing"), upto.alias("upto"))
        .where("stretch IS NOT NULL AND upto > missing AND upto - words <= missing")
        .select(F.col("source").alias("in_source"), F.col("stretch").alias("in_stretch"), (F.col("missing") - F.col("upto") + F.col("words")).alias("room"))
    )
    inside = queue.join(reached, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("stretch") == F.col("in_stretch")))
    running = F.sum("size").over(source.orderBy("order", "hash"))
    ends = inside.withColumn("running", running).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("running") <= F.col("room"), F.col("order"))), F.min("stretch") * 4 / ORDER_BUCKETS - 1e-12).alias("last")
    )
    ends = stored(ends.withColumnRenamed("source", "end_source"), "queue_ends")
    ended = queue.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left")
    copies = F.col("whole") + F.when(F.col("order") <= F.coalesce("last", F.lit(float("inf"))), 1).otherwise(0)
    ended = ended.select("source", "size", "hash", "target", copies.alias("copies"))
    found = own.join(ends, F.col("own").eqNullSafe(F.col("end_source")), "left")
    plan = found.select("own", "source_size", "target", "tilt", F.coalesce("last", F.lit(float("inf"))).alias("last"))
    return stored(plan, "mix"), fill_rest(ended)


def _copies() -> Column:
    taken = F.coalesce(F.col("order") <= F.col("last"), F.lit(False)).cast("int")
    return F.least(F.col("whole") + taken + F.coalesce("extra", F.lit(0)), F.lit(MAX_COPIES)).cast("long")


def with_copies(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, tuple[DataFrame, DataFrame]]:
    """The mix of a stored table with ``source``, ``size`` and ``hash``: its rows with ``copies``, and the plan by source."""
    cells = stored(sized.groupBy("source", "size").agg(F.count("*").alias("docs")), "sizes")
    plan = round_rates(sized, solve_tilts(cells, source_targets(cells, weights)))
    return apply_plan(sized, plan), plan


def apply_plan(sized: DataFrame, plan: tuple[DataFrame, DataFrame]) -> DataFrame:
    rates, extra = plan
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("own")))
    joined = joined.join(extra, F.col("source").eqNullSafe(F.col("fill_source")) & (F.col("hash") == F.col("fill_hash")), "left")
    copies = joined.withColumn("whole", _whole()).withColumn("order", _order()).withColumn("copies", _copies())
    return copies.drop("whole", "order", "own", "fill_source", "fill_hash", "extra")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, columns unchanged.

    Sources may be null. Rows without words weigh nothing and stay once; rows equal in id
    and text get the same number of copies.
    """
    packed = docs.select("source", word_count().alias("size"), _order_hash().alias("hash"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    _, plan = with_copies(stored(packed.drop("row"), "mix_sizes"), weights)
    mixed = apply_plan(packed, plan).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    sized = documents(spark, data_dir).select("doc_id", "source", word_count().alias("size"), _order_hash().alias("hash"))
    mixed, _ = with_copies(stored(sized, "mix_sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
