"""Structured Streaming jobs over the price-change feed.

The jobs form a small pipeline of checkpointed queries connected by tables:

``feed`` --(dedupe)--> de-duplicated feed table --+--> change log + late updates (per-app state)
                                                  +--> hourly update counts      (window state)
                                                  +--> current price per app    (keyed upsert)
                                                  +--> update bursts            (per-app sessions)

* De-duplication keeps every seen ``seq`` in the checkpointed state store and
  writes through the file sink, whose commit log makes the table exactly-once.
  Downstream queries read that table as a stream, so they see each update once.
* The change log applies each micro-batch with the skew-safe batch operators on
  top of a per-app state table (one row per app, in the checkpoint folder), so a
  hot app is spread over many tasks.
* Update bursts merge each micro-batch into a session table, after its updates
  were put together per app, half hour and price.
* Sinks written from ``foreachBatch`` put each micro-batch in its own
  ``batch_id=N`` folder, overwritten if the batch is re-run after a failure, so a
  restart neither loses nor repeats rows. State and keyed targets are written as
  changes: a micro-batch reads and writes only the apps it touches
  (:func:`read_state`, :func:`write_state`).

Every query takes its checkpoint folder as an argument; callers put it in the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.sequence import (
    cut_rows,
    hot_bucket,
    hot_keys,
    join_per_bucket,
    max_before_in_key,
    packed_order,
    previous_in_key,
    wall_clock_micros,
)
from tablewright.session import child_dirs, exists, is_file
from tablewright.sources.tables import PRICE_UPDATES

FEED_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in PRICE_UPDATES.fields])
# Micro-batches whose changes of state are read one by one before they are put together.
WHOLE_EVERY = 20


@dataclass
class Trigger:
    """How a query consumes its source: everything available now (default), or every ``processing_time``."""

    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


CHANGE_LOG = T.StructType(
    [
        T.StructField("App", T.StringType()),
        T.StructField("OldPrice", T.DecimalType(4, 2)),
        T.StructField("NewPrice", T.DecimalType(4, 2)),
        T.StructField("UpdatedTime", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)
LATE_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("App", T.StringType()),
        T.StructField("NewPrice", T.DecimalType(4, 2)),
        T.StructField("UpdatedTime", T.TimestampNTZType()),
        T.StructField("ArrivedTime", T.TimestampNTZType()),
        T.StructField("delay_seconds", T.LongType()),
    ]
)
HOURLY_COUNTS = T.StructType(
    [
        T.StructField("App", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("updates", T.LongType()),
        T.StructField("null_prices", T.LongType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A sink's table with its schema; empty when no micro-batch has written it yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The price feed at ``path`` read as a stream with its declared schema.

    ``path`` is a folder of Parquet files, or one Parquet file (read through its
    folder with a file-name filter, as the file source watches folders).
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# ---------------------------------------------------------------- de-duplication


def start_dedupe(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: Trigger = Trigger(), max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write one row per distinct ``seq`` of the feed at ``source`` to the table ``target``.

    Every seen ``seq`` stays in the state store, which is exact for any delay between
    repeated deliveries and never loses an update that arrives late.
    """
    distinct = feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["seq"])
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(f"dedupe_{abs(hash(target))}")
    )
    return trigger.apply(writer).start()


# ---------------------------------------------------------------- state per app, kept as changes


def _state_parts(spark: SparkSession, root: str, below: int | None) -> list[tuple[int, str]]:
    """The newest complete ``whole=N`` folder under ``root`` and the complete ``changed=N`` ones after it."""
    found: dict[str, list[int]] = {"whole": [], "changed": []}
    for name in child_dirs(spark, root):
        kind, _, number = name.partition("=")
        if kind in found and (below is None or int(number) < below) and exists(spark, os.path.join(root, name, "_SUCCESS")):
            found[kind].append(int(number))
    whole = max(found["whole"], default=-1)
    folders = [(whole, f"whole={whole}")] if whole >= 0 else []
    folders += [(n, f"changed={n}") for n in sorted(found["changed"]) if n > whole]
    return [(n, os.path.join(root, name)) for n, name in folders]


def read_state(
    spark: SparkSession, root: str, schema: T.StructType, below: int | None = None, touched: DataFrame | None = None
) -> DataFrame:
    """State after the last micro-batch, or after the last one before ``below``; only of ``touched`` apps, if given.

    What an app's state is stands in the newest folder that has rows of it.
    """
    parts = [spark.read.schema(schema).parquet(path).withColumn("__batch", F.lit(n)) for n, path in _state_parts(spark, root, below)]
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.union, parts)
    if touched is not None:
        rows = rows.join(touched.select("App").distinct(), "App", "left_semi")
    if len(parts) > 1:
        newest = rows.groupBy("App").agg(F.max("__batch").alias("__newest"))
        rows = rows.join(newest, "App").where(F.col("__batch") == F.col("__newest"))
    return rows.select(*schema.fieldNames())


def write_state(spark: SparkSession, root: str, schema: T.StructType, changed: DataFrame, batch_id: int) -> None:
    """Store the whole state of the apps in ``changed`` after micro-batch ``batch_id``.

    A batch that is run again after a failure replaces what it wrote before. Every
    ``WHOLE_EVERY`` batches the state of all apps is written in one piece, so that readers
    never go through more changes than that.
    """
    changed.select(*schema.fieldNames()).write.mode("overwrite").parquet(os.path.join(root, f"changed={batch_id}"))
    if len(_state_parts(spark, root, batch_id + 1)) > WHOLE_EVERY:
        state = read_state(spark, root, schema, batch_id + 1)
        state.write.mode("overwrite").parquet(os.path.join(root, f"whole={batch_id}"))


# ---------------------------------------------------------------- change capture with per-app state

AUDIT_STATE = T.StructType(
    [
        T.StructField("App", T.StringType()),
        T.StructField("last_time", T.TimestampNTZType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("last_price", T.DecimalType(4, 2)),
    ]
)
# Arrival time given to the stored state so that it precedes every update of a batch.
STATE_ARRIVAL = dt.datetime(1900, 1, 1)
ORDER = ["UpdatedTime", "seq"]
ARRIVAL = ["ArrivedTime", "seq"]


@dataclass
class AuditBatch:
    """Outputs of one applied micro-batch; ``release`` frees the cached classification."""

    log: DataFrame
    late: DataFrame
    new_state: DataFrame
    scanned: DataFrame

    def release(self) -> None:
        self.scanned.unpersist()


def audit_batch(updates: DataFrame, state: DataFrame, apps: DataFrame) -> AuditBatch:
    """Apply one micro-batch of valid updates on top of the per-app state.

    The stored state of each app (its last
    applied update) joins the batch as a row that arrived before all others; then
    the batch forms of the audit run on the union: a skew-safe running maximum in
    arrival order marks late updates, and a skew-safe ``lag`` over the applied ones
    gives each its old price. No task holds all of one app's rows.
    """
    rows = updates.select("App", "NewPrice", *ORDER, "ArrivedTime", F.lit(False).alias("__state"))
    stored = state.select(
        "App",
        F.col("last_price").alias("NewPrice"),
        F.col("last_time").alias("UpdatedTime"),
        F.col("last_seq").alias("seq"),
        F.lit(STATE_ARRIVAL.isoformat(sep=" ")).cast("timestamp_ntz").alias("ArrivedTime"),
        F.lit(True).alias("__state"),
    )
    key, hot = packed_order(*ORDER), hot_keys(updates, "App")
    scanned = max_before_in_key(
        rows.unionByName(stored), "App", ARRIVAL, key, hot_bucket("App", hot, "ArrivedTime"), "__seen", whole_keys=True
    ).withColumn("__late", F.coalesce(F.col("__seen") > key, F.lit(False)) & ~F.col("__state"))
    scanned = scanned.persist()
    late = scanned.where("__late").select(
        "seq", "App", "NewPrice", "UpdatedTime", "ArrivedTime",
        (F.unix_timestamp("ArrivedTime") - F.unix_timestamp("UpdatedTime")).cast("bigint").alias("delay_seconds"),
    )
    kept = scanned.where(~F.col("__late")).select("App", "NewPrice", *ORDER, "__state")
    bucket = hot_bucket("App", hot, "UpdatedTime")
    seqd = previous_in_key(
        kept, "App", ORDER, "NewPrice", bucket, "__prev", "__first",
        order_key=packed_order(*ORDER), keep_bucket=True, whole_keys=True,
    )
    base = apps.select("App", F.col("Price").alias("__base"))
    old = F.when(F.col("__first"), F.col("__base")).otherwise(F.col("__prev"))
    log = (
        join_per_bucket(seqd.where(~F.col("__state")), base, "App", cut_rows(kept, "App", bucket))
        .select("App", old.alias("OldPrice"), "NewPrice", *ORDER)
        .where(~F.col("OldPrice").eqNullSafe(F.col("NewPrice")))
    )
    best = kept.groupBy("App").agg(F.max(F.struct(*ORDER, "NewPrice")).alias("r"))
    new_state = best.select(
        "App", F.col("r.UpdatedTime").alias("last_time"), F.col("r.seq").alias("last_seq"),
        F.col("r.NewPrice").alias("last_price"),
    )
    return AuditBatch(log, late, new_state, scanned)


def start_price_audit(
    spark: SparkSession, deduped: str, apps: DataFrame, log_path: str, late_path: str, checkpoint: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Stream the de-duplicated feed into an append-only change log and a late-update table.

    Each micro-batch is applied by :func:`audit_batch` against the state of its apps
    after the previous batch, kept under ``checkpoint/state``. A batch re-run after a
    failure reads the same state and overwrites its own outputs, so the log neither
    loses nor repeats rows.
    """
    valid = spark.readStream.schema(FEED_SCHEMA).parquet(deduped).where(F.col("NewPrice").isNotNull())
    state_root = os.path.join(checkpoint, "state")

    def write(batch: DataFrame, batch_id: int) -> None:
        state = read_state(spark, state_root, AUDIT_STATE, batch_id, batch)
        applied = audit_batch(batch, state, apps)
        applied.log.write.mode("overwrite").parquet(os.path.join(log_path, f"batch_id={batch_id}"))
        applied.late.write.mode("overwrite").parquet(os.path.join(late_path, f"batch_id={batch_id}"))
        write_state(spark, state_root, AUDIT_STATE, applied.new_state, batch_id)
        applied.release()

    writer = valid.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(checkpoint, "progress"))
    return trigger.apply(writer).start()


# ---------------------------------------------------------------- hourly counts with window state


def start_hourly_counts(
    spark: SparkSession, deduped: str, target: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Count updates per app and one-hour event-time window; every batch's changed counts are kept.

    No watermark: a late update still lands in its own window. The aggregation
    state is checkpointed; each micro-batch writes the windows it changed, with
    their running totals, and :func:`read_hourly_counts` keeps the newest total.
    """
    feed = spark.readStream.schema(FEED_SCHEMA).parquet(deduped)
    counts = feed.groupBy("App", F.window("UpdatedTime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("updates"), F.count_if(F.col("NewPrice").isNull()).alias("null_prices")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "App", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "updates", "null_prices",
        )
        rows.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    writer = counts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    return trigger.apply(writer).start()


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """Final counts: for each (app, window) the total written by the newest batch."""
    if not exists(spark, target):
        return spark.createDataFrame([], HOURLY_COUNTS)
    changes = spark.read.parquet(target)
    latest = changes.groupBy("App", "window_start").agg(
        F.max_by(F.struct("window_end", "updates", "null_prices"), "batch_id").alias("r")
    )
    return latest.select("App", "window_start", "r.window_end", "r.updates", "r.null_prices")


# ---------------------------------------------------------------- keyed upsert of the current price


CURRENT_PRICE = T.StructType(
    [
        T.StructField("App", T.StringType()),
        T.StructField("Price", T.DecimalType(4, 2)),
        T.StructField("UpdatedTime", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)


def merge_latest(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``current`` (both App, Price, UpdatedTime, seq): the larger (UpdatedTime, seq) wins."""
    both = current.unionByName(changes)
    best = both.groupBy("App").agg(F.max(F.struct("UpdatedTime", "seq", "Price")).alias("r"))
    return best.select("App", "r.Price", "r.UpdatedTime", "r.seq")


def start_current_price(
    spark: SparkSession, deduped: str, target: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Keep ``target`` holding each app's latest valid price, merging every micro-batch into it."""
    feed = spark.readStream.schema(FEED_SCHEMA).parquet(deduped).where(F.col("NewPrice").isNotNull())
    batch_best = feed.select("App", F.col("NewPrice").alias("Price"), "UpdatedTime", "seq")

    def write(batch: DataFrame, batch_id: int) -> None:
        current = read_state(spark, target, CURRENT_PRICE, batch_id, batch)
        write_state(spark, target, CURRENT_PRICE, merge_latest(current, batch), batch_id)

    writer = batch_best.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_current_price(spark: SparkSession, target: str) -> DataFrame:
    return read_state(spark, target, CURRENT_PRICE)


# ---------------------------------------------------------------- update bursts with per-app sessions



SESSION_STATE = T.StructType(
    [
        T.StructField("App", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("updates", T.LongType()),
        T.StructField("prices", T.ArrayType(T.DecimalType(4, 2))),
    ]
)


def session_batch(updates: DataFrame, state: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """New session table after folding a micro-batch of updates into the stored sessions.

    Stored sessions and new updates are intervals; sorted by start within an app, an
    interval opens a new session when it starts more than ``gap_seconds`` after the
    latest end before it. Updates within one slice of time as long as the gap can't be
    apart, so they are first put together per slice and price. However many updates a hot
    app has, the scan then sees no more of it than the calendar has slices and it has prices.
    """
    slices = F.floor(wall_clock_micros("UpdatedTime") / (gap_seconds * 1_000_000)).alias("slice")
    known = updates.where(F.col("App").isNotNull() & F.col("UpdatedTime").isNotNull())
    points = known.groupBy("App", slices, F.col("NewPrice").alias("price")).agg(
        F.min("UpdatedTime").alias("s"), F.max("UpdatedTime").alias("e"), F.count(F.lit(1)).alias("n")
    )
    stored = state.select(
        "App", F.col("session_start").alias("s"), F.col("session_end").alias("e"), "updates", F.posexplode_outer("prices").alias("place", "price")
    ).withColumn("n", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("updates")).otherwise(0))
    columns = ["App", "s", "e", "n", "price"]
    by_start = Window.partitionBy("App").orderBy("s", "e")
    end_before = F.max("e").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    gap = wall_clock_micros("s") - wall_clock_micros("end_before")
    opens = F.when(F.col("end_before").isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    intervals = stored.select(*columns).union(points.select(*columns)).withColumn("end_before", end_before).withColumn("opens", opens)
    session = F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    return intervals.withColumn("session", session).groupBy("App", "session").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").alias("updates"), F.collect_set("price").alias("prices")
    ).drop("session")


def start_sessions(
    spark: SparkSession, deduped: str, target: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Group each app's updates into bursts separated by more than 30 quiet minutes.

    Late updates are folded into the stored sessions and may merge two of them. Each
    micro-batch writes all sessions of the apps it touches under ``target``.
    """
    feed = spark.readStream.schema(FEED_SCHEMA).parquet(deduped)

    def write(batch: DataFrame, batch_id: int) -> None:
        state = read_state(spark, target, SESSION_STATE, batch_id, batch)
        write_state(spark, target, SESSION_STATE, session_batch(batch, state), batch_id)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The newest session table: one row per session with its number of distinct prices."""
    rows = read_state(spark, target, SESSION_STATE)
    return rows.select(
        "App", "session_start", "session_end", "updates", F.size("prices").cast("bigint").alias("distinct_prices")
    )
