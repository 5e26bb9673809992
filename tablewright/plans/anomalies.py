"""Learning each app's normal price behaviour and flagging suspicious price updates.

What is normal comes from the days before an update, never from its own day or later:

* the quartiles of the app's update prices, once it has had ``HISTORY`` of them. Half the
  distance between the outer two takes the place of the median absolute deviation;
* its mean number of updates per hour in which it is updated;
* its listed prices (several rows may share a name).

Reasons: ``malformed`` (no price), ``unknown_app`` (no listing with that exact name),
``price_outlier`` (robust z-score of the price above a threshold), ``to_zero`` (a listed paid
app set to 0.00) and ``burst`` (the app's updates in that hour far above its usual number).

All of it is learnt from one table, the number of updates per app, hour and price. Such
counts add up, so a stream appends those of each micro-batch, and scores don't depend on how
the feed was cut into batches. Hours are those the feed's clock shows, whatever the session's
time zone. A hot app's updates spread over tasks by hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.sequence import wall_clock_micros
from tablewright.plans.feed_streams import FeedPipeline, run_dedupe
from tablewright.session import run_dir, table_path
from tablewright.sources.tables import apps, price_updates
from tablewright.streaming import feed as S

Z_THRESHOLD = 6.0
SPREAD_FLOOR = 0.05
HISTORY = 5
BURST_FACTOR = 5.0
BURST_MIN = 10
COUNTS_SCHEMA = "App string, hour long, NewPrice decimal(4,2), updates long"


def _with_hour(updates: DataFrame) -> DataFrame:
    return updates.withColumn("hour", F.floor(wall_clock_micros("UpdatedTime") / 3_600_000_000))


def count_updates(updates: DataFrame) -> DataFrame:
    """Updates per app, hour and price; ``updates`` holds each update once."""
    hourly = updates if "hour" in updates.columns else _with_hour(updates)
    return hourly.groupBy("App", "hour", "NewPrice").agg(F.count("*").alias("updates"))


def _once_by_hour(feed: DataFrame) -> DataFrame:
    """Each update once, where the other updates of its app and hour are: counts and scores need no further shuffle."""
    return _with_hour(feed).repartition("App", "hour").dropDuplicates(["App", "hour", "seq"])


def learn_price_model(listings: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per app and hour with updates: their number, and what was normal before that day.

    An app's counts are no more than the calendar has hours and it has prices, so they are
    moved to one task each, once, and all that is learnt comes from windows over them.
    """
    in_hour = Window.partitionBy("App", "hour")
    earlier = Window.partitionBy("App").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    rows = counts.repartition("App").withColumns({
        "day": F.floor(F.col("hour") / 24),
        "hour_updates": F.sum("updates").over(in_hour),
        "new_hour": (F.row_number().over(in_hour.orderBy("NewPrice")) == 1).cast("int"),
    })
    quartiles = F.percentile(F.col("NewPrice").cast("double"), [0.25, 0.5, 0.75], F.col("updates")).over(earlier)
    known = F.sum(F.when(F.col("NewPrice").isNotNull(), F.col("updates"))).over(earlier) >= HISTORY
    rate = F.sum("updates").over(earlier) / F.sum("new_hour").over(earlier)
    normal = rows.withColumns({"quartiles": F.when(known, quartiles), "hourly_rate": rate}).where("new_hour = 1")
    listed = listings.groupBy("App").agg(F.max("Price").cast("double").alias("listed_price"))
    return normal.select("App", "hour", "hour_updates", "quartiles", "hourly_rate").join(listed, "App", "left")


def score_updates(updates: DataFrame, model: DataFrame) -> DataFrame:
    """Every update with its robust z-score, reasons and a ``suspicious`` flag."""
    scored = (updates if "hour" in updates.columns else _with_hour(updates)).join(model, ["App", "hour"])
    p = F.col("NewPrice").cast("double")
    spread = F.greatest((F.col("quartiles")[2] - F.col("quartiles")[0]) / 2 * 1.4826, F.lit(SPREAD_FLOOR))
    z = F.abs(p - F.col("quartiles")[1]) / spread
    checks = {
        "malformed": F.col("NewPrice").isNull(),
        "unknown_app": F.col("listed_price").isNull(),
        "price_outlier": z > Z_THRESHOLD,
        "to_zero": (p == 0) & (F.col("listed_price") > 0),
        "burst": (F.col("hour_updates") > F.col("hourly_rate") * BURST_FACTOR) & (F.col("hour_updates") >= BURST_MIN),
    }
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda r: r.isNotNull())
    return scored.select(
        "seq", "App", "NewPrice", "UpdatedTime", "hour_updates",
        F.round(z, 3).alias("robust_z"), reasons.alias("reasons"), (F.size(reasons) > 0).alias("suspicious"),
    )


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the feed, scored by what was normal for its app before that day."""
    feed = _once_by_hour(price_updates(spark, data_dir))
    counts_path = os.path.join(run_dir(spark, "price_anomaly_model"), "counts")
    count_updates(feed).write.parquet(counts_path)
    return score_updates(feed, learn_price_model(apps(spark, data_dir), spark.read.parquet(counts_path)))


def start_anomaly_alerts(
    spark: SparkSession, deduped: str, listings: DataFrame, counts: str, alerts: str, checkpoint: str, trigger: S.Trigger = S.Trigger()
) -> StreamingQuery:
    """Append each micro-batch's counts to ``counts`` and its suspicious updates to ``alerts``.

    Alerts know the updates up to their own micro-batch. Scores by all ``counts`` are final
    for every day that is over and for which nothing arrives any more.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        count_updates(batch).write.mode("overwrite").parquet(os.path.join(counts, f"batch_id={batch_id}"))
        so_far = spark.read.schema(f"{COUNTS_SCHEMA}, batch_id long").parquet(counts).where(F.col("batch_id") <= batch_id)
        model = learn_price_model(listings, so_far.join(so_far.where(F.col("batch_id") == batch_id).select("App").distinct(), "App", "left_semi"))
        found = score_updates(batch, model).where("suspicious")
        found.write.mode("overwrite").parquet(os.path.join(alerts, f"batch_id={batch_id}"))

    stream = spark.readStream.schema(S.FEED_SCHEMA).parquet(deduped)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def price_anomaly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as its streams de-duplicated and counted it, scored like ``price_anomaly_model``."""
    pipe = FeedPipeline(run_dir(spark, "price_anomaly_stream"))
    listings, counts = apps(spark, data_dir), pipe.path("counts")
    run_dedupe(spark, table_path(data_dir, "price_updates"), pipe)
    start_anomaly_alerts(spark, pipe.deduped, listings, counts, pipe.path("alerts"), pipe.checkpoint("alerts")).awaitTermination()
    model = learn_price_model(listings, spark.read.schema(COUNTS_SCHEMA).parquet(counts))
    return score_updates(S.read_table(spark, pipe.deduped, S.FEED_SCHEMA), model)
