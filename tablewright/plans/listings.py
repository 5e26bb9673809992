"""Restoring the keyed app store after an attack on its prices.

``app_listings`` is the store as the attack left it, one row per ``listing_id``.
``listing_price_log`` holds the price changes; repeated log rows are whole copies
sharing ``log_id``. Entries apply in ``(UpdatedTime, log_id)`` order.

Each query has a DuckDB statement beside it (``*_SQL``) over views of both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sequence import minute_bucket, packed_order, previous_in_key
from tablewright.operators.updates import update_from
from tablewright.session import run_dir
from tablewright.sources.tables import app_listings, listing_price_log

ORDER = ["UpdatedTime", "log_id"]


def restore_listings(listings: DataFrame, log: DataFrame) -> DataFrame:
    """Every listing with the old price of its own earliest log entry; others keep their price."""
    first = log.groupBy("listing_id").agg(F.min_by("OldPrice", packed_order(*ORDER)).alias("FirstPrice"))
    return update_from(listings, first, ["listing_id"], {"Price": "FirstPrice"})


def restore_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore every listing to its own price before the attack and return the written table."""
    restored = restore_listings(app_listings(spark, data_dir), listing_price_log(spark, data_dir))
    target = run_dir(spark, "restore_per_row")
    restored.write.parquet(target)
    return spark.read.schema(restored.schema).parquet(target)


RESTORE_PER_ROW_SQL = """
SELECT l.* REPLACE (coalesce(f.OldPrice, l.Price) AS Price)
FROM app_listings l LEFT JOIN (
  SELECT listing_id, OldPrice FROM listing_price_log
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY UpdatedTime, log_id) = 1
) f USING (listing_id)
"""


def price_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where the price log lacks a change: the price found is not the one set before.

    Entries are compared with the one before them, and each listing's last entry with its
    present price. Changes lost before a listing's first entry leave no trace.
    """
    log = listing_price_log(spark, data_dir).withColumn("entry", F.struct("log_id", "NewPrice"))
    ordered = previous_in_key(
        log, "listing_id", ORDER, "entry", minute_bucket("UpdatedTime"), "before", distinct_on="log_id", order_key=packed_order(*ORDER)
    )
    between = ordered.select("listing_id", "before", F.col("log_id").alias("next_log_id"), F.col("OldPrice").alias("found_price"))
    place = packed_order(*ORDER)
    last = log.groupBy("listing_id").agg(F.struct(F.max_by("log_id", place).alias("log_id"), F.max_by("NewPrice", place).alias("NewPrice")).alias("before"))
    present = app_listings(spark, data_dir).select("listing_id", F.col("Price").alias("found_price"))
    at_end = last.join(present, "listing_id").select("listing_id", "before", F.lit(None).cast("long").alias("next_log_id"), "found_price")
    return (
        between.unionByName(at_end)
        .where(F.col("before.NewPrice") != F.col("found_price"))
        .select("listing_id", "before.log_id", "next_log_id", F.col("before.NewPrice").alias("expected_price"), "found_price")
    )


PRICE_LOG_GAPS_SQL = """
WITH entries AS (SELECT DISTINCT * FROM listing_price_log),
following AS (
  SELECT listing_id, log_id, NewPrice,
    lead(log_id) OVER w AS next_log_id, lead(OldPrice) OVER w AS next_price
  FROM entries WINDOW w AS (PARTITION BY listing_id ORDER BY UpdatedTime, log_id)
)
SELECT f.listing_id, f.log_id, f.next_log_id, f.NewPrice AS expected_price,
  CASE WHEN f.next_log_id IS NULL THEN l.Price ELSE f.next_price END AS found_price
FROM following f LEFT JOIN app_listings l USING (listing_id)
WHERE f.NewPrice <> CASE WHEN f.next_log_id IS NULL THEN l.Price ELSE f.next_price END
"""
