"""Price auditing over the ``apps`` table and the ``price_updates`` feed.

The feed delivers some updates more than once (whole copies sharing ``seq``), may
carry a NULL ``NewPrice`` (a malformed update, rejected), and concentrates a large
share of its rows on a few apps. Updates apply in ``(UpdatedTime, seq)`` order and
set the price of every apps row with exactly that name.

Building blocks come from :mod:`tablewright.operators.changes`; the ordered scan
per app is bucketed by the minute of ``UpdatedTime`` for the apps with most updates, so
that a hot app is spread over many tasks. Jobs that the audit writes (backup snapshot, change log, new
table version, rejects) go under the session's checkpoint folder.

Each query has a DuckDB statement beside it (``*_SQL``) over views ``apps`` and
``price_updates``.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import changes
from tablewright.operators.ranking import top_k
from tablewright.operators.sequence import (
    BUCKET,
    cut_rows,
    hot_bucket,
    hot_keys,
    join_per_bucket,
    last_before_in_key,
    max_before_in_key,
    packed_order,
)
from tablewright.session import run_dir
from tablewright.sources.named_tables import NamedTables
from tablewright.sources.tables import apps, price_updates

KEY = "App"
ID = "seq"
ORDER = ["UpdatedTime", ID]
ARRIVAL = ["ArrivedTime", ID]

# The moment pinned for the point-in-time price reconstruction.
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, 12, 0, 0)


def distinct_updates(feed: DataFrame) -> DataFrame:
    """One row per update: repeated deliveries share ``seq`` and are whole copies."""
    return feed.distinct()


def valid_updates(feed: DataFrame) -> DataFrame:
    """Updates that may be applied: NULL prices are rejected (repeats are not yet dropped)."""
    return feed.where(F.col("NewPrice").isNotNull())


def price_change_log(base: DataFrame, feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The change log of applying ``feed`` to ``base``: one row per effective change per row."""
    log = changes.change_log(
        base,
        valid_updates(feed),
        KEY,
        "Price",
        "NewPrice",
        ORDER,
        hot_bucket(KEY, hot_keys(feed, KEY), "UpdatedTime"),
        "OldPrice",
        carry=carry,
        distinct_on=ID,
        order_key=packed_order("UpdatedTime", ID),
    )
    return log.select(KEY, *carry, "OldPrice", "NewPrice", *ORDER)


def updated_prices(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Every base row with the price of its app's last valid update (repeats cannot change a maximum)."""
    return changes.apply_updates(
        base, valid_updates(feed), KEY, "Price", "NewPrice", ORDER, packed_order("UpdatedTime", ID)
    )


# ---------------------------------------------------------------- the audit job


@dataclass
class AuditRun:
    """Where an audit run wrote its tables, and those tables read back."""

    backup_path: str
    log_path: str
    updated_path: str
    rejected_path: str
    log: DataFrame
    updated: DataFrame
    rejected: DataFrame


def run_price_audit(spark: SparkSession, base: DataFrame, feed: DataFrame, root: str) -> AuditRun:
    """Snapshot the table, log every price change the feed makes, and write the new version.

    1. The base table is written as an independent backup before anything changes.
    2. Updates with a NULL price are written to a rejects table.
    3. The change log is appended to an append-only table.
    4. The updated backup is written as a new table version; the snapshot being read
       is never overwritten.
    """
    backup_path = os.path.join(root, "apps_backup")
    log_path = os.path.join(root, "price_change_log")
    updated_path = os.path.join(root, "apps_backup_v2")
    rejected_path = os.path.join(root, "rejected_updates")
    base.write.mode("errorifexists").parquet(backup_path)
    backup = base.sparkSession.read.parquet(backup_path)
    distinct_updates(feed.where(F.col("NewPrice").isNull())).write.mode("errorifexists").parquet(rejected_path)
    price_change_log(backup, feed).write.mode("append").parquet(log_path)
    updated_prices(backup, feed).write.mode("errorifexists").parquet(updated_path)
    read = spark.read
    return AuditRun(
        backup_path, log_path, updated_path, rejected_path,
        read.parquet(log_path), read.parquet(updated_path), read.parquet(rejected_path),
    )


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job and return the change log it wrote."""
    run = run_price_audit(spark, apps(spark, data_dir), price_updates(spark, data_dir), run_dir(spark, "price_audit"))
    return run.log


# ---------------------------------------------------------------- a version per day


def daily_prices(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Every ``base`` row once per ``day`` of the feed, with its price at the end of that day.

    A day is a date on which a valid update was made. ``listed`` is the price in ``base``.
    An app's last update of each day holds until its next one. The feed is reduced to one row
    per app before it meets the table, so each row of ``base`` is moved once and not once a day.
    """
    last = valid_updates(feed).groupBy(KEY, F.to_date("UpdatedTime").alias("day"))
    last = last.agg(F.max_by("NewPrice", packed_order(*ORDER)).alias("price"))
    days = last.agg(F.array_sort(F.collect_set("day"))).scalar()  # as many as the calendar has
    prices = last.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("day", "price"))).alias("prices"))
    rows = base.withColumnRenamed("Price", "listed").join(prices, KEY, "left").withColumn("day", F.explode(days))
    price = F.try_element_at(F.filter("prices", lambda p: p["day"] <= F.col("day")), F.lit(-1))["price"]
    return rows.select("day", "listed", *[F.coalesce(price, "listed").alias("Price") if c == "Price" else c for c in base.columns])


def publish_daily_prices(tables: NamedTables, name: str, base: DataFrame, feed: DataFrame) -> None:
    """Publish ``base`` as each day of the feed left it, under one table name with the day as label.

    ``tables.read(name, "2024-03-05")`` gives a day's version, always whole. Publishing a day
    again replaces its version; dropping the table drops all of them.
    """
    with tables.change() as change:
        change.append_by(name, daily_prices(base, feed).drop("listed"), "day")


def daily_price_versions(spark: SparkSession, data_dir: str, tables_dir: str = "", name: str = "apps") -> DataFrame:
    """Publish each day's version of the apps, then report each category's prices per day."""
    base, feed = apps(spark, data_dir), price_updates(spark, data_dir)
    publish_daily_prices(NamedTables(spark, tables_dir or run_dir(spark, "daily_prices")), name, base, feed)
    changed = F.count_if(F.col("Price") != F.col("listed"))
    mean = F.sum("Price").cast("double") / F.count("Price")
    return daily_prices(base, feed).groupBy("day", "Category").agg(F.count(F.lit(1)).alias("listings"), changed.alias("changed"), mean.alias("mean_price"))


DAILY_PRICE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM price_updates WHERE NewPrice IS NOT NULL),
days AS (SELECT DISTINCT UpdatedTime::DATE AS day FROM v),
p AS (SELECT day, App, arg_max(NewPrice, (UpdatedTime, seq)) AS price FROM days JOIN v ON UpdatedTime::DATE <= day GROUP BY day, App),
r AS (SELECT day, Category, a.Price AS listed, coalesce(p.price, a.Price) AS Price
      FROM apps a CROSS JOIN days LEFT JOIN p USING (day, App))
SELECT day, Category, count(*)::BIGINT AS listings, count_if(Price <> listed)::BIGINT AS changed,
  sum(Price)::DOUBLE / count(*) AS mean_price
FROM r GROUP BY day, Category
"""


_VALID_SQL = "SELECT DISTINCT * FROM price_updates WHERE NewPrice IS NOT NULL"

PRICE_AUDIT_SQL = f"""
WITH v AS ({_VALID_SQL}),
s AS (SELECT *, lag(NewPrice) OVER w AS prev, row_number() OVER w AS rn FROM v
      WINDOW w AS (PARTITION BY App ORDER BY UpdatedTime, seq)),
l AS (SELECT s.App, CASE WHEN rn = 1 THEN a.Price ELSE prev END AS OldPrice, s.NewPrice, s.UpdatedTime, s.seq,
        a.Category FROM s JOIN apps a ON a.App = s.App)
SELECT App, OldPrice, NewPrice, UpdatedTime, seq FROM l WHERE OldPrice <> NewPrice
"""


def apply_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the apps table and write the result as a new table version."""
    target = run_dir(spark, "apply_price_updates")
    updated_prices(apps(spark, data_dir), price_updates(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


_LATEST_SQL = f"""
SELECT App, arg_max(NewPrice, (UpdatedTime, seq)) AS latest FROM ({_VALID_SQL}) GROUP BY App
"""

APPLY_PRICE_UPDATES_SQL = f"""
SELECT a.* REPLACE (coalesce(l.latest, a.Price) AS Price) FROM apps a LEFT JOIN ({_LATEST_SQL}) l ON a.App = l.App
"""


def _restored(spark: SparkSession, data_dir: str, scope: str, keep_original: bool = False) -> DataFrame:
    base = apps(spark, data_dir)
    if keep_original:
        base = base.withColumn("original_price", F.col("Price"))
    feed = price_updates(spark, data_dir)
    log = price_change_log(base, feed)
    return changes.restore_from_log(updated_prices(base, feed), log, KEY, "Price", ORDER, "OldPrice", scope)


def price_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset every logged app to the single earliest old price of the whole log (legacy behaviour)."""
    return _restored(spark, data_dir, "global")


def price_restore_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset each logged app to the old price of its own earliest logged change."""
    return _restored(spark, data_dir, "per_key")


PRICE_RESTORE_SQL = f"""
WITH log AS ({PRICE_AUDIT_SQL}),
p0 AS (SELECT min((UpdatedTime, seq, OldPrice))[3] AS p FROM log),
u AS ({APPLY_PRICE_UPDATES_SQL})
SELECT u.* REPLACE (CASE WHEN u.App IN (SELECT App FROM log) THEN (SELECT p FROM p0) ELSE u.Price END AS Price)
FROM u
"""

PRICE_RESTORE_PER_KEY_SQL = f"""
WITH log AS ({PRICE_AUDIT_SQL}),
r AS (SELECT App, min((UpdatedTime, seq, OldPrice))[3] AS p FROM log GROUP BY App),
u AS ({APPLY_PRICE_UPDATES_SQL})
SELECT u.* REPLACE (coalesce(r.p, u.Price) AS Price) FROM u LEFT JOIN r ON u.App = r.App
"""


def restore_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """App rows whose price after the legacy one-price restore differs from the original.

    The original price rides along each row through the update and the restore, so
    rows are paired without a key.
    """
    restored = _restored(spark, data_dir, "global", keep_original=True)
    wrong = restored.where(F.col("Price") != F.col("original_price"))
    return wrong.select(KEY, "Category", "original_price", F.col("Price").alias("restored_price"))


RESTORE_MISMATCHES_SQL = f"""
WITH log AS ({PRICE_AUDIT_SQL}),
p0 AS (SELECT min((UpdatedTime, seq, OldPrice))[3] AS p FROM log)
SELECT a.App, a.Category, a.Price AS original_price, (SELECT p FROM p0) AS restored_price
FROM apps a WHERE a.App IN (SELECT App FROM log) AND a.Price <> (SELECT p FROM p0)
"""


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged app: changes, first old price, last new price, first and last change times."""
    log = price_change_log(apps(spark, data_dir), price_updates(spark, data_dir))
    return log.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min(F.struct(*ORDER, F.col("OldPrice").alias("__p")))["__p"].alias("first_old_price"),
        F.max_by("NewPrice", F.struct(*ORDER)).alias("last_new_price"),
        F.min("UpdatedTime").alias("first_change"),
        F.max("UpdatedTime").alias("last_change"),
    )


PRICE_CHANGE_SUMMARY_SQL = f"""
WITH log AS ({PRICE_AUDIT_SQL})
SELECT App, count(*)::BIGINT AS changes, min((UpdatedTime, seq, OldPrice))[3] AS first_old_price,
  arg_max(NewPrice, (UpdatedTime, seq)) AS last_new_price, min(UpdatedTime) AS first_change,
  max(UpdatedTime) AS last_change
FROM log GROUP BY App
"""


def most_attacked_apps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` apps with most logged price changes, with their distinct new prices."""
    log = price_change_log(apps(spark, data_dir), price_updates(spark, data_dir))
    per_price = log.groupBy(KEY, "NewPrice").agg(F.count(F.lit(1)).alias("__n"))
    g = per_price.groupBy(KEY).agg(F.sum("__n").alias("changes"), F.count(F.lit(1)).alias("distinct_new_prices"))
    return top_k(g, "changes", k, [KEY])


MOST_ATTACKED_APPS_SQL = f"""
WITH log AS ({PRICE_AUDIT_SQL})
SELECT App, count(*)::BIGINT AS changes, count(DISTINCT NewPrice)::BIGINT AS distinct_new_prices
FROM log GROUP BY App ORDER BY changes DESC, App LIMIT 10
"""


def price_changes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged changes and distinct changed apps per category of the changed row."""
    log = price_change_log(apps(spark, data_dir), price_updates(spark, data_dir), carry=("Category",))
    per_app = log.groupBy("Category", KEY).agg(F.count(F.lit(1)).alias("__n"))
    return per_app.groupBy("Category").agg(F.sum("__n").alias("changes"), F.count(F.lit(1)).alias("apps_changed"))


PRICE_CHANGES_BY_CATEGORY_SQL = f"""
WITH v AS ({_VALID_SQL}),
s AS (SELECT *, lag(NewPrice) OVER w AS prev, row_number() OVER w AS rn FROM v
      WINDOW w AS (PARTITION BY App ORDER BY UpdatedTime, seq)),
l AS (SELECT s.App, a.Category, CASE WHEN rn = 1 THEN a.Price ELSE prev END AS OldPrice, s.NewPrice
      FROM s JOIN apps a ON a.App = s.App)
SELECT Category, count(*)::BIGINT AS changes, count(DISTINCT App)::BIGINT AS apps_changed
FROM l WHERE OldPrice <> NewPrice GROUP BY Category
"""


def prices_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every app row's price at ``as_of``: its app's last valid update up to then, else the original."""
    base = apps(spark, data_dir).select(KEY, "Category", "Price", F.col("Price").alias("__orig"))
    # a string literal keeps the wall-clock time exactly, whatever the session's time zone
    moment = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    feed = price_updates(spark, data_dir).where(F.col("UpdatedTime") <= moment)
    out = updated_prices(base, feed)
    return out.select(KEY, "Category", "Price", (F.col("Price") != F.col("__orig")).alias("changed"))


PRICES_AS_OF_SQL = """
WITH l AS (SELECT App, arg_max(NewPrice, (UpdatedTime, seq)) AS latest FROM price_updates
           WHERE NewPrice IS NOT NULL AND UpdatedTime <= TIMESTAMP '2024-03-15 12:00:00' GROUP BY App)
SELECT a.App, a.Category, coalesce(l.latest, a.Price) AS Price, coalesce(l.latest, a.Price) <> a.Price AS changed
FROM apps a LEFT JOIN l ON a.App = l.App
"""


def late_updates(feed: DataFrame, hot: list | None = None) -> DataFrame:
    """Updates that arrived after a later update (by ``(UpdatedTime, seq)``) of the same app.

    Only valid updates count on either side. For each update, the largest
    ``(UpdatedTime, seq)`` among valid updates of its app that arrived earlier (by
    ``(ArrivedTime, seq)``) is found with a skew-safe running maximum, over the packed order key so that the bucket summary is a hash
    aggregate; the update is late when that maximum exceeds its own. A repeated delivery can't
    exceed its own copies, so only late updates have to be freed of repeats.
    """
    v = valid_updates(feed)
    key = packed_order("UpdatedTime", ID)
    bucket = hot_bucket(KEY, hot_keys(feed, KEY) if hot is None else hot, "ArrivedTime")
    scanned = max_before_in_key(v, KEY, ARRIVAL, key, bucket, "__seen", whole_keys=True)
    late = scanned.where(F.col("__seen") > key).dropDuplicates([KEY, ID])
    return late.select(
        ID, KEY, "NewPrice", "UpdatedTime", "ArrivedTime",
        (F.unix_timestamp("ArrivedTime") - F.unix_timestamp("UpdatedTime")).cast("bigint").alias("delay_seconds"),
    )


def late_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of late price updates, computed over the whole feed in batch."""
    return late_updates(price_updates(spark, data_dir))


LATE_PRICE_UPDATES_SQL = f"""
WITH v AS ({_VALID_SQL}),
s AS (SELECT *, max((UpdatedTime, seq)) OVER (PARTITION BY App ORDER BY ArrivedTime, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v)
SELECT seq, App, NewPrice, UpdatedTime, ArrivedTime,
  CAST(epoch(ArrivedTime) - epoch(UpdatedTime) AS BIGINT) AS delay_seconds
FROM s WHERE seen > (UpdatedTime, seq)
"""


def replay_late_updates(base: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """What applying the late updates in their place changes in the price log.

    The late updates go to a quarantine table. One ordered scan of the feed and the quarantine
    gives each update both its old prices: after all earlier updates, and after those that were
    not late. The replayed log is written with them; rows of it that are not ``replayed`` are
    changes that the replay takes back. One row is returned per update and base row where the
    old prices differ. Base rows equal in name and price have the same history, so it is worked
    out once and repeated for each of them.
    """
    spark, hot = feed.sparkSession, hot_keys(feed, KEY)
    quarantine, log = os.path.join(root, "late_updates"), os.path.join(root, "replayed_price_log")
    late_updates(feed, hot).write.parquet(quarantine)
    columns, bucket = [KEY, "NewPrice", *ORDER], hot_bucket(KEY, hot, "UpdatedTime")
    late = spark.read.parquet(quarantine).select(*columns, F.lit(True).alias("late"))
    both = valid_updates(feed).select(*columns, F.lit(False).alias("late")).union(late).withColumn(BUCKET, bucket)
    placed = both.where(F.col(KEY).isNotNull() & F.col(BUCKET).isNotNull()).repartition(KEY, BUCKET)
    placed = placed.groupBy(*columns, BUCKET).agg(F.max("late").alias("late"))
    earlier = {"after_all": F.col("NewPrice"), "after_timely": F.when(~F.col("late"), F.col("NewPrice"))}
    scanned = last_before_in_key(placed, KEY, ORDER, earlier, packed_order(*ORDER))
    listed = base.groupBy(KEY, "Price").agg(F.count("*").alias("listings"))
    joined = join_per_bucket(scanned, listed, KEY, cut_rows(valid_updates(feed), KEY, bucket)).withColumns(
        {"OldPrice": F.coalesce("after_all", "Price"), "first_old_price": F.coalesce("after_timely", "Price")}
    )
    replayed = ~F.col("OldPrice").eqNullSafe(F.col("NewPrice"))
    logged = ~F.col("late") & ~F.col("first_old_price").eqNullSafe(F.col("NewPrice"))
    joined = joined.select(
        *columns, "late", "listings", "OldPrice", replayed.alias("replayed"), F.when(logged, F.col("first_old_price")).alias("logged_old_price"), logged.alias("logged")
    )
    joined.where("replayed or logged").drop("logged").write.parquet(log)
    before, after = F.col("logged_old_price"), F.col("replayed_old_price")
    differing = spark.read.parquet(log).withColumn("replayed_old_price", F.when(F.col("replayed"), F.col("OldPrice"))).where(~before.eqNullSafe(after))
    effect = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("altered")
    return differing.select(
        ID, KEY, "NewPrice", "UpdatedTime", "late", before, after, effect.alias("effect"),
        F.explode(F.sequence(F.lit(1), F.col("listings").cast("int"))).alias("listing"),
    ).drop("listing")


def late_update_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price changes that are logged differently once late updates are applied in their place."""
    return replay_late_updates(apps(spark, data_dir), price_updates(spark, data_dir), run_dir(spark, "late_update_replay"))


LATE_UPDATE_REPLAY_SQL = f"""
WITH v AS MATERIALIZED ({_VALID_SQL}),
late AS MATERIALIZED (SELECT seq FROM ({LATE_PRICE_UPDATES_SQL})),
a AS MATERIALIZED (SELECT row_number() OVER () AS id, App, Price FROM apps),
f AS (SELECT id, seq, CASE WHEN rn = 1 THEN Price ELSE prev END AS old, NewPrice FROM a JOIN (
        SELECT *, lag(NewPrice) OVER w AS prev, row_number() OVER w AS rn FROM v WHERE seq NOT IN (SELECT seq FROM late)
        WINDOW w AS (PARTITION BY App ORDER BY UpdatedTime, seq)) USING (App)),
s AS (SELECT id, seq, CASE WHEN rn = 1 THEN Price ELSE prev END AS old, NewPrice FROM a JOIN (
        SELECT *, lag(NewPrice) OVER w AS prev, row_number() OVER w AS rn FROM v
        WINDOW w AS (PARTITION BY App ORDER BY UpdatedTime, seq)) USING (App)),
d AS (SELECT seq, f.old AS logged, s.old AS replayed FROM (SELECT * FROM f WHERE old <> NewPrice) f
      FULL JOIN (SELECT * FROM s WHERE old <> NewPrice) s USING (id, seq) WHERE f.old IS DISTINCT FROM s.old)
SELECT seq, App, NewPrice, UpdatedTime, seq IN (SELECT seq FROM late) AS late, logged AS logged_old_price,
  replayed AS replayed_old_price,
  CASE WHEN logged IS NULL THEN 'added' WHEN replayed IS NULL THEN 'removed' ELSE 'altered' END AS effect
FROM d JOIN v USING (seq)
"""


def heavy_hitter_apps(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Apps receiving at least ``share`` of all distinct updates, with their update counts.

    The counts are exact: a per-app count is a partial aggregation whose state is
    one number per app on each task, as small as a frequency sketch would be, and
    its result has one row per app. A hot app adds no load to any single task.
    """
    d = distinct_updates(feed)
    counts = d.groupBy(KEY).agg(F.count(F.lit(1)).alias("approx_updates"))
    total = d.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_updates") >= total * F.lit(share))


def heavy_hitter_apps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps receiving at least 1% of all distinct price updates."""
    return heavy_hitter_apps(price_updates(spark, data_dir))


def distinct_apps_updated_daily(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day of ``UpdatedTime``: a HyperLogLog++ estimate of distinct apps and the exact update count."""
    d = distinct_updates(feed).withColumn("day", F.to_date("UpdatedTime"))
    return d.groupBy("day").agg(
        F.approx_count_distinct(KEY, rsd).alias("approx_apps"), F.count(F.lit(1)).alias("updates")
    )


def distinct_apps_updated_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct apps updated per day, with the exact number of updates."""
    return distinct_apps_updated_daily(price_updates(spark, data_dir))
