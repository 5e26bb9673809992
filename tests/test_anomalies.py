"""The price anomaly model finds injected anomalies in a made-up feed and spares normal updates."""

from __future__ import annotations

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tablewright.plans import anomalies as M
from tablewright.sources.tables import APPS, PRICE_UPDATES, apps, price_updates
from tablewright.streaming import feed as S

D = decimal.Decimal


def _made_up(spark):
    # made-up listings and feed: ten apps whose prices wander a little around 2.99
    rnd = random.Random(11)
    listings = [
        (f"app{i}", "GAME", D("4.00"), 10, "1M", 1000, "Paid", D("2.99"), "Everyone", "Action",
         dt.date(2020, 1, 1), "1.0", "4.0 and up")
        for i in range(10)
    ]
    t0 = dt.datetime(2024, 3, 1)
    feed, seq = [], 0
    for i in range(10):
        for k in range(60):
            seq += 1
            price = D("2.99") + D(rnd.choice([-10, -5, 0, 0, 5, 10])) / 100
            t = t0 + dt.timedelta(hours=k * 3 + i % 3, minutes=rnd.randrange(60))
            feed.append((seq, f"app{i}", price, t, t))
    injected = {}
    for label, row in {
        "price_outlier": ("app1", D("99.99")),
        "to_zero": ("app2", D("0.00")),
        "unknown_app": ("no such app", D("2.99")),
        "malformed": ("app3", None),
    }.items():
        seq += 1
        feed.append((seq, row[0], row[1], t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=5)))
        injected[seq] = label
    for k in range(40):  # a burst of forty updates within one hour
        seq += 1
        t = t0 + dt.timedelta(days=6, seconds=k * 60)
        feed.append((seq, "app4", D("2.99"), t, t))
        injected[seq] = "burst"
    return spark.createDataFrame(listings, APPS), spark.createDataFrame(feed + feed[:5], PRICE_UPDATES), injected


def _scores(listings, feed):
    return M.score_updates(feed, M.learn_price_model(listings, M.count_updates(feed)))


def test_injected_anomalies_are_flagged(spark):
    listings, feed, injected = _made_up(spark)
    feed = feed.dropDuplicates(["seq"])
    scores = _scores(listings, feed).cache()
    assert scores.count() == feed.count()
    got = {r.seq: set(r.reasons) for r in scores.where("suspicious").collect()}
    for seq, label in injected.items():
        assert label in got.get(seq, set()), (seq, label)
    normal = scores.where(~F.col("seq").isin(list(injected)))
    false_alarms = normal.where("suspicious").count()
    assert false_alarms <= 0.02 * normal.count()


def test_later_days_change_no_score(spark):
    listings, feed, _ = _made_up(spark)
    feed = feed.dropDuplicates(["seq"])
    known = feed.where("UpdatedTime < '2024-03-04'")
    cut = _scores(listings, known).collect()
    whole = _scores(listings, feed).where("UpdatedTime < '2024-03-04'").collect()
    assert cut and sorted(cut, key=lambda r: r.seq) == sorted(whole, key=lambda r: r.seq)


def test_batches_and_time_zone_change_no_score(spark, sf0001, tmp_path):
    """The feed cut into files that arrive one by one, in a session whose clock skips an hour in March."""
    batch = sorted(M.price_anomaly_model(spark, sf0001).collect(), key=lambda r: r.seq)
    assert sorted(M.price_anomaly_stream(spark, sf0001).collect(), key=lambda r: r.seq) == batch
    feed = price_updates(spark, sf0001).dropDuplicates(["seq"])
    listings, counts = apps(spark, sf0001), str(tmp_path / "counts")
    for part in range(3):
        feed.where(F.col("seq") % 3 == part).select(*S.FEED_SCHEMA.fieldNames()).write.mode("append").parquet(str(tmp_path / "feed"))
        M.start_anomaly_alerts(spark, str(tmp_path / "feed"), listings, counts, str(tmp_path / "alerts"), str(tmp_path / "cp")).awaitTermination()
    model = M.learn_price_model(listings, spark.read.schema(M.COUNTS_SCHEMA).parquet(counts))
    assert sorted(M.score_updates(feed, model).collect(), key=lambda r: r.seq) == batch
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = M.count_updates(feed).select("hour").distinct().count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == M.count_updates(feed).select("hour").distinct().count()
